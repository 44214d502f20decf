-- Mean over sites (state, county, number) of each site's mean daily concentration.
WITH per_day AS (
  SELECT state, county, site_num, date,
         CASE WHEN count(*) = count(NO2_mean) THEN min(NO2_mean) END AS NO2,
         CASE WHEN count(*) = count(O3_mean) THEN min(O3_mean) END AS O3,
         CASE WHEN count(*) = count(SO2_mean) THEN min(SO2_mean) END AS SO2,
         CASE WHEN count(*) = count(CO_mean) THEN min(CO_mean) END AS CO
  FROM site_days GROUP BY state, county, site_num, date
), per_site AS (
  SELECT avg(NO2) AS NO2, avg(O3) AS O3, avg(SO2) AS SO2, avg(CO) AS CO
  FROM per_day GROUP BY state, county, site_num
)
SELECT 'NO2' AS pollutant, avg(NO2) AS global_mean FROM per_site
UNION ALL SELECT 'O3', avg(O3) FROM per_site
UNION ALL SELECT 'SO2', avg(SO2) FROM per_site
UNION ALL SELECT 'CO', avg(CO) FROM per_site
