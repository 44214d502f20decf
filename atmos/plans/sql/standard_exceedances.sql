-- Site-days per state and year above the 1-hour standards (NO2 100 ppb, O3 0.12 ppm,
-- SO2 75 ppb, CO 35 ppm), each (state, county, site_num, date) once with its largest maxima.
WITH per_day AS (
  SELECT state, county, site_num, date,
         max(NO2_day_max) AS no2, max(O3_day_max) AS o3, max(SO2_day_max) AS so2, max(CO_day_max) AS co
  FROM site_days
  GROUP BY state, county, site_num, date
)
SELECT state, CAST(year(date) AS INTEGER) AS year, count(*) AS site_days,
       count(*) FILTER (WHERE no2 > 100 AND NOT isnan(no2)) AS NO2_days,
       count(*) FILTER (WHERE o3 > 0.12 AND NOT isnan(o3)) AS O3_days,
       count(*) FILTER (WHERE so2 > 75 AND NOT isnan(so2)) AS SO2_days,
       count(*) FILTER (WHERE co > 35 AND NOT isnan(co)) AS CO_days
FROM per_day
GROUP BY 1, 2
ORDER BY state ASC NULLS FIRST, year ASC NULLS FIRST
