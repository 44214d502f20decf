-- Average AQI per (year, season) and the rank of each year within its season.
WITH per_season AS (
  SELECT CAST(year(date) AS INTEGER) AS year,
         CASE WHEN month(date) BETWEEN 3 AND 5 THEN 'Spring' WHEN month(date) BETWEEN 6 AND 8 THEN 'Summer'
              WHEN month(date) BETWEEN 9 AND 11 THEN 'Fall' ELSE 'Winter' END AS season,
         avg(NO2_AQI) AS avg_NO2_AQI,
         avg(O3_AQI) AS avg_O3_AQI,
         avg(SO2_AQI) AS avg_SO2_AQI,
         avg(CO_AQI) AS avg_CO_AQI
  FROM site_days GROUP BY 1, 2
)
SELECT year, season, avg_NO2_AQI, avg_O3_AQI, avg_SO2_AQI, avg_CO_AQI,
       CAST(row_number() OVER (PARTITION BY season ORDER BY avg_NO2_AQI DESC NULLS LAST, year ASC NULLS FIRST) AS INTEGER) AS rank_NO2,
       CAST(row_number() OVER (PARTITION BY season ORDER BY avg_O3_AQI DESC NULLS LAST, year ASC NULLS FIRST) AS INTEGER) AS rank_O3,
       CAST(row_number() OVER (PARTITION BY season ORDER BY avg_SO2_AQI DESC NULLS LAST, year ASC NULLS FIRST) AS INTEGER) AS rank_SO2,
       CAST(row_number() OVER (PARTITION BY season ORDER BY avg_CO_AQI DESC NULLS LAST, year ASC NULLS FIRST) AS INTEGER) AS rank_CO
FROM per_season
ORDER BY year ASC NULLS FIRST, season
