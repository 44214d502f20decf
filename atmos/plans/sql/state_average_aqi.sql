-- Average AQI per state, one row per (site_num, date): the smallest by state, then the four AQIs.
WITH kept AS (
  SELECT state, NO2_AQI, O3_AQI, SO2_AQI, CO_AQI,
         row_number() OVER (PARTITION BY site_num, date
                            ORDER BY state ASC NULLS FIRST, NO2_AQI ASC NULLS FIRST, O3_AQI ASC NULLS FIRST, SO2_AQI ASC NULLS FIRST, CO_AQI ASC NULLS FIRST) AS rn
  FROM site_days
)
SELECT state, avg(NO2_AQI) AS avg_NO2_AQI, avg(O3_AQI) AS avg_O3_AQI,
       avg(SO2_AQI) AS avg_SO2_AQI, avg(CO_AQI) AS avg_CO_AQI
FROM kept WHERE rn = 1
GROUP BY state
ORDER BY state ASC NULLS FIRST
