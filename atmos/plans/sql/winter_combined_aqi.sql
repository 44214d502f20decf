-- Average combined AQI per city from 21 December to 20 March.
WITH winter AS (
  SELECT * FROM site_days
  WHERE month(date) * 100 + day(date) >= 1221 OR month(date) * 100 + day(date) <= 320
), kept AS (
  SELECT city, NO2_AQI + O3_AQI + SO2_AQI + CO_AQI AS combined,
         row_number() OVER (PARTITION BY state, city, site_num, date ORDER BY NO2_AQI ASC NULLS FIRST, O3_AQI ASC NULLS FIRST, SO2_AQI ASC NULLS FIRST, CO_AQI ASC NULLS FIRST) AS rn
  FROM winter
)
SELECT city, avg(combined) AS avg_combined_AQI_in_winter
FROM kept WHERE rn = 1 AND city IS NOT NULL AND city <> 'Not in a city'
GROUP BY city
ORDER BY avg_combined_AQI_in_winter DESC NULLS LAST, city ASC NULLS FIRST
