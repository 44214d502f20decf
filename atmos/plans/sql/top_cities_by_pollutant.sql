-- Five cities with the highest AQI for each pollutant.
WITH long AS (
  SELECT site_num, date, city, 'NO2' AS pollutant, NO2_AQI AS aqi FROM site_days
  UNION ALL SELECT site_num, date, city, 'O3', O3_AQI FROM site_days
  UNION ALL SELECT site_num, date, city, 'SO2', SO2_AQI FROM site_days
  UNION ALL SELECT site_num, date, city, 'CO', CO_AQI FROM site_days
), kept AS (
  SELECT pollutant, site_num, city, aqi,
         row_number() OVER (PARTITION BY pollutant, site_num, date
                            ORDER BY city ASC NULLS FIRST, aqi ASC NULLS FIRST) AS rn
  FROM long WHERE city IS NOT NULL AND city <> 'Not in a city'
), per_site AS (
  SELECT pollutant, site_num, city, avg(aqi) AS v FROM kept WHERE rn = 1
  GROUP BY pollutant, site_num, city
), per_city AS (
  SELECT pollutant, city, avg(v) AS avg_aqi FROM per_site GROUP BY pollutant, city
), ranked AS (
  SELECT pollutant, CAST(row_number() OVER (PARTITION BY pollutant
            ORDER BY avg_aqi DESC NULLS LAST, city ASC NULLS FIRST) AS INTEGER) AS rank, city, avg_aqi
  FROM per_city
)
SELECT pollutant, rank, city, avg_aqi FROM ranked WHERE rank <= 5
ORDER BY pollutant, rank
