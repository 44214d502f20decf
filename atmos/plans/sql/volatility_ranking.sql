-- Cities ranked by the average 30-row rolling standard deviation of each AQI.
WITH rolled AS (
  SELECT city,
         stddev_samp(NO2_AQI) OVER w AS s_NO2,
         stddev_samp(O3_AQI) OVER w AS s_O3,
         stddev_samp(SO2_AQI) OVER w AS s_SO2,
         stddev_samp(CO_AQI) OVER w AS s_CO
  FROM site_days
  WINDOW w AS (PARTITION BY city ORDER BY date ASC NULLS FIRST, site_num ASC NULLS FIRST, NO2_AQI ASC NULLS FIRST, O3_AQI ASC NULLS FIRST, SO2_AQI ASC NULLS FIRST, CO_AQI ASC NULLS FIRST
               ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
), per_group AS (
  SELECT city,
         avg(CASE WHEN NOT isnan(s_NO2) THEN s_NO2 END) AS avg_stddev_NO2,
         avg(CASE WHEN NOT isnan(s_O3) THEN s_O3 END) AS avg_stddev_O3,
         avg(CASE WHEN NOT isnan(s_SO2) THEN s_SO2 END) AS avg_stddev_SO2,
         avg(CASE WHEN NOT isnan(s_CO) THEN s_CO END) AS avg_stddev_CO
  FROM rolled GROUP BY city
)
SELECT city, avg_stddev_NO2, avg_stddev_O3, avg_stddev_SO2, avg_stddev_CO,
       CAST(row_number() OVER (ORDER BY round(avg_stddev_NO2, 9) DESC NULLS LAST, city ASC NULLS FIRST) AS INTEGER) AS rank_NO2,
       CAST(row_number() OVER (ORDER BY round(avg_stddev_O3, 9) DESC NULLS LAST, city ASC NULLS FIRST) AS INTEGER) AS rank_O3,
       CAST(row_number() OVER (ORDER BY round(avg_stddev_SO2, 9) DESC NULLS LAST, city ASC NULLS FIRST) AS INTEGER) AS rank_SO2,
       CAST(row_number() OVER (ORDER BY round(avg_stddev_CO, 9) DESC NULLS LAST, city ASC NULLS FIRST) AS INTEGER) AS rank_CO
FROM per_group
ORDER BY city ASC NULLS FIRST
