-- Least-squares AQI slope per day for each pollutant and state, ranked within the pollutant.
WITH long AS (
    SELECT 'NO2' AS pollutant, state, NO2_AQI AS y, CAST(datediff('day', DATE '1970-01-01', date) AS DOUBLE) AS x FROM site_days
    UNION ALL SELECT 'O3' AS pollutant, state, O3_AQI AS y, CAST(datediff('day', DATE '1970-01-01', date) AS DOUBLE) AS x FROM site_days
    UNION ALL SELECT 'SO2' AS pollutant, state, SO2_AQI AS y, CAST(datediff('day', DATE '1970-01-01', date) AS DOUBLE) AS x FROM site_days
    UNION ALL SELECT 'CO' AS pollutant, state, CO_AQI AS y, CAST(datediff('day', DATE '1970-01-01', date) AS DOUBLE) AS x FROM site_days
), slopes AS (
  SELECT pollutant, state,
         CASE WHEN regr_sxx(y, x) = 0 THEN NULL ELSE regr_slope(y, x) END AS slope
  FROM long WHERE state IS NOT NULL
  GROUP BY pollutant, state
  HAVING regr_count(y, x) >= 2
)
SELECT pollutant, state, slope,
       CAST(row_number() OVER (PARTITION BY pollutant ORDER BY slope DESC NULLS LAST, state ASC) AS INTEGER) AS trend_rank
FROM slopes
ORDER BY pollutant, trend_rank
