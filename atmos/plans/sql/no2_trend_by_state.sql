-- Least-squares slope of NO2 AQI per day for each state, ranked from the fastest rise.
WITH slopes AS (
  SELECT state,
         CASE WHEN regr_sxx(NO2_AQI, x) = 0 THEN NULL ELSE regr_slope(NO2_AQI, x) END AS NO2_slope
  FROM (SELECT state, NO2_AQI, CAST(datediff('day', DATE '1970-01-01', date) AS DOUBLE) AS x FROM site_days)
  WHERE state IS NOT NULL
  GROUP BY state
  HAVING regr_count(NO2_AQI, x) >= 2
)
SELECT state, NO2_slope,
       CAST(row_number() OVER (ORDER BY NO2_slope DESC NULLS LAST, state ASC) AS INTEGER) AS trend_rank
FROM slopes
ORDER BY trend_rank
