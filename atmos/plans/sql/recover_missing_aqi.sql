-- Raw rows that lack only an AQI, filled from the nearest smaller maximum that was reported with one.
WITH numbers AS (
  SELECT site_num, address, state, county, city,
         CASE WHEN regexp_full_match(date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_local, '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(COLUMNS('^(no2|o3|so2|co)_(mean|1st_max_value|1st_max_hour|aqi)$')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(COLUMNS('^(no2|o3|so2|co)_(mean|1st_max_value|1st_max_hour|aqi)$')) = 'NaN' THEN TRY_CAST(trim(COLUMNS('^(no2|o3|so2|co)_(mean|1st_max_value|1st_max_hour|aqi)$')) AS DOUBLE) END,
         no2_aqi IS NULL AS no2_lacks, o3_aqi IS NULL AS o3_lacks, so2_aqi IS NULL AS so2_lacks, co_aqi IS NULL AS co_lacks,
         no2_mean IS NOT NULL AND no2_1st_max_value IS NOT NULL AND no2_1st_max_hour IS NOT NULL
           AND o3_mean IS NOT NULL AND o3_1st_max_value IS NOT NULL AND o3_1st_max_hour IS NOT NULL
           AND so2_mean IS NOT NULL AND so2_1st_max_value IS NOT NULL AND so2_1st_max_hour IS NOT NULL
           AND co_mean IS NOT NULL AND co_1st_max_value IS NOT NULL AND co_1st_max_hour IS NOT NULL AS complete
  FROM daily_raw
),
pairs AS (
  SELECT 'no2' AS p, no2_1st_max_value AS top, no2_aqi AS aqi FROM numbers
  UNION ALL SELECT 'o3', o3_1st_max_value, o3_aqi FROM numbers
  UNION ALL SELECT 'so2', so2_1st_max_value, so2_aqi FROM numbers
  UNION ALL SELECT 'co', co_1st_max_value, co_aqi FROM numbers
),
counted AS (SELECT p, top, aqi, count(*) AS n FROM pairs WHERE NOT isnan(top) AND NOT isnan(aqi) GROUP BY ALL),
usual AS (SELECT p, top, aqi FROM counted QUALIFY row_number() OVER (PARTITION BY p, top ORDER BY n DESC, aqi) = 1),
-- The smallest maximum also serves everything below it.
steps AS (SELECT * FROM usual UNION ALL SELECT p, CAST('-inf' AS DOUBLE), arg_min(aqi, top) FROM usual GROUP BY p),
wanted AS (
  SELECT *,
         CASE WHEN no2_lacks AND NOT isnan(no2_1st_max_value) THEN no2_1st_max_value END AS no2_top,
         CASE WHEN o3_lacks AND NOT isnan(o3_1st_max_value) THEN o3_1st_max_value END AS o3_top,
         CASE WHEN so2_lacks AND NOT isnan(so2_1st_max_value) THEN so2_1st_max_value END AS so2_top,
         CASE WHEN co_lacks AND NOT isnan(co_1st_max_value) THEN co_1st_max_value END AS co_top
  FROM numbers
  WHERE complete AND (no2_lacks OR o3_lacks OR so2_lacks OR co_lacks)
)
SELECT site_num, address, state, county, city, date,
       no2_mean AS NO2_mean, no2_1st_max_value AS NO2_day_max, no2_1st_max_hour AS NO2_hour_max, coalesce(w.no2_aqi, a.aqi) AS NO2_AQI,
       o3_mean AS O3_mean, o3_1st_max_value AS O3_day_max, o3_1st_max_hour AS O3_hour_max, coalesce(w.o3_aqi, b.aqi) AS O3_AQI,
       so2_mean AS SO2_mean, so2_1st_max_value AS SO2_day_max, so2_1st_max_hour AS SO2_hour_max, coalesce(w.so2_aqi, c.aqi) AS SO2_AQI,
       co_mean AS CO_mean, co_1st_max_value AS CO_day_max, co_1st_max_hour AS CO_hour_max, coalesce(w.co_aqi, d.aqi) AS CO_AQI,
       CAST((a.aqi IS NOT NULL)::INT + (b.aqi IS NOT NULL)::INT + (c.aqi IS NOT NULL)::INT + (d.aqi IS NOT NULL)::INT AS INT) AS filled
FROM wanted w
ASOF LEFT JOIN (SELECT top, aqi FROM steps WHERE p = 'no2') a ON w.no2_top >= a.top
ASOF LEFT JOIN (SELECT top, aqi FROM steps WHERE p = 'o3') b ON w.o3_top >= b.top
ASOF LEFT JOIN (SELECT top, aqi FROM steps WHERE p = 'so2') c ON w.so2_top >= c.top
ASOF LEFT JOIN (SELECT top, aqi FROM steps WHERE p = 'co') d ON w.co_top >= d.top
