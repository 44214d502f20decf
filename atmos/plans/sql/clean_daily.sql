-- Typed daily rows: rows missing a measure dropped, dates and numbers parsed strictly.
SELECT site_num, address, state, county, city,
       CASE WHEN regexp_full_match(date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_local, '%Y-%m-%d') AS DATE) END AS date,
       CASE WHEN regexp_full_match(trim(no2_mean), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(no2_mean) = 'NaN' THEN TRY_CAST(trim(no2_mean) AS DOUBLE) END AS NO2_mean,
       CASE WHEN regexp_full_match(trim(no2_1st_max_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(no2_1st_max_value) = 'NaN' THEN TRY_CAST(trim(no2_1st_max_value) AS DOUBLE) END AS NO2_day_max,
       CASE WHEN regexp_full_match(trim(no2_1st_max_hour), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(no2_1st_max_hour) = 'NaN' THEN TRY_CAST(trim(no2_1st_max_hour) AS DOUBLE) END AS NO2_hour_max,
       CASE WHEN regexp_full_match(trim(no2_aqi), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(no2_aqi) = 'NaN' THEN TRY_CAST(trim(no2_aqi) AS DOUBLE) END AS NO2_AQI,
       CASE WHEN regexp_full_match(trim(o3_mean), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(o3_mean) = 'NaN' THEN TRY_CAST(trim(o3_mean) AS DOUBLE) END AS O3_mean,
       CASE WHEN regexp_full_match(trim(o3_1st_max_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(o3_1st_max_value) = 'NaN' THEN TRY_CAST(trim(o3_1st_max_value) AS DOUBLE) END AS O3_day_max,
       CASE WHEN regexp_full_match(trim(o3_1st_max_hour), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(o3_1st_max_hour) = 'NaN' THEN TRY_CAST(trim(o3_1st_max_hour) AS DOUBLE) END AS O3_hour_max,
       CASE WHEN regexp_full_match(trim(o3_aqi), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(o3_aqi) = 'NaN' THEN TRY_CAST(trim(o3_aqi) AS DOUBLE) END AS O3_AQI,
       CASE WHEN regexp_full_match(trim(so2_mean), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(so2_mean) = 'NaN' THEN TRY_CAST(trim(so2_mean) AS DOUBLE) END AS SO2_mean,
       CASE WHEN regexp_full_match(trim(so2_1st_max_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(so2_1st_max_value) = 'NaN' THEN TRY_CAST(trim(so2_1st_max_value) AS DOUBLE) END AS SO2_day_max,
       CASE WHEN regexp_full_match(trim(so2_1st_max_hour), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(so2_1st_max_hour) = 'NaN' THEN TRY_CAST(trim(so2_1st_max_hour) AS DOUBLE) END AS SO2_hour_max,
       CASE WHEN regexp_full_match(trim(so2_aqi), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(so2_aqi) = 'NaN' THEN TRY_CAST(trim(so2_aqi) AS DOUBLE) END AS SO2_AQI,
       CASE WHEN regexp_full_match(trim(co_mean), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(co_mean) = 'NaN' THEN TRY_CAST(trim(co_mean) AS DOUBLE) END AS CO_mean,
       CASE WHEN regexp_full_match(trim(co_1st_max_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(co_1st_max_value) = 'NaN' THEN TRY_CAST(trim(co_1st_max_value) AS DOUBLE) END AS CO_day_max,
       CASE WHEN regexp_full_match(trim(co_1st_max_hour), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(co_1st_max_hour) = 'NaN' THEN TRY_CAST(trim(co_1st_max_hour) AS DOUBLE) END AS CO_hour_max,
       CASE WHEN regexp_full_match(trim(co_aqi), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(co_aqi) = 'NaN' THEN TRY_CAST(trim(co_aqi) AS DOUBLE) END AS CO_AQI
FROM daily_raw
WHERE no2_mean IS NOT NULL
  AND no2_1st_max_value IS NOT NULL
  AND no2_1st_max_hour IS NOT NULL
  AND no2_aqi IS NOT NULL
  AND o3_mean IS NOT NULL
  AND o3_1st_max_value IS NOT NULL
  AND o3_1st_max_hour IS NOT NULL
  AND o3_aqi IS NOT NULL
  AND so2_mean IS NOT NULL
  AND so2_1st_max_value IS NOT NULL
  AND so2_1st_max_hour IS NOT NULL
  AND so2_aqi IS NOT NULL
  AND co_mean IS NOT NULL
  AND co_1st_max_value IS NOT NULL
  AND co_1st_max_hour IS NOT NULL
  AND co_aqi IS NOT NULL
