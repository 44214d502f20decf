-- Per raw column: NULL values and values the cleaner cannot parse.
SELECT 'state_code' AS column_name, count(*) FILTER (WHERE state_code IS NULL) AS null_count, CAST(0 AS BIGINT) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'county_code' AS column_name, count(*) FILTER (WHERE county_code IS NULL) AS null_count, CAST(0 AS BIGINT) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'site_num' AS column_name, count(*) FILTER (WHERE site_num IS NULL) AS null_count, CAST(0 AS BIGINT) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'address' AS column_name, count(*) FILTER (WHERE address IS NULL) AS null_count, CAST(0 AS BIGINT) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS null_count, CAST(0 AS BIGINT) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'county' AS column_name, count(*) FILTER (WHERE county IS NULL) AS null_count, CAST(0 AS BIGINT) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS null_count, CAST(0 AS BIGINT) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'date_local' AS column_name, count(*) FILTER (WHERE date_local IS NULL) AS null_count, count(*) FILTER (WHERE date_local IS NOT NULL AND NOT (regexp_full_match(date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date_local, '%Y-%m-%d') IS NOT NULL)) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'no2_units' AS column_name, count(*) FILTER (WHERE no2_units IS NULL) AS null_count, CAST(0 AS BIGINT) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'no2_mean' AS column_name, count(*) FILTER (WHERE no2_mean IS NULL) AS null_count, count(*) FILTER (WHERE no2_mean IS NOT NULL AND NOT (regexp_full_match(trim(no2_mean), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(no2_mean) = 'NaN')) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'no2_1st_max_value' AS column_name, count(*) FILTER (WHERE no2_1st_max_value IS NULL) AS null_count, count(*) FILTER (WHERE no2_1st_max_value IS NOT NULL AND NOT (regexp_full_match(trim(no2_1st_max_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(no2_1st_max_value) = 'NaN')) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'no2_1st_max_hour' AS column_name, count(*) FILTER (WHERE no2_1st_max_hour IS NULL) AS null_count, count(*) FILTER (WHERE no2_1st_max_hour IS NOT NULL AND NOT (regexp_full_match(trim(no2_1st_max_hour), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(no2_1st_max_hour) = 'NaN')) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'no2_aqi' AS column_name, count(*) FILTER (WHERE no2_aqi IS NULL) AS null_count, count(*) FILTER (WHERE no2_aqi IS NOT NULL AND NOT (regexp_full_match(trim(no2_aqi), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(no2_aqi) = 'NaN')) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'o3_units' AS column_name, count(*) FILTER (WHERE o3_units IS NULL) AS null_count, CAST(0 AS BIGINT) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'o3_mean' AS column_name, count(*) FILTER (WHERE o3_mean IS NULL) AS null_count, count(*) FILTER (WHERE o3_mean IS NOT NULL AND NOT (regexp_full_match(trim(o3_mean), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(o3_mean) = 'NaN')) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'o3_1st_max_value' AS column_name, count(*) FILTER (WHERE o3_1st_max_value IS NULL) AS null_count, count(*) FILTER (WHERE o3_1st_max_value IS NOT NULL AND NOT (regexp_full_match(trim(o3_1st_max_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(o3_1st_max_value) = 'NaN')) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'o3_1st_max_hour' AS column_name, count(*) FILTER (WHERE o3_1st_max_hour IS NULL) AS null_count, count(*) FILTER (WHERE o3_1st_max_hour IS NOT NULL AND NOT (regexp_full_match(trim(o3_1st_max_hour), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(o3_1st_max_hour) = 'NaN')) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'o3_aqi' AS column_name, count(*) FILTER (WHERE o3_aqi IS NULL) AS null_count, count(*) FILTER (WHERE o3_aqi IS NOT NULL AND NOT (regexp_full_match(trim(o3_aqi), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(o3_aqi) = 'NaN')) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'so2_units' AS column_name, count(*) FILTER (WHERE so2_units IS NULL) AS null_count, CAST(0 AS BIGINT) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'so2_mean' AS column_name, count(*) FILTER (WHERE so2_mean IS NULL) AS null_count, count(*) FILTER (WHERE so2_mean IS NOT NULL AND NOT (regexp_full_match(trim(so2_mean), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(so2_mean) = 'NaN')) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'so2_1st_max_value' AS column_name, count(*) FILTER (WHERE so2_1st_max_value IS NULL) AS null_count, count(*) FILTER (WHERE so2_1st_max_value IS NOT NULL AND NOT (regexp_full_match(trim(so2_1st_max_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(so2_1st_max_value) = 'NaN')) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'so2_1st_max_hour' AS column_name, count(*) FILTER (WHERE so2_1st_max_hour IS NULL) AS null_count, count(*) FILTER (WHERE so2_1st_max_hour IS NOT NULL AND NOT (regexp_full_match(trim(so2_1st_max_hour), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(so2_1st_max_hour) = 'NaN')) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'so2_aqi' AS column_name, count(*) FILTER (WHERE so2_aqi IS NULL) AS null_count, count(*) FILTER (WHERE so2_aqi IS NOT NULL AND NOT (regexp_full_match(trim(so2_aqi), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(so2_aqi) = 'NaN')) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'co_units' AS column_name, count(*) FILTER (WHERE co_units IS NULL) AS null_count, CAST(0 AS BIGINT) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'co_mean' AS column_name, count(*) FILTER (WHERE co_mean IS NULL) AS null_count, count(*) FILTER (WHERE co_mean IS NOT NULL AND NOT (regexp_full_match(trim(co_mean), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(co_mean) = 'NaN')) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'co_1st_max_value' AS column_name, count(*) FILTER (WHERE co_1st_max_value IS NULL) AS null_count, count(*) FILTER (WHERE co_1st_max_value IS NOT NULL AND NOT (regexp_full_match(trim(co_1st_max_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(co_1st_max_value) = 'NaN')) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'co_1st_max_hour' AS column_name, count(*) FILTER (WHERE co_1st_max_hour IS NULL) AS null_count, count(*) FILTER (WHERE co_1st_max_hour IS NOT NULL AND NOT (regexp_full_match(trim(co_1st_max_hour), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(co_1st_max_hour) = 'NaN')) AS invalid_count FROM daily_raw
UNION ALL
SELECT 'co_aqi' AS column_name, count(*) FILTER (WHERE co_aqi IS NULL) AS null_count, count(*) FILTER (WHERE co_aqi IS NOT NULL AND NOT (regexp_full_match(trim(co_aqi), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR trim(co_aqi) = 'NaN')) AS invalid_count FROM daily_raw
