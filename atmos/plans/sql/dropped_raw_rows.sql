-- Raw rows with at least one missing measure, and how many are missing.
SELECT *, CAST(no2_mean IS NULL AS INTEGER) + CAST(no2_1st_max_value IS NULL AS INTEGER) + CAST(no2_1st_max_hour IS NULL AS INTEGER) + CAST(no2_aqi IS NULL AS INTEGER) + CAST(o3_mean IS NULL AS INTEGER) + CAST(o3_1st_max_value IS NULL AS INTEGER) + CAST(o3_1st_max_hour IS NULL AS INTEGER) + CAST(o3_aqi IS NULL AS INTEGER) + CAST(so2_mean IS NULL AS INTEGER) + CAST(so2_1st_max_value IS NULL AS INTEGER) + CAST(so2_1st_max_hour IS NULL AS INTEGER) + CAST(so2_aqi IS NULL AS INTEGER) + CAST(co_mean IS NULL AS INTEGER) + CAST(co_1st_max_value IS NULL AS INTEGER) + CAST(co_1st_max_hour IS NULL AS INTEGER) + CAST(co_aqi IS NULL AS INTEGER) AS missing_measures
FROM daily_raw
WHERE no2_mean IS NULL
   OR no2_1st_max_value IS NULL
   OR no2_1st_max_hour IS NULL
   OR no2_aqi IS NULL
   OR o3_mean IS NULL
   OR o3_1st_max_value IS NULL
   OR o3_1st_max_hour IS NULL
   OR o3_aqi IS NULL
   OR so2_mean IS NULL
   OR so2_1st_max_value IS NULL
   OR so2_1st_max_hour IS NULL
   OR so2_aqi IS NULL
   OR co_mean IS NULL
   OR co_1st_max_value IS NULL
   OR co_1st_max_hour IS NULL
   OR co_aqi IS NULL
