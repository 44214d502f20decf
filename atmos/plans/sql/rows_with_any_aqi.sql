-- Daily rows with at least one AQI value.
SELECT * FROM site_days
WHERE NO2_AQI IS NOT NULL OR O3_AQI IS NOT NULL OR SO2_AQI IS NOT NULL OR CO_AQI IS NOT NULL
