-- One whole row per (state, county, site_num, date): the smallest by the sixteen measures, address, city.
SELECT site_num, address, state, county, city, date, NO2_mean, NO2_day_max, NO2_hour_max, NO2_AQI, O3_mean, O3_day_max, O3_hour_max, O3_AQI, SO2_mean, SO2_day_max, SO2_hour_max, SO2_AQI, CO_mean, CO_day_max, CO_hour_max, CO_AQI
FROM (
  SELECT *, row_number() OVER (PARTITION BY state, county, site_num, date ORDER BY NO2_mean ASC NULLS FIRST, NO2_day_max ASC NULLS FIRST, NO2_hour_max ASC NULLS FIRST, NO2_AQI ASC NULLS FIRST, O3_mean ASC NULLS FIRST, O3_day_max ASC NULLS FIRST, O3_hour_max ASC NULLS FIRST, O3_AQI ASC NULLS FIRST, SO2_mean ASC NULLS FIRST, SO2_day_max ASC NULLS FIRST, SO2_hour_max ASC NULLS FIRST, SO2_AQI ASC NULLS FIRST, CO_mean ASC NULLS FIRST, CO_day_max ASC NULLS FIRST, CO_hour_max ASC NULLS FIRST, CO_AQI ASC NULLS FIRST, address ASC NULLS FIRST, city ASC NULLS FIRST) AS rn
  FROM site_days
) WHERE rn = 1
