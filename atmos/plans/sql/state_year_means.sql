-- Mean concentration and mean AQI of each pollutant per state and year.
SELECT state, CAST(year(date) AS INTEGER) AS year,
       avg(NO2_mean) AS mean_NO2,
       avg(O3_mean) AS mean_O3,
       avg(SO2_mean) AS mean_SO2,
       avg(CO_mean) AS mean_CO,
       avg(NO2_AQI) AS aqi_NO2,
       avg(O3_AQI) AS aqi_O3,
       avg(SO2_AQI) AS aqi_SO2,
       avg(CO_AQI) AS aqi_CO
FROM site_days
GROUP BY 1, 2
ORDER BY state ASC NULLS FIRST, year ASC NULLS FIRST
