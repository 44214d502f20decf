-- Rolling sample standard deviation of each AQI over a city's last 30 rows.
SELECT city, site_num, date, NO2_AQI, O3_AQI, SO2_AQI, CO_AQI,
       stddev_samp(NO2_AQI) OVER w AS stddev_NO2,
       stddev_samp(O3_AQI) OVER w AS stddev_O3,
       stddev_samp(SO2_AQI) OVER w AS stddev_SO2,
       stddev_samp(CO_AQI) OVER w AS stddev_CO
FROM site_days
WINDOW w AS (PARTITION BY city ORDER BY date ASC NULLS FIRST, site_num ASC NULLS FIRST, NO2_AQI ASC NULLS FIRST, O3_AQI ASC NULLS FIRST, SO2_AQI ASC NULLS FIRST, CO_AQI ASC NULLS FIRST
             ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
