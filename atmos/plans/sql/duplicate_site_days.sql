-- Site-days reported more than once, with the number of distinct whole rows.
SELECT state, county, site_num, date, count(*) AS rows,
       count(DISTINCT {'site_num': site_num, 'address': address, 'state': state, 'county': county, 'city': city, 'date': date, 'NO2_mean': NO2_mean, 'NO2_day_max': NO2_day_max, 'NO2_hour_max': NO2_hour_max, 'NO2_AQI': NO2_AQI, 'O3_mean': O3_mean, 'O3_day_max': O3_day_max, 'O3_hour_max': O3_hour_max, 'O3_AQI': O3_AQI, 'SO2_mean': SO2_mean, 'SO2_day_max': SO2_day_max, 'SO2_hour_max': SO2_hour_max, 'SO2_AQI': SO2_AQI, 'CO_mean': CO_mean, 'CO_day_max': CO_day_max, 'CO_hour_max': CO_hour_max, 'CO_AQI': CO_AQI}) AS versions
FROM site_days
GROUP BY state, county, site_num, date
HAVING count(*) > 1
