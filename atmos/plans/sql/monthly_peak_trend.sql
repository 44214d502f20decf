-- Mean of the daily maxima per calendar month.
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       avg(NO2_day_max) AS NO2_day_max, avg(O3_day_max) AS O3_day_max,
       avg(SO2_day_max) AS SO2_day_max, avg(CO_day_max) AS CO_day_max
FROM site_days
GROUP BY 1, 2
ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST
