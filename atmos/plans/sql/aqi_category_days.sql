-- Site-days per state, year and AQI category of the overall AQI (largest of the four),
-- one row per (state, county, site_num, date): the smallest by the four AQIs.
WITH kept AS (
  SELECT state, date, greatest(NO2_AQI, O3_AQI, SO2_AQI, CO_AQI) AS overall,
         row_number() OVER (PARTITION BY state, county, site_num, date
                            ORDER BY NO2_AQI ASC NULLS FIRST, O3_AQI ASC NULLS FIRST,
                                     SO2_AQI ASC NULLS FIRST, CO_AQI ASC NULLS FIRST) AS rn
  FROM site_days
)
SELECT state, CAST(year(date) AS INTEGER) AS year,
       CASE WHEN overall IS NULL OR isnan(overall) THEN NULL
            WHEN overall <= 50 THEN 'Good'
            WHEN overall <= 100 THEN 'Moderate'
            WHEN overall <= 150 THEN 'Unhealthy for Sensitive Groups'
            WHEN overall <= 200 THEN 'Unhealthy'
            WHEN overall <= 300 THEN 'Very Unhealthy'
            ELSE 'Hazardous' END AS category,
       count(*) AS site_days
FROM kept WHERE rn = 1
GROUP BY 1, 2, 3
ORDER BY state ASC NULLS FIRST, year ASC NULLS FIRST, category ASC NULLS FIRST
