WITH days AS (
  SELECT state, county, site_num, date, year(date) AS year,
    max(CASE WHEN NOT isnan(NO2_day_max) THEN NO2_day_max END) AS NO2,
    max(CASE WHEN NOT isnan(SO2_day_max) THEN SO2_day_max END) AS SO2
  FROM site_days
  WHERE state IS NOT NULL AND county IS NOT NULL AND site_num IS NOT NULL AND date IS NOT NULL
  GROUP BY ALL
), long AS (
  SELECT state, county, site_num, 'NO2' AS pollutant, year, NO2 AS value, 50 AS share FROM days WHERE NO2 IS NOT NULL
  UNION ALL
  SELECT state, county, site_num, 'SO2', year, SO2, 100 FROM days WHERE SO2 IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY state, county, site_num, pollutant, year) AS n
  FROM long WINDOW w AS (PARTITION BY state, county, site_num, pollutant, year ORDER BY value DESC)
), yearly AS (
  SELECT state, county, site_num, pollutant, year, n AS days, value AS annual_value
  FROM ranked WHERE place = (n + share - 1) // share
), joined AS (
  SELECT a.state, a.county, a.site_num, a.pollutant, a.year, a.days, a.annual_value,
    count(*) AS years, avg(b.annual_value) AS design_value
  FROM yearly a JOIN yearly b USING (state, county, site_num, pollutant)
  WHERE b.year BETWEEN a.year - 2 AND a.year
  GROUP BY ALL
)
SELECT state, county, site_num, pollutant, year, days, annual_value, CAST(years AS INT) AS years, design_value,
  CASE WHEN years = 3 THEN design_value <= CASE pollutant WHEN 'NO2' THEN 100 ELSE 75 END END AS meets_standard
FROM joined
