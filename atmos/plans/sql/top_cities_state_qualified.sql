-- Five (state, city) pairs with the highest ozone AQI; sites are (state, county, number).
WITH kept AS (
  SELECT state, county, site_num, city, O3_AQI,
         row_number() OVER (PARTITION BY state, county, site_num, date
                            ORDER BY O3_AQI ASC NULLS FIRST, city ASC NULLS FIRST) AS rn
  FROM site_days
  WHERE city IS NOT NULL AND city <> 'Not in a city'
), per_site AS (
  SELECT state, county, site_num, city, avg(O3_AQI) AS v FROM kept WHERE rn = 1
  GROUP BY state, county, site_num, city
)
SELECT state, city, avg(v) AS O3_AQI FROM per_site GROUP BY state, city
ORDER BY O3_AQI DESC NULLS LAST, state ASC NULLS FIRST, city ASC NULLS FIRST
LIMIT 5
