-- Five cities with the highest ozone AQI, each site of a city weighted equally.
WITH kept AS (
  SELECT site_num, city, O3_AQI,
         row_number() OVER (PARTITION BY site_num, date
                            ORDER BY city ASC NULLS FIRST, O3_AQI ASC NULLS FIRST) AS rn
  FROM site_days
  WHERE city IS NOT NULL AND city <> 'Not in a city'
), per_site AS (
  SELECT site_num, city, avg(O3_AQI) AS v FROM kept WHERE rn = 1 GROUP BY site_num, city
)
SELECT city, avg(v) AS O3_AQI FROM per_site GROUP BY city
ORDER BY O3_AQI DESC NULLS LAST, city ASC NULLS FIRST
LIMIT 5
