-- Most frequent peak hour per county and pollutant, ties to the earliest hour, NULL lowest.
WITH long AS (
  SELECT county, 'NO2' AS p, NO2_hour_max AS h FROM site_days
  UNION ALL SELECT county, 'O3' AS p, O3_hour_max AS h FROM site_days
  UNION ALL SELECT county, 'SO2' AS p, SO2_hour_max AS h FROM site_days
  UNION ALL SELECT county, 'CO' AS p, CO_hour_max AS h FROM site_days
), counted AS (
  SELECT county, p, h, count(*) AS n FROM long GROUP BY county, p, h
), modes AS (
  SELECT *, row_number() OVER (PARTITION BY county, p ORDER BY n DESC, h ASC NULLS FIRST) AS rn FROM counted
)
SELECT county,
       max(CASE WHEN p = 'NO2' THEN h END) AS NO2_hour_max, max(CASE WHEN p = 'NO2' THEN n END) AS max_hour_count_no2,
       max(CASE WHEN p = 'O3' THEN h END) AS O3_hour_max, max(CASE WHEN p = 'O3' THEN n END) AS max_hour_count_o3,
       max(CASE WHEN p = 'SO2' THEN h END) AS SO2_hour_max, max(CASE WHEN p = 'SO2' THEN n END) AS max_hour_count_so2,
       max(CASE WHEN p = 'CO' THEN h END) AS CO_hour_max, max(CASE WHEN p = 'CO' THEN n END) AS max_hour_count_co
FROM modes WHERE rn = 1
GROUP BY county
ORDER BY county ASC NULLS FIRST
