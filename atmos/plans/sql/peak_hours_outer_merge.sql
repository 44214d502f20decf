-- Four per-pollutant peak-hour tables merged by county with full outer joins (NULL never matches).
WITH long AS (
  SELECT county, 'NO2' AS p, NO2_hour_max AS h FROM site_days
  UNION ALL SELECT county, 'O3' AS p, O3_hour_max AS h FROM site_days
  UNION ALL SELECT county, 'SO2' AS p, SO2_hour_max AS h FROM site_days
  UNION ALL SELECT county, 'CO' AS p, CO_hour_max AS h FROM site_days
), counted AS (
  SELECT county, p, h, count(*) AS n FROM long GROUP BY county, p, h
), modes AS (
  SELECT *, row_number() OVER (PARTITION BY county, p ORDER BY n DESC, h ASC NULLS FIRST) AS rn FROM counted
),
no2 AS (SELECT county, h AS NO2_hour_max, n AS max_hour_count_no2 FROM modes WHERE rn = 1 AND p = 'NO2'),
o3 AS (SELECT county, h AS O3_hour_max, n AS max_hour_count_o3 FROM modes WHERE rn = 1 AND p = 'O3'),
so2 AS (SELECT county, h AS SO2_hour_max, n AS max_hour_count_so2 FROM modes WHERE rn = 1 AND p = 'SO2'),
co AS (SELECT county, h AS CO_hour_max, n AS max_hour_count_co FROM modes WHERE rn = 1 AND p = 'CO')
SELECT coalesce(no2.county, o3.county, so2.county, co.county) AS county,
       NO2_hour_max, max_hour_count_no2, O3_hour_max, max_hour_count_o3,
       SO2_hour_max, max_hour_count_so2, CO_hour_max, max_hour_count_co
FROM no2
FULL JOIN o3 ON no2.county = o3.county
FULL JOIN so2 ON coalesce(no2.county, o3.county) = so2.county
FULL JOIN co ON coalesce(no2.county, o3.county, so2.county) = co.county
