-- Gaps between successive reported days of a site.
WITH days AS (
    SELECT DISTINCT state, county, site_num, date FROM site_days
    WHERE state IS NOT NULL AND county IS NOT NULL AND site_num IS NOT NULL AND date IS NOT NULL
),
steps AS (
    SELECT state, county, site_num, date AS last_day,
           lead(date) OVER (PARTITION BY state, county, site_num ORDER BY date) AS next_day
    FROM days
)
SELECT state, county, site_num, last_day, next_day, CAST(next_day - last_day - 1 AS INTEGER) AS missing_days
FROM steps WHERE next_day - last_day > 1
