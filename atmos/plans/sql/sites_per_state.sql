-- Distinct site numbers per state, NULL counting as a value.
SELECT state, count(*) AS unique_sites
FROM (SELECT DISTINCT state, site_num FROM site_days)
GROUP BY state
ORDER BY state ASC NULLS FIRST
