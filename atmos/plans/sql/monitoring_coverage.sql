-- Rows, distinct sites and distinct days with data per state and year.
SELECT state, CAST(year(date) AS INTEGER) AS year, count(*) AS rows,
       count(DISTINCT {'county': county, 'site_num': site_num}) AS sites,
       count(DISTINCT date) AS days
FROM site_days
GROUP BY 1, 2
ORDER BY state ASC NULLS FIRST, year ASC NULLS FIRST
