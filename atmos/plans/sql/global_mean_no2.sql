-- Mean over site numbers of each site's mean daily NO2; a repeated site-day keeps its
-- smallest value, or NULL when any copy is NULL.
WITH per_day AS (
  SELECT site_num, date,
         CASE WHEN count(*) = count(NO2_mean) THEN min(NO2_mean) END AS v
  FROM site_days GROUP BY site_num, date
), per_site AS (
  SELECT site_num, avg(v) AS v FROM per_day GROUP BY site_num
)
SELECT avg(v) AS NO2_global_mean FROM per_site
