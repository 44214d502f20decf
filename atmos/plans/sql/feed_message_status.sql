-- Raw feed messages counted by reported status; NULL for non-objects and missing status.
WITH msgs AS (
  SELECT "offset", "partition", decode(value) AS v,
         coalesce(CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' END, false) AS ok
  FROM feed_messages
)
SELECT CASE WHEN ok THEN CASE WHEN json_type(v, '$.status') = 'VARCHAR' THEN json_extract_string(v, '$.status') END END AS status, count(*) AS messages
FROM msgs GROUP BY 1
