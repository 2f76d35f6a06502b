-- Final running totals since the register_group positions.
WITH resumed AS (SELECT t.* FROM register_topic t LEFT JOIN (SELECT * FROM offset_ledger WHERE groupid = 'register_group') l
  ON t.topic = l.topic AND t.partition = l.partition WHERE l.untilOffset IS NULL OR t."offset" >= l.untilOffset)
SELECT app_name, CAST(count(*) AS BIGINT) AS registrations FROM (SELECT partition, "offset", timezone('UTC', "timestamp") AS "timestamp", f[1] AS uid,
  CASE f[2] WHEN '1' THEN 'pc' WHEN '2' THEN 'APP' ELSE 'other' END AS app_name,
  TRY_STRPTIME(f[3], '%Y-%m-%d %H:%M:%S') AS event_time
FROM (SELECT *, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM resumed)
WHERE len(f) = 3) GROUP BY app_name
