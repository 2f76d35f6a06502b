-- Accepted registration records.
SELECT partition, "offset", timezone('UTC', "timestamp") AS "timestamp", f[1] AS uid,
  CASE f[2] WHEN '1' THEN 'pc' WHEN '2' THEN 'APP' ELSE 'other' END AS app_name,
  TRY_STRPTIME(f[3], '%Y-%m-%d %H:%M:%S') AS event_time
FROM (SELECT *, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM register_topic)
WHERE len(f) = 3
