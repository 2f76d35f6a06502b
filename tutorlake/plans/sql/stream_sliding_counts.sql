-- Registrations per channel in 60 s windows sliding every 6 s, by arrival time.
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, app_name,
  CAST(count(*) AS BIGINT) AS registrations
FROM (SELECT app_name, (epoch_us("timestamp") // 6000000) * 6000000 - k * 6000000 AS ws
      FROM (SELECT partition, "offset", timezone('UTC', "timestamp") AS "timestamp", f[1] AS uid,
  CASE f[2] WHEN '1' THEN 'pc' WHEN '2' THEN 'APP' ELSE 'other' END AS app_name,
  TRY_STRPTIME(f[3], '%Y-%m-%d %H:%M:%S') AS event_time
FROM (SELECT *, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM register_topic)
WHERE len(f) = 3), range(0, 10) t(k))
GROUP BY ws, app_name
