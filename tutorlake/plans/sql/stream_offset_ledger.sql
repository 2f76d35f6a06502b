-- The ledger after register_group consumed the whole topic.
SELECT groupid, topic, partition, untilOffset FROM offset_ledger WHERE groupid <> 'register_group'
UNION ALL
SELECT 'register_group' AS groupid, coalesce(l.topic, t.topic) AS topic, coalesce(l.partition, t.partition) AS partition,
  CAST(greatest(coalesce(l.untilOffset, -1), coalesce(t.reached, -1)) AS BIGINT) AS untilOffset
FROM (SELECT * FROM offset_ledger WHERE groupid = 'register_group') l
FULL JOIN (SELECT topic, partition, max("offset") + 1 AS reached FROM register_topic GROUP BY topic, partition) t
  ON l.topic = t.topic AND l.partition = t.partition
