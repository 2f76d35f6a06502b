-- paper_pass_rate_strict for business day 20260304.
WITH detail AS ({answer_detail})
SELECT paperviewid, paperviewname, unpasscount, passcount,
  CAST(((200 * passcount + (unpasscount + passcount)) // (2 * (unpasscount + passcount))) / 100.0 AS DECIMAL(4,2)) AS rate,
  dt, dn
FROM (SELECT paperviewid, paperviewname, dt, dn, CAST(count(*) FILTER (WHERE score BETWEEN 0 AND 60) AS BIGINT) AS unpasscount,
  CAST(count(*) FILTER (WHERE score > 60) AS BIGINT) AS passcount FROM detail GROUP BY paperviewid, paperviewname, dt, dn)
WHERE unpasscount > 0 AND passcount > 0
