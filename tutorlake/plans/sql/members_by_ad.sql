-- Profiled members per adname for 20260304.
WITH profile AS ({member_profile})
SELECT adname, CAST(count(*) AS BIGINT) AS num, dt, dn FROM profile GROUP BY adname, dt, dn
