-- Profiled members per vip_level for 20260304.
WITH profile AS ({member_profile})
SELECT vip_level, CAST(count(*) AS BIGINT) AS num, dt, dn FROM profile GROUP BY vip_level, dt, dn
