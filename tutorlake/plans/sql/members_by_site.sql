-- Profiled members per sitename for 20260304.
WITH profile AS ({member_profile})
SELECT sitename, CAST(count(*) AS BIGINT) AS num, dt, dn FROM profile GROUP BY sitename, dt, dn
