-- Profiled members per appregurl for 20260304.
WITH profile AS ({member_profile})
SELECT appregurl, CAST(count(*) AS BIGINT) AS num, dt, dn FROM profile GROUP BY appregurl, dt, dn
