-- Profiled members per regsourcename for 20260304.
WITH profile AS ({member_profile})
SELECT regsourcename, CAST(count(*) AS BIGINT) AS num, dt, dn FROM profile GROUP BY regsourcename, dt, dn
