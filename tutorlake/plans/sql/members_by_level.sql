-- Profiled members per memberlevel for 20260304.
WITH profile AS ({member_profile})
SELECT memberlevel, CAST(count(*) AS BIGINT) AS num, dt, dn FROM profile GROUP BY memberlevel, dt, dn
