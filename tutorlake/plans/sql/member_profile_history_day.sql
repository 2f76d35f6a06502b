-- Member profiles of 20260304, each with the payment history version valid on that day.
SELECT p.* EXCLUDE (dt, dn), h.start_time AS history_start_time, h.paymoney AS history_paymoney, h.vip_level AS history_vip_level, p.dt, p.dn
FROM ({member_profile}) p LEFT JOIN ({member_history_backfill}) h
  ON p.uid = h.uid AND p.dn = h.dn AND h.start_time <= '2026-03-04' AND h.end_time > '2026-03-04'
