-- paper_bottom_rank for business day 20260304.
WITH detail AS ({answer_detail})
SELECT userid, paperviewid, paperviewname, chaptername, pointname, sitecoursename, coursename, majorname, shortname, papername, score, dt, dn, CAST(rk AS INTEGER) AS rk FROM (
  SELECT *, rank() OVER (PARTITION BY paperviewid ORDER BY score ASC NULLS FIRST) AS rk FROM detail) WHERE rk <= 3
