-- Mastery of each knowledge point by member from all answers at once.
WITH answers AS ({ingest_answer}),
links AS (SELECT DISTINCT pointid, questionid, dn FROM ({ingest_point_question}) WHERE pointid <> 0 AND questionid <> 0 AND dn IS NOT NULL),
points AS (SELECT pointid, dn, count(*) AS questions FROM links GROUP BY pointid, dn)
SELECT a.userid, l.pointid, p.questions, count(DISTINCT a.questionid) AS answered,
  count(DISTINCT CASE WHEN a.question_answer = 1 THEN a.questionid END) AS correct, a.dn
FROM answers a JOIN links l ON a.questionid = l.questionid AND a.dn = l.dn JOIN points p ON l.pointid = p.pointid AND l.dn = p.dn
WHERE a.userid <> 0
GROUP BY a.userid, l.pointid, p.questions, a.dn
