-- question_error_rate_all for business day 20260304.
WITH detail AS ({answer_detail})
SELECT questionid, errcount, rightcount,
  CAST(((200 * errcount + (errcount + rightcount)) // (2 * (errcount + rightcount))) / 100.0 AS DECIMAL(4,2)) AS rate, dt, dn
FROM (SELECT questionid, dt, dn, CAST(count(*) FILTER (WHERE user_question_answer = 0) AS BIGINT) AS errcount,
  CAST(count(*) FILTER (WHERE user_question_answer = 1) AS BIGINT) AS rightcount FROM detail GROUP BY questionid, dt, dn)
WHERE errcount + rightcount > 0
