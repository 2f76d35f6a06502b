-- Sales detail for 20260304: cart lines with course and same-day payment.
WITH s_cart AS (
SELECT * FROM (SELECT
    CAST(CASE WHEN regexp_full_match(json_extract_string(j, '$.courseid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.courseid')) AS INTEGER) END AS INTEGER) AS courseid,
    CAST(CASE WHEN json_type(j, '$.orderid') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"orderid"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.orderid') END AS VARCHAR) AS orderid,
    CAST(CASE WHEN json_type(j, '$.coursename') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"coursename"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.coursename') END AS VARCHAR) AS coursename,
    CAST(TRY_CAST(json_extract_string(j, '$.discount') AS DECIMAL(10,4)) AS DECIMAL(10,4)) AS discount,
    CAST(TRY_CAST(json_extract_string(j, '$.sellmoney') AS DECIMAL(10,4)) AS DECIMAL(10,4)) AS sellmoney,
    CAST(TRY_CAST(json_extract_string(j, '$.createtime') AS TIMESTAMP) AS TIMESTAMP) AS createtime,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM cart_log) WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))) WHERE dt = '20260304'
),
s_sale_course AS (
SELECT * FROM (SELECT
    CAST(CASE WHEN regexp_full_match(json_extract_string(j, '$.courseid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.courseid')) AS INTEGER) END AS INTEGER) AS courseid,
    CAST(CASE WHEN json_type(j, '$.coursename') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"coursename"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.coursename') END AS VARCHAR) AS coursename,
    CAST(CASE WHEN json_type(j, '$.status') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"status"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.status') END AS VARCHAR) AS status,
    CAST(CASE WHEN regexp_full_match(json_extract_string(j, '$.pointlistid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.pointlistid')) AS INTEGER) END AS INTEGER) AS pointlistid,
    CAST(CASE WHEN regexp_full_match(json_extract_string(j, '$.majorid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.majorid')) AS INTEGER) END AS INTEGER) AS majorid,
    CAST(CASE WHEN regexp_full_match(json_extract_string(j, '$.chapterid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.chapterid')) AS INTEGER) END AS INTEGER) AS chapterid,
    CAST(CASE WHEN json_type(j, '$.chaptername') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"chaptername"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.chaptername') END AS VARCHAR) AS chaptername,
    CAST(CASE WHEN regexp_full_match(json_extract_string(j, '$.edusubjectid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.edusubjectid')) AS INTEGER) END AS INTEGER) AS edusubjectid,
    CAST(CASE WHEN json_type(j, '$.edusubjectname') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"edusubjectname"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.edusubjectname') END AS VARCHAR) AS edusubjectname,
    CAST(CASE WHEN regexp_full_match(json_extract_string(j, '$.teacherid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.teacherid')) AS INTEGER) END AS INTEGER) AS teacherid,
    CAST(CASE WHEN json_type(j, '$.teachername') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"teachername"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.teachername') END AS VARCHAR) AS teachername,
    CAST(CASE WHEN json_type(j, '$.coursemanager') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"coursemanager"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.coursemanager') END AS VARCHAR) AS coursemanager,
    CAST(TRY_CAST(json_extract_string(j, '$.money') AS DECIMAL(10,4)) AS DECIMAL(10,4)) AS money,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'salecourse.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))) WHERE dt = '20260304'
),
s_course_payment AS (
SELECT * FROM (SELECT
    CAST(CASE WHEN json_type(j, '$.orderid') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"orderid"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.orderid') END AS VARCHAR) AS orderid,
    CAST(TRY_CAST(json_extract_string(j, '$.discount') AS DECIMAL(10,4)) AS DECIMAL(10,4)) AS discount,
    CAST(TRY_CAST(json_extract_string(j, '$.paymoney') AS DECIMAL(10,4)) AS DECIMAL(10,4)) AS paymoney,
    CAST(TRY_CAST(coalesce(json_extract_string(j, '$.createitme'), json_extract_string(j, '$.createtime')) AS TIMESTAMP) AS TIMESTAMP) AS createtime,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM course_payment_log) WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))) WHERE dt = '20260304'
)
SELECT c.courseid, k.coursename, k.status, k.pointlistid, k.majorid, k.chapterid, k.chaptername, k.edusubjectid,
  k.edusubjectname, k.teacherid, k.teachername, k.coursemanager, k.money, c.orderid, c.discount AS cart_discount,
  c.sellmoney, c.createtime AS cart_createtime, p.discount AS pay_discount, p.paymoney, p.createtime AS pay_createtime,
  c.dt, c.dn
FROM s_cart c LEFT JOIN s_sale_course k ON c.courseid = k.courseid AND c.dt = k.dt AND c.dn = k.dn
LEFT JOIN s_course_payment p ON c.orderid = p.orderid AND c.dt = p.dt AND c.dn = p.dn
