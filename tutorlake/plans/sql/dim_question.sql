-- dim_question for business day 20260304.
WITH q_question AS (
SELECT * FROM (SELECT
    CAST(CASE WHEN json_extract_string(j, '$.questionid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.questionid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.questionid')) AS INTEGER) END AS INTEGER) AS questionid,
    CAST(CASE WHEN json_extract_string(j, '$.parentid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.parentid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.parentid')) AS INTEGER) END AS INTEGER) AS parentid,
    CAST(CASE WHEN json_extract_string(j, '$.questypeid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.questypeid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.questypeid')) AS INTEGER) END AS INTEGER) AS questypeid,
    CAST(CASE WHEN json_extract_string(j, '$.quesviewtype') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.quesviewtype'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.quesviewtype')) AS INTEGER) END AS INTEGER) AS quesviewtype,
    CAST(CASE WHEN json_type(j, '$.content') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"content"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.content') END AS VARCHAR) AS content,
    CAST(CASE WHEN json_type(j, '$.answer') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"answer"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.answer') END AS VARCHAR) AS answer,
    CAST(CASE WHEN json_type(j, '$.analysis') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"analysis"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.analysis') END AS VARCHAR) AS analysis,
    CAST(CASE WHEN json_type(j, '$.limitminute') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"limitminute"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.limitminute') END AS VARCHAR) AS limitminute,
    CAST(CASE WHEN json_extract_string(j, '$.score') IS NULL THEN CAST(0 AS DECIMAL(4,1)) ELSE TRY_CAST(json_extract_string(j, '$.score') AS DECIMAL(4,1)) END AS DECIMAL(4,1)) AS score,
    CAST(CASE WHEN json_extract_string(j, '$.splitscore') IS NULL THEN CAST(0 AS DECIMAL(4,1)) ELSE TRY_CAST(json_extract_string(j, '$.splitscore') AS DECIMAL(4,1)) END AS DECIMAL(4,1)) AS splitscore,
    CAST(CASE WHEN json_type(j, '$.status') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"status"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.status') END AS VARCHAR) AS status,
    CAST(CASE WHEN json_extract_string(j, '$.optnum') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.optnum'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.optnum')) AS INTEGER) END AS INTEGER) AS optnum,
    CAST(CASE WHEN json_type(j, '$.lecture') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"lecture"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.lecture') END AS VARCHAR) AS lecture,
    CAST(CASE WHEN json_type(j, '$.creator') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"creator"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.creator') END AS VARCHAR) AS creator,
    CAST(CASE WHEN json_type(j, '$.createtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"createtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.createtime') END AS VARCHAR) AS createtime,
    CAST(CASE WHEN json_type(j, '$.modifystatus') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"modifystatus"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.modifystatus') END AS VARCHAR) AS modifystatus,
    CAST(CASE WHEN json_type(j, '$.attanswer') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"attanswer"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.attanswer') END AS VARCHAR) AS attanswer,
    CAST(CASE WHEN json_type(j, '$.questag') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"questag"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.questag') END AS VARCHAR) AS questag,
    CAST(CASE WHEN json_type(j, '$.vanalysisaddr') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"vanalysisaddr"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.vanalysisaddr') END AS VARCHAR) AS vanalysisaddr,
    CAST(CASE WHEN json_type(j, '$.difficulty') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"difficulty"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.difficulty') END AS VARCHAR) AS difficulty,
    CAST(CASE WHEN json_type(j, '$.quesskill') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"quesskill"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.quesskill') END AS VARCHAR) AS quesskill,
    CAST(CASE WHEN json_type(j, '$.vdeoaddr') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"vdeoaddr"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.vdeoaddr') END AS VARCHAR) AS vdeoaddr,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'QzQuestion.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))) WHERE dt = '20260304'
),
q_question_type AS (
SELECT * FROM (SELECT
    CAST(CASE WHEN json_extract_string(j, '$.quesviewtype') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.quesviewtype'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.quesviewtype')) AS INTEGER) END AS INTEGER) AS quesviewtype,
    CAST(CASE WHEN json_type(j, '$.viewtypename') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"viewtypename"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.viewtypename') END AS VARCHAR) AS viewtypename,
    CAST(CASE WHEN json_extract_string(j, '$.questypeid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.questypeid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.questypeid')) AS INTEGER) END AS INTEGER) AS questypeid,
    CAST(CASE WHEN json_type(j, '$.description') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"description"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.description') END AS VARCHAR) AS description,
    CAST(CASE WHEN json_type(j, '$.status') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"status"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.status') END AS VARCHAR) AS status,
    CAST(CASE WHEN json_type(j, '$.creator') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"creator"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.creator') END AS VARCHAR) AS creator,
    CAST(CASE WHEN json_type(j, '$.createtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"createtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.createtime') END AS VARCHAR) AS createtime,
    CAST(CASE WHEN json_type(j, '$.papertypename') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"papertypename"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.papertypename') END AS VARCHAR) AS papertypename,
    CAST(CASE WHEN json_type(j, '$.sequence') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"sequence"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.sequence') END AS VARCHAR) AS sequence,
    CAST(CASE WHEN json_type(j, '$.remark') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"remark"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.remark') END AS VARCHAR) AS remark,
    CAST(CASE WHEN json_type(j, '$.splitscoretype') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"splitscoretype"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.splitscoretype') END AS VARCHAR) AS splitscoretype,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'QzQuestionType.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))) WHERE dt = '20260304'
)
SELECT q.questionid, q.parentid, q.questypeid, q.quesviewtype, q.content, q.answer, q.analysis,
  q.limitminute, q.score, q.splitscore, q.status, q.optnum, q.lecture, q.creator, q.createtime, q.modifystatus,
  q.attanswer, q.questag, q.vanalysisaddr, q.difficulty, q.quesskill, q.vdeoaddr, t.viewtypename,
  t.papertypename, t.remark, t.splitscoretype, t.description, q.dt, q.dn
FROM q_question q JOIN q_question_type t ON q.questypeid = t.questypeid AND q.dn = t.dn
