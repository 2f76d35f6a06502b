-- dim_major for business day 20260304.
WITH q_major AS (
SELECT * FROM (SELECT
    CAST(CASE WHEN json_extract_string(j, '$.majorid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.majorid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.majorid')) AS INTEGER) END AS INTEGER) AS majorid,
    CAST(CASE WHEN json_extract_string(j, '$.businessid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.businessid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.businessid')) AS INTEGER) END AS INTEGER) AS businessid,
    CAST(CASE WHEN json_extract_string(j, '$.siteid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.siteid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.siteid')) AS INTEGER) END AS INTEGER) AS siteid,
    CAST(CASE WHEN json_type(j, '$.majorname') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"majorname"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.majorname') END AS VARCHAR) AS majorname,
    CAST(CASE WHEN json_type(j, '$.shortname') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"shortname"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.shortname') END AS VARCHAR) AS shortname,
    CAST(CASE WHEN json_type(j, '$.status') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"status"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.status') END AS VARCHAR) AS status,
    CAST(CASE WHEN json_type(j, '$.sequence') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"sequence"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.sequence') END AS VARCHAR) AS sequence,
    CAST(CASE WHEN json_type(j, '$.creator') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"creator"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.creator') END AS VARCHAR) AS creator,
    CAST(CASE WHEN json_type(j, '$.createtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"createtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.createtime') END AS VARCHAR) AS createtime,
    CAST(CASE WHEN json_type(j, '$.columm_sitetype') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"columm_sitetype"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.columm_sitetype') END AS VARCHAR) AS columm_sitetype,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'QzMajor.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))) WHERE dt = '20260304'
),
q_quiz_website AS (
SELECT * FROM (SELECT
    CAST(CASE WHEN json_extract_string(j, '$.siteid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.siteid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.siteid')) AS INTEGER) END AS INTEGER) AS siteid,
    CAST(CASE WHEN json_type(j, '$.sitename') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"sitename"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.sitename') END AS VARCHAR) AS sitename,
    CAST(CASE WHEN json_type(j, '$.domain') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"domain"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.domain') END AS VARCHAR) AS domain,
    CAST(CASE WHEN json_type(j, '$.sequence') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"sequence"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.sequence') END AS VARCHAR) AS sequence,
    CAST(CASE WHEN json_type(j, '$.multicastserver') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"multicastserver"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.multicastserver') END AS VARCHAR) AS multicastserver,
    CAST(CASE WHEN json_type(j, '$.templateserver') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"templateserver"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.templateserver') END AS VARCHAR) AS templateserver,
    CAST(CASE WHEN json_type(j, '$.status') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"status"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.status') END AS VARCHAR) AS status,
    CAST(CASE WHEN json_type(j, '$.creator') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"creator"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.creator') END AS VARCHAR) AS creator,
    CAST(CASE WHEN json_type(j, '$.createtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"createtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.createtime') END AS VARCHAR) AS createtime,
    CAST(CASE WHEN json_type(j, '$.multicastgateway') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"multicastgateway"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.multicastgateway') END AS VARCHAR) AS multicastgateway,
    CAST(CASE WHEN json_type(j, '$.multicastport') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"multicastport"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.multicastport') END AS VARCHAR) AS multicastport,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'QzWebsite.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))) WHERE dt = '20260304'
),
q_business AS (
SELECT * FROM (SELECT
    CAST(CASE WHEN json_extract_string(j, '$.businessid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.businessid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.businessid')) AS INTEGER) END AS INTEGER) AS businessid,
    CAST(CASE WHEN json_type(j, '$.businessname') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"businessname"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.businessname') END AS VARCHAR) AS businessname,
    CAST(CASE WHEN json_type(j, '$.sequence') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"sequence"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.sequence') END AS VARCHAR) AS sequence,
    CAST(CASE WHEN json_type(j, '$.status') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"status"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.status') END AS VARCHAR) AS status,
    CAST(CASE WHEN json_type(j, '$.creator') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"creator"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.creator') END AS VARCHAR) AS creator,
    CAST(CASE WHEN json_type(j, '$.createtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"createtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.createtime') END AS VARCHAR) AS createtime,
    CAST(CASE WHEN json_extract_string(j, '$.siteid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.siteid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.siteid')) AS INTEGER) END AS INTEGER) AS siteid,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'QzBusiness.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))) WHERE dt = '20260304'
)
SELECT m.majorid, m.businessid, m.siteid, m.majorname, m.shortname, m.status, m.sequence,
  m.creator AS major_creator, m.createtime AS major_createtime, b.businessname, w.sitename, w.domain,
  w.multicastserver, w.templateserver, w.multicastgateway, w.multicastport, m.dt, m.dn
FROM q_major m JOIN q_quiz_website w ON m.siteid = w.siteid AND m.dn = w.dn
JOIN q_business b ON m.businessid = b.businessid AND m.dn = b.dn
