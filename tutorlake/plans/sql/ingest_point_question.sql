-- Cleaned point_question rows: one per line that is a JSON object.
SELECT
    CAST(CASE WHEN json_extract_string(j, '$.pointid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.pointid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.pointid')) AS INTEGER) END AS INTEGER) AS pointid,
    CAST(CASE WHEN json_extract_string(j, '$.questionid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.questionid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.questionid')) AS INTEGER) END AS INTEGER) AS questionid,
    CAST(CASE WHEN coalesce(json_extract_string(j, '$.questtype'), json_extract_string(j, '$.questype')) IS NULL THEN 0 WHEN regexp_full_match(coalesce(json_extract_string(j, '$.questtype'), json_extract_string(j, '$.questype')), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(coalesce(json_extract_string(j, '$.questtype'), json_extract_string(j, '$.questype'))) AS INTEGER) END AS INTEGER) AS questype,
    CAST(CASE WHEN json_type(j, '$.creator') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"creator"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.creator') END AS VARCHAR) AS creator,
    CAST(CASE WHEN json_type(j, '$.createtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"createtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.createtime') END AS VARCHAR) AS createtime,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'QzPointQuestion.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))
