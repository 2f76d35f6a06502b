-- Cleaned ad rows: one per line that is a JSON object.
SELECT
    CAST(CASE WHEN json_extract_string(j, '$.adid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.adid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.adid')) AS INTEGER) END AS INTEGER) AS adid,
    CAST(CASE WHEN json_type(j, '$.adname') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"adname"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.adname') END AS VARCHAR) AS adname,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'baseadlog.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))
