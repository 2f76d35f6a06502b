-- Cleaned cart rows: one per line that is a JSON object.
SELECT
    CAST(CASE WHEN regexp_full_match(json_extract_string(j, '$.courseid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.courseid')) AS INTEGER) END AS INTEGER) AS courseid,
    CAST(CASE WHEN json_type(j, '$.orderid') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"orderid"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.orderid') END AS VARCHAR) AS orderid,
    CAST(CASE WHEN json_type(j, '$.coursename') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"coursename"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.coursename') END AS VARCHAR) AS coursename,
    CAST(TRY_CAST(json_extract_string(j, '$.discount') AS DECIMAL(10,4)) AS DECIMAL(10,4)) AS discount,
    CAST(TRY_CAST(json_extract_string(j, '$.sellmoney') AS DECIMAL(10,4)) AS DECIMAL(10,4)) AS sellmoney,
    CAST(TRY_CAST(json_extract_string(j, '$.createtime') AS TIMESTAMP) AS TIMESTAMP) AS createtime,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM cart_log) WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))
