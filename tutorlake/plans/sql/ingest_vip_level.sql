-- Cleaned vip_level rows: one per line that is a JSON object.
SELECT
    CAST(CASE WHEN json_extract_string(j, '$.vip_id') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.vip_id'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.vip_id')) AS INTEGER) END AS INTEGER) AS vip_id,
    CAST(CASE WHEN json_type(j, '$.vip_level') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"vip_level"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.vip_level') END AS VARCHAR) AS vip_level,
    CAST(CASE WHEN json_type(j, '$.start_time') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"start_time"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.start_time') END AS VARCHAR) AS start_time,
    CAST(CASE WHEN json_type(j, '$.end_time') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"end_time"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.end_time') END AS VARCHAR) AS end_time,
    CAST(coalesce(CASE WHEN json_type(j, '$.last_time') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"last_time"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.last_time') END, CASE WHEN json_type(j, '$.last_modify_time') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"last_modify_time"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.last_modify_time') END) AS VARCHAR) AS last_modify_time,
    CAST(CASE WHEN json_type(j, '$.max_free') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"max_free"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.max_free') END AS VARCHAR) AS max_free,
    CAST(CASE WHEN json_type(j, '$.min_free') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"min_free"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.min_free') END AS VARCHAR) AS min_free,
    CAST(CASE WHEN json_type(j, '$.next_level') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"next_level"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.next_level') END AS VARCHAR) AS next_level,
    CAST(CASE WHEN json_type(j, '$.operator') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"operator"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.operator') END AS VARCHAR) AS operator,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'pcenterMemViplevel.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))
