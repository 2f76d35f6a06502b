-- Cleaned paper rows: one per line that is a JSON object.
SELECT
    CAST(CASE WHEN json_extract_string(j, '$.paperid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.paperid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.paperid')) AS INTEGER) END AS INTEGER) AS paperid,
    CAST(CASE WHEN json_extract_string(j, '$.papercatid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.papercatid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.papercatid')) AS INTEGER) END AS INTEGER) AS papercatid,
    CAST(CASE WHEN json_extract_string(j, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.courseid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.courseid')) AS INTEGER) END AS INTEGER) AS courseid,
    CAST(CASE WHEN json_type(j, '$.paperyear') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"paperyear"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.paperyear') END AS VARCHAR) AS paperyear,
    CAST(CASE WHEN json_type(j, '$.chapter') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"chapter"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.chapter') END AS VARCHAR) AS chapter,
    CAST(CASE WHEN json_type(j, '$.suitnum') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"suitnum"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.suitnum') END AS VARCHAR) AS suitnum,
    CAST(CASE WHEN json_type(j, '$.papername') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"papername"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.papername') END AS VARCHAR) AS papername,
    CAST(CASE WHEN json_type(j, '$.status') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"status"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.status') END AS VARCHAR) AS status,
    CAST(CASE WHEN json_type(j, '$.creator') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"creator"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.creator') END AS VARCHAR) AS creator,
    CAST(CASE WHEN json_type(j, '$.createtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"createtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.createtime') END AS VARCHAR) AS createtime,
    CAST(TRY_CAST(json_extract_string(j, '$.totalscore') AS DECIMAL(4,1)) AS DECIMAL(4,1)) AS totalscore,
    CAST(CASE WHEN json_extract_string(j, '$.chapterid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.chapterid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.chapterid')) AS INTEGER) END AS INTEGER) AS chapterid,
    CAST(CASE WHEN json_extract_string(j, '$.chapterlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.chapterlistid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.chapterlistid')) AS INTEGER) END AS INTEGER) AS chapterlistid,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'QzPaper.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))
