-- Cleaned registration rows: one per line that is a JSON object.
SELECT uid, appkey, appregurl, bdp_uuid, createtime, domain, isranreg, regsource, CASE regsource WHEN '1' THEN 'PC' WHEN '2' THEN 'Mobile' WHEN '3' THEN 'App' WHEN '4' THEN 'WeChat' ELSE 'other' END AS regsourcename, websiteid, dt, dn FROM (SELECT
    CAST(CASE WHEN json_extract_string(j, '$.uid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.uid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.uid')) AS BIGINT) END AS BIGINT) AS uid,
    CAST(CASE WHEN json_type(j, '$.appkey') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"appkey"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.appkey') END AS VARCHAR) AS appkey,
    CAST(CASE WHEN json_type(j, '$.appregurl') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"appregurl"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.appregurl') END AS VARCHAR) AS appregurl,
    CAST(CASE WHEN json_type(j, '$.bdp_uuid') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"bdp_uuid"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.bdp_uuid') END AS VARCHAR) AS bdp_uuid,
    CAST(CASE WHEN json_type(j, '$.createtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"createtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.createtime') END AS VARCHAR) AS createtime,
    CAST(CASE WHEN json_type(j, '$.domain') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"domain"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.domain') END AS VARCHAR) AS domain,
    CAST(CASE WHEN json_type(j, '$.isranreg') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"isranreg"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.isranreg') END AS VARCHAR) AS isranreg,
    CAST(CASE WHEN json_type(j, '$.regsource') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"regsource"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.regsource') END AS VARCHAR) AS regsource,
    CAST(CASE WHEN json_extract_string(j, '$.websiteid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.websiteid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.websiteid')) AS INTEGER) END AS INTEGER) AS websiteid,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM registration_log) WHERE json_valid(line) AND regexp_matches(line, '^\s*\{')))
