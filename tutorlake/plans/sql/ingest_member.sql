-- Cleaned member rows: one per line that is a JSON object.
SELECT uid, ad_id, birthday, email, CASE WHEN fullname IS NULL THEN NULL ELSE substring(fullname, 1, 1) || 'XX' END AS fullname, iconurl, lastlogin, mailaddr, memberlevel, CASE WHEN password IS NULL THEN NULL ELSE '******' END AS password, paymoney, regexp_replace(phone, '([0-9]{3})[0-9]{4}([0-9]{4})', '\1****\2', 'g') AS phone, qq, register, regupdatetime, unitname, userip, zipcode, dt, dn FROM (SELECT
    CAST(CASE WHEN json_extract_string(j, '$.uid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.uid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.uid')) AS BIGINT) END AS BIGINT) AS uid,
    CAST(CASE WHEN json_extract_string(j, '$.ad_id') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.ad_id'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.ad_id')) AS INTEGER) END AS INTEGER) AS ad_id,
    CAST(CASE WHEN json_type(j, '$.birthday') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"birthday"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.birthday') END AS VARCHAR) AS birthday,
    CAST(CASE WHEN json_type(j, '$.email') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"email"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.email') END AS VARCHAR) AS email,
    CAST(CASE WHEN json_type(j, '$.fullname') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"fullname"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.fullname') END AS VARCHAR) AS fullname,
    CAST(CASE WHEN json_type(j, '$.iconurl') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"iconurl"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.iconurl') END AS VARCHAR) AS iconurl,
    CAST(CASE WHEN json_type(j, '$.lastlogin') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"lastlogin"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.lastlogin') END AS VARCHAR) AS lastlogin,
    CAST(CASE WHEN json_type(j, '$.mailaddr') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"mailaddr"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.mailaddr') END AS VARCHAR) AS mailaddr,
    CAST(CASE WHEN json_type(j, '$.memberlevel') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"memberlevel"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.memberlevel') END AS VARCHAR) AS memberlevel,
    CAST(CASE WHEN json_type(j, '$.password') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"password"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.password') END AS VARCHAR) AS password,
    CAST(CASE WHEN json_type(j, '$.paymoney') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"paymoney"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.paymoney') END AS VARCHAR) AS paymoney,
    CAST(CASE WHEN json_type(j, '$.phone') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"phone"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.phone') END AS VARCHAR) AS phone,
    CAST(CASE WHEN json_type(j, '$.qq') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"qq"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.qq') END AS VARCHAR) AS qq,
    CAST(CASE WHEN json_type(j, '$.register') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"register"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.register') END AS VARCHAR) AS register,
    CAST(CASE WHEN json_type(j, '$.regupdatetime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"regupdatetime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.regupdatetime') END AS VARCHAR) AS regupdatetime,
    CAST(CASE WHEN json_type(j, '$.unitname') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"unitname"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.unitname') END AS VARCHAR) AS unitname,
    CAST(CASE WHEN json_type(j, '$.userip') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"userip"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.userip') END AS VARCHAR) AS userip,
    CAST(CASE WHEN json_type(j, '$.zipcode') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"zipcode"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.zipcode') END AS VARCHAR) AS zipcode,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM member_log) WHERE json_valid(line) AND regexp_matches(line, '^\s*\{')))
