-- Members of 20260304 with every matching joined row.
WITH m_member AS (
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
),
m_registration AS (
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
),
m_member_payment AS (
SELECT
    CAST(CASE WHEN json_extract_string(j, '$.uid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.uid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.uid')) AS BIGINT) END AS BIGINT) AS uid,
    CAST(CASE WHEN json_type(j, '$.paymoney') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"paymoney"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.paymoney') END AS VARCHAR) AS paymoney,
    CAST(CASE WHEN json_extract_string(j, '$.siteid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.siteid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.siteid')) AS INTEGER) END AS INTEGER) AS siteid,
    CAST(CASE WHEN json_extract_string(j, '$.vip_id') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.vip_id'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.vip_id')) AS INTEGER) END AS INTEGER) AS vip_id,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM member_payment_log) WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))
),
m_ad AS (
SELECT
    CAST(CASE WHEN json_extract_string(j, '$.adid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.adid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.adid')) AS INTEGER) END AS INTEGER) AS adid,
    CAST(CASE WHEN json_type(j, '$.adname') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"adname"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.adname') END AS VARCHAR) AS adname,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'baseadlog.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))
),
m_website AS (
SELECT
    CAST(CASE WHEN json_extract_string(j, '$.siteid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.siteid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.siteid')) AS INTEGER) END AS INTEGER) AS siteid,
    CAST(CASE WHEN json_type(j, '$.sitename') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"sitename"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.sitename') END AS VARCHAR) AS sitename,
    CAST(CASE WHEN json_type(j, '$.siteurl') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"siteurl"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.siteurl') END AS VARCHAR) AS siteurl,
    CAST(CASE WHEN json_extract_string(j, '$.delete') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.delete'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.delete')) AS INTEGER) END AS INTEGER) AS delete,
    CAST(CASE WHEN json_type(j, '$.createtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"createtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.createtime') END AS VARCHAR) AS createtime,
    CAST(CASE WHEN json_type(j, '$.creator') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"creator"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.creator') END AS VARCHAR) AS creator,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'baswewebsite.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))
),
m_vip_level AS (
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
),
enriched AS (
SELECT m.uid, m.ad_id, m.fullname, m.iconurl, m.lastlogin, m.mailaddr, m.memberlevel, m.password, p.paymoney,
  m.phone, m.qq, m.register, m.regupdatetime, m.unitname, m.userip, m.zipcode, r.appkey, r.appregurl, r.bdp_uuid,
  r.createtime AS reg_createtime, r.domain, r.isranreg, r.regsource, r.regsourcename, a.adname, w.siteid AS siteid,
  w.sitename, w.siteurl, w."delete" AS site_delete, w.createtime AS site_createtime, w.creator AS site_creator,
  l.vip_id AS vip_id, l.vip_level, l.start_time AS vip_start_time, l.end_time AS vip_end_time,
  l.last_modify_time AS vip_last_modify_time, l.max_free AS vip_max_free, l.min_free AS vip_min_free,
  l.next_level AS vip_next_level, l.operator AS vip_operator, m.dt, m.dn
FROM (SELECT * FROM m_member WHERE dt = '20260304') m
LEFT JOIN m_registration r ON m.uid = r.uid AND m.dn = r.dn
LEFT JOIN m_ad a ON m.ad_id = a.adid AND m.dn = a.dn
LEFT JOIN m_website w ON r.websiteid = w.siteid AND m.dn = w.dn
LEFT JOIN m_member_payment p ON m.uid = p.uid AND m.dn = p.dn
LEFT JOIN m_vip_level l ON p.vip_id = l.vip_id AND m.dn = l.dn
)
SELECT * FROM enriched
