-- dim_paper for business day 20260304.
WITH q_paper_view AS (
SELECT * FROM (SELECT
    CAST(CASE WHEN json_extract_string(j, '$.paperviewid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.paperviewid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.paperviewid')) AS INTEGER) END AS INTEGER) AS paperviewid,
    CAST(CASE WHEN json_extract_string(j, '$.paperid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.paperid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.paperid')) AS INTEGER) END AS INTEGER) AS paperid,
    CAST(CASE WHEN json_type(j, '$.paperviewname') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"paperviewname"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.paperviewname') END AS VARCHAR) AS paperviewname,
    CAST(CASE WHEN json_type(j, '$.paperparam') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"paperparam"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.paperparam') END AS VARCHAR) AS paperparam,
    CAST(CASE WHEN json_type(j, '$.openstatus') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"openstatus"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.openstatus') END AS VARCHAR) AS openstatus,
    CAST(CASE WHEN json_type(j, '$.explainurl') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"explainurl"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.explainurl') END AS VARCHAR) AS explainurl,
    CAST(CASE WHEN json_type(j, '$.iscontest') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"iscontest"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.iscontest') END AS VARCHAR) AS iscontest,
    CAST(CASE WHEN json_type(j, '$.contesttime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"contesttime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.contesttime') END AS VARCHAR) AS contesttime,
    CAST(CASE WHEN json_type(j, '$.conteststarttime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"conteststarttime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.conteststarttime') END AS VARCHAR) AS conteststarttime,
    CAST(CASE WHEN json_type(j, '$.contestendtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"contestendtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.contestendtime') END AS VARCHAR) AS contestendtime,
    CAST(CASE WHEN json_type(j, '$.contesttimelimit') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"contesttimelimit"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.contesttimelimit') END AS VARCHAR) AS contesttimelimit,
    CAST(CASE WHEN json_extract_string(j, '$.dayiid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.dayiid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.dayiid')) AS INTEGER) END AS INTEGER) AS dayiid,
    CAST(CASE WHEN json_type(j, '$.status') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"status"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.status') END AS VARCHAR) AS status,
    CAST(CASE WHEN json_type(j, '$.creator') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"creator"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.creator') END AS VARCHAR) AS creator,
    CAST(CASE WHEN json_type(j, '$.createtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"createtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.createtime') END AS VARCHAR) AS createtime,
    CAST(CASE WHEN json_extract_string(j, '$.paperviewcatid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.paperviewcatid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.paperviewcatid')) AS INTEGER) END AS INTEGER) AS paperviewcatid,
    CAST(CASE WHEN json_type(j, '$.modifystatus') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"modifystatus"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.modifystatus') END AS VARCHAR) AS modifystatus,
    CAST(CASE WHEN json_type(j, '$.description') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"description"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.description') END AS VARCHAR) AS description,
    CAST(CASE WHEN json_type(j, '$.papertype') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"papertype"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.papertype') END AS VARCHAR) AS papertype,
    CAST(CASE WHEN json_type(j, '$.downurl') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"downurl"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.downurl') END AS VARCHAR) AS downurl,
    CAST(CASE WHEN json_type(j, '$.paperuse') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"paperuse"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.paperuse') END AS VARCHAR) AS paperuse,
    CAST(CASE WHEN json_type(j, '$.paperdifficult') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"paperdifficult"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.paperdifficult') END AS VARCHAR) AS paperdifficult,
    CAST(CASE WHEN json_type(j, '$.testreport') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"testreport"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.testreport') END AS VARCHAR) AS testreport,
    CAST(CASE WHEN json_type(j, '$.paperuseshow') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"paperuseshow"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.paperuseshow') END AS VARCHAR) AS paperuseshow,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'QzPaperView.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))) WHERE dt = '20260304'
),
q_center_paper AS (
SELECT * FROM (SELECT
    CAST(CASE WHEN json_extract_string(j, '$.paperviewid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.paperviewid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.paperviewid')) AS INTEGER) END AS INTEGER) AS paperviewid,
    CAST(CASE WHEN json_extract_string(j, '$.centerid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.centerid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.centerid')) AS INTEGER) END AS INTEGER) AS centerid,
    CAST(CASE WHEN json_type(j, '$.openstatus') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"openstatus"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.openstatus') END AS VARCHAR) AS openstatus,
    CAST(CASE WHEN json_type(j, '$.sequence') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"sequence"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.sequence') END AS VARCHAR) AS sequence,
    CAST(CASE WHEN json_type(j, '$.creator') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"creator"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.creator') END AS VARCHAR) AS creator,
    CAST(CASE WHEN json_type(j, '$.createtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"createtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.createtime') END AS VARCHAR) AS createtime,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'QzCenterPaper.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))) WHERE dt = '20260304'
),
q_center AS (
SELECT * FROM (SELECT
    CAST(CASE WHEN json_extract_string(j, '$.centerid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.centerid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.centerid')) AS INTEGER) END AS INTEGER) AS centerid,
    CAST(CASE WHEN json_type(j, '$.centername') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"centername"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.centername') END AS VARCHAR) AS centername,
    CAST(CASE WHEN json_type(j, '$.centeryear') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"centeryear"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.centeryear') END AS VARCHAR) AS centeryear,
    CAST(CASE WHEN json_type(j, '$.centertype') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"centertype"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.centertype') END AS VARCHAR) AS centertype,
    CAST(CASE WHEN json_type(j, '$.openstatus') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"openstatus"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.openstatus') END AS VARCHAR) AS openstatus,
    CAST(CASE WHEN json_type(j, '$.centerparam') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"centerparam"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.centerparam') END AS VARCHAR) AS centerparam,
    CAST(CASE WHEN json_type(j, '$.description') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"description"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.description') END AS VARCHAR) AS description,
    CAST(CASE WHEN json_type(j, '$.creator') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"creator"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.creator') END AS VARCHAR) AS creator,
    CAST(CASE WHEN json_type(j, '$.createtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"createtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.createtime') END AS VARCHAR) AS createtime,
    CAST(CASE WHEN json_type(j, '$.sequence') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"sequence"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.sequence') END AS VARCHAR) AS sequence,
    CAST(CASE WHEN json_type(j, '$.provideuser') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"provideuser"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.provideuser') END AS VARCHAR) AS provideuser,
    CAST(CASE WHEN json_type(j, '$.centerviewtype') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"centerviewtype"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.centerviewtype') END AS VARCHAR) AS centerviewtype,
    CAST(CASE WHEN json_type(j, '$.stage') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"stage"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.stage') END AS VARCHAR) AS stage,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'QzCenter.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))) WHERE dt = '20260304'
),
q_paper AS (
SELECT * FROM (SELECT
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
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'QzPaper.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))) WHERE dt = '20260304'
)
SELECT v.paperviewid, v.paperid, v.paperviewname, v.paperparam, v.openstatus, v.explainurl, v.iscontest,
  v.contesttime, v.conteststarttime, v.contestendtime, v.contesttimelimit, v.dayiid, v.status,
  v.creator AS paper_view_creator, v.createtime AS paper_view_createtime, v.paperviewcatid, v.modifystatus,
  v.description, v.paperuse, v.paperdifficult, v.testreport, v.paperuseshow, cp.centerid, cp.sequence,
  ce.centername, ce.centeryear, ce.centertype, ce.provideuser, ce.centerviewtype, ce.stage, p.papercatid,
  p.courseid, p.paperyear, p.suitnum, p.papername, p.totalscore, p.chapterid, p.chapterlistid, v.dt, v.dn
FROM q_paper_view v LEFT JOIN q_center_paper cp ON v.paperviewid = cp.paperviewid AND v.dn = cp.dn
LEFT JOIN q_center ce ON cp.centerid = ce.centerid AND v.dn = ce.dn
JOIN q_paper p ON v.paperid = p.paperid AND v.dn = p.dn
