-- dim_chapter for business day 20260304.
WITH q_chapter AS (
SELECT * FROM (SELECT
    CAST(CASE WHEN json_extract_string(j, '$.chapterid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.chapterid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.chapterid')) AS INTEGER) END AS INTEGER) AS chapterid,
    CAST(CASE WHEN json_extract_string(j, '$.chapterlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.chapterlistid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.chapterlistid')) AS INTEGER) END AS INTEGER) AS chapterlistid,
    CAST(CASE WHEN json_type(j, '$.chaptername') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"chaptername"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.chaptername') END AS VARCHAR) AS chaptername,
    CAST(CASE WHEN json_type(j, '$.sequence') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"sequence"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.sequence') END AS VARCHAR) AS sequence,
    CAST(CASE WHEN json_type(j, '$.showstatus') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"showstatus"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.showstatus') END AS VARCHAR) AS showstatus,
    CAST(CASE WHEN json_type(j, '$.status') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"status"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.status') END AS VARCHAR) AS status,
    CAST(CASE WHEN json_type(j, '$.creator') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"creator"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.creator') END AS VARCHAR) AS creator,
    CAST(CASE WHEN json_type(j, '$.createtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"createtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.createtime') END AS VARCHAR) AS createtime,
    CAST(CASE WHEN json_extract_string(j, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.courseid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.courseid')) AS INTEGER) END AS INTEGER) AS courseid,
    CAST(CASE WHEN json_extract_string(j, '$.chapternum') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.chapternum'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.chapternum')) AS INTEGER) END AS INTEGER) AS chapternum,
    CAST(CASE WHEN json_extract_string(j, '$.outchapterid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.outchapterid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.outchapterid')) AS INTEGER) END AS INTEGER) AS outchapterid,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'QzChapter.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))) WHERE dt = '20260304'
),
q_chapter_list AS (
SELECT * FROM (SELECT
    CAST(CASE WHEN json_extract_string(j, '$.chapterlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.chapterlistid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.chapterlistid')) AS INTEGER) END AS INTEGER) AS chapterlistid,
    CAST(CASE WHEN json_type(j, '$.chapterlistname') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"chapterlistname"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.chapterlistname') END AS VARCHAR) AS chapterlistname,
    CAST(CASE WHEN json_extract_string(j, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.courseid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.courseid')) AS INTEGER) END AS INTEGER) AS courseid,
    CAST(CASE WHEN json_extract_string(j, '$.chapterallnum') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.chapterallnum'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.chapterallnum')) AS INTEGER) END AS INTEGER) AS chapterallnum,
    CAST(CASE WHEN json_type(j, '$.sequence') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"sequence"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.sequence') END AS VARCHAR) AS sequence,
    CAST(CASE WHEN json_type(j, '$.status') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"status"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.status') END AS VARCHAR) AS status,
    CAST(CASE WHEN json_type(j, '$.creator') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"creator"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.creator') END AS VARCHAR) AS creator,
    CAST(CASE WHEN json_type(j, '$.createtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"createtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.createtime') END AS VARCHAR) AS createtime,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'QzChapterList.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))) WHERE dt = '20260304'
),
q_point AS (
SELECT * FROM (SELECT
    CAST(CASE WHEN json_extract_string(j, '$.pointid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.pointid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.pointid')) AS INTEGER) END AS INTEGER) AS pointid,
    CAST(CASE WHEN json_extract_string(j, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.courseid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.courseid')) AS INTEGER) END AS INTEGER) AS courseid,
    CAST(CASE WHEN json_type(j, '$.pointname') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"pointname"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.pointname') END AS VARCHAR) AS pointname,
    CAST(CASE WHEN json_type(j, '$.pointyear') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"pointyear"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.pointyear') END AS VARCHAR) AS pointyear,
    CAST(CASE WHEN json_type(j, '$.chapter') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"chapter"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.chapter') END AS VARCHAR) AS chapter,
    CAST(CASE WHEN json_type(j, '$.creator') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"creator"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.creator') END AS VARCHAR) AS creator,
    CAST(CASE WHEN json_type(j, '$.createtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"createtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.createtime') END AS VARCHAR) AS createtime,
    CAST(CASE WHEN json_type(j, '$.status') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"status"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.status') END AS VARCHAR) AS status,
    CAST(CASE WHEN json_type(j, '$.modifystatus') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"modifystatus"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.modifystatus') END AS VARCHAR) AS modifystatus,
    CAST(CASE WHEN json_extract_string(j, '$.excisenum') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.excisenum'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.excisenum')) AS INTEGER) END AS INTEGER) AS excisenum,
    CAST(CASE WHEN json_extract_string(j, '$.pointlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.pointlistid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.pointlistid')) AS INTEGER) END AS INTEGER) AS pointlistid,
    CAST(CASE WHEN json_extract_string(j, '$.chapterid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.chapterid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.chapterid')) AS INTEGER) END AS INTEGER) AS chapterid,
    CAST(CASE WHEN json_type(j, '$.sequence') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"sequence"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.sequence') END AS VARCHAR) AS sequence,
    CAST(CASE WHEN json_type(j, '$.pointdescribe') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"pointdescribe"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.pointdescribe') END AS VARCHAR) AS pointdescribe,
    CAST(CASE WHEN json_type(j, '$.pointlevel') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"pointlevel"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.pointlevel') END AS VARCHAR) AS pointlevel,
    CAST(CASE WHEN json_type(j, '$.typelist') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"typelist"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.typelist') END AS VARCHAR) AS typelist,
    CAST(TRY_CAST(json_extract_string(j, '$.score') AS DECIMAL(4,1)) AS DECIMAL(4,1)) AS score,
    CAST(CASE WHEN json_type(j, '$.thought') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"thought"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.thought') END AS VARCHAR) AS thought,
    CAST(CASE WHEN json_type(j, '$.remid') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"remid"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.remid') END AS VARCHAR) AS remid,
    CAST(CASE WHEN json_type(j, '$.pointnamelist') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"pointnamelist"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.pointnamelist') END AS VARCHAR) AS pointnamelist,
    CAST(CASE WHEN json_type(j, '$.typelistids') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"typelistids"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.typelistids') END AS VARCHAR) AS typelistids,
    CAST(CASE WHEN json_type(j, '$.pointlist') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"pointlist"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.pointlist') END AS VARCHAR) AS pointlist,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'QzPoint.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))) WHERE dt = '20260304'
),
q_point_question AS (
SELECT * FROM (SELECT
    CAST(CASE WHEN json_extract_string(j, '$.pointid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.pointid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.pointid')) AS INTEGER) END AS INTEGER) AS pointid,
    CAST(CASE WHEN json_extract_string(j, '$.questionid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.questionid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.questionid')) AS INTEGER) END AS INTEGER) AS questionid,
    CAST(CASE WHEN coalesce(json_extract_string(j, '$.questtype'), json_extract_string(j, '$.questype')) IS NULL THEN 0 WHEN regexp_full_match(coalesce(json_extract_string(j, '$.questtype'), json_extract_string(j, '$.questype')), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(coalesce(json_extract_string(j, '$.questtype'), json_extract_string(j, '$.questype'))) AS INTEGER) END AS INTEGER) AS questype,
    CAST(CASE WHEN json_type(j, '$.creator') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"creator"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.creator') END AS VARCHAR) AS creator,
    CAST(CASE WHEN json_type(j, '$.createtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"createtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.createtime') END AS VARCHAR) AS createtime,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'QzPointQuestion.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))) WHERE dt = '20260304'
)
SELECT c.chapterid, c.chapterlistid, c.chaptername, c.sequence, c.showstatus, c.showstatus AS status,
  c.creator AS chapter_creator, c.createtime AS chapter_createtime, c.courseid AS chapter_courseid, c.chapternum,
  cl.chapterallnum, c.outchapterid, cl.chapterlistname, p.pointid, pq.questionid, pq.questype, p.pointname,
  p.pointyear, p.chapter, p.excisenum, p.pointlistid, p.pointdescribe, p.pointlevel, p.typelist,
  p.score AS point_score, p.thought, p.remid, p.pointnamelist, p.typelistids, p.pointlist, c.dt, c.dn
FROM q_chapter c JOIN q_chapter_list cl ON c.chapterlistid = cl.chapterlistid AND c.dn = cl.dn
JOIN q_point p ON c.chapterid = p.chapterid AND c.dn = p.dn
JOIN q_point_question pq ON p.pointid = pq.pointid AND p.dn = pq.dn
