-- dim_course for business day 20260304.
WITH q_site_course AS (
SELECT * FROM (SELECT
    CAST(CASE WHEN json_extract_string(j, '$.sitecourseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.sitecourseid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.sitecourseid')) AS INTEGER) END AS INTEGER) AS sitecourseid,
    CAST(CASE WHEN json_extract_string(j, '$.siteid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.siteid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.siteid')) AS INTEGER) END AS INTEGER) AS siteid,
    CAST(CASE WHEN json_extract_string(j, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.courseid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.courseid')) AS INTEGER) END AS INTEGER) AS courseid,
    CAST(CASE WHEN json_type(j, '$.sitecoursename') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"sitecoursename"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.sitecoursename') END AS VARCHAR) AS sitecoursename,
    CAST(CASE WHEN json_type(j, '$.coursechapter') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"coursechapter"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.coursechapter') END AS VARCHAR) AS coursechapter,
    CAST(CASE WHEN json_type(j, '$.sequence') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"sequence"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.sequence') END AS VARCHAR) AS sequence,
    CAST(CASE WHEN json_type(j, '$.status') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"status"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.status') END AS VARCHAR) AS status,
    CAST(CASE WHEN json_type(j, '$.creator') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"creator"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.creator') END AS VARCHAR) AS creator,
    CAST(CASE WHEN json_type(j, '$.createtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"createtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.createtime') END AS VARCHAR) AS createtime,
    CAST(CASE WHEN json_type(j, '$.helppaperstatus') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"helppaperstatus"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.helppaperstatus') END AS VARCHAR) AS helppaperstatus,
    CAST(CASE WHEN json_type(j, '$.servertype') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"servertype"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.servertype') END AS VARCHAR) AS servertype,
    CAST(CASE WHEN json_extract_string(j, '$.boardid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.boardid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.boardid')) AS INTEGER) END AS INTEGER) AS boardid,
    CAST(CASE WHEN json_type(j, '$.showstatus') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"showstatus"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.showstatus') END AS VARCHAR) AS showstatus,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'QzSiteCourse.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))) WHERE dt = '20260304'
),
q_course AS (
SELECT * FROM (SELECT
    CAST(CASE WHEN json_extract_string(j, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.courseid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.courseid')) AS INTEGER) END AS INTEGER) AS courseid,
    CAST(CASE WHEN json_extract_string(j, '$.majorid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.majorid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.majorid')) AS INTEGER) END AS INTEGER) AS majorid,
    CAST(CASE WHEN json_type(j, '$.coursename') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"coursename"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.coursename') END AS VARCHAR) AS coursename,
    CAST(CASE WHEN json_type(j, '$.coursechapter') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"coursechapter"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.coursechapter') END AS VARCHAR) AS coursechapter,
    CAST(coalesce(CASE WHEN json_type(j, '$.sequnece') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"sequnece"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.sequnece') END, CASE WHEN json_type(j, '$.sequence') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"sequence"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.sequence') END) AS VARCHAR) AS sequence,
    CAST(CASE WHEN json_type(j, '$.isadvc') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"isadvc"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.isadvc') END AS VARCHAR) AS isadvc,
    CAST(CASE WHEN json_type(j, '$.creator') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"creator"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.creator') END AS VARCHAR) AS creator,
    CAST(CASE WHEN json_type(j, '$.createtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"createtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.createtime') END AS VARCHAR) AS createtime,
    CAST(CASE WHEN json_type(j, '$.status') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"status"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.status') END AS VARCHAR) AS status,
    CAST(CASE WHEN json_extract_string(j, '$.chapterlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.chapterlistid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.chapterlistid')) AS INTEGER) END AS INTEGER) AS chapterlistid,
    CAST(CASE WHEN json_extract_string(j, '$.pointlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.pointlistid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.pointlistid')) AS INTEGER) END AS INTEGER) AS pointlistid,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'QzCourse.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))) WHERE dt = '20260304'
),
q_course_subject AS (
SELECT * FROM (SELECT
    CAST(CASE WHEN json_extract_string(j, '$.courseeduid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.courseeduid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.courseeduid')) AS INTEGER) END AS INTEGER) AS courseeduid,
    CAST(CASE WHEN json_extract_string(j, '$.edusubjectid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.edusubjectid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.edusubjectid')) AS INTEGER) END AS INTEGER) AS edusubjectid,
    CAST(CASE WHEN json_extract_string(j, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.courseid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.courseid')) AS INTEGER) END AS INTEGER) AS courseid,
    CAST(CASE WHEN json_type(j, '$.creator') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"creator"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.creator') END AS VARCHAR) AS creator,
    CAST(CASE WHEN json_type(j, '$.createtime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"createtime"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.createtime') END AS VARCHAR) AS createtime,
    CAST(CASE WHEN json_extract_string(j, '$.majorid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(j, '$.majorid'), '\s*[-+]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.majorid')) AS INTEGER) END AS INTEGER) AS majorid,
    CAST(CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dt"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dt') END AS VARCHAR) AS dt,
    CAST(CASE WHEN json_type(j, '$.dn') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN regexp_extract(line, '[{,]\s*"dn"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) ELSE json_extract_string(j, '$.dn') END AS VARCHAR) AS dn
  FROM (SELECT line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM (SELECT line_id, line FROM dimension_log WHERE log = 'QzCourseEduSubject.log') WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))) WHERE dt = '20260304'
)
SELECT s.sitecourseid, s.siteid, s.courseid, s.sitecoursename, s.coursechapter, s.sequence, s.status,
  s.creator AS sitecourse_creator, s.createtime AS sitecourse_createtime, s.helppaperstatus, s.servertype,
  s.boardid, s.showstatus, c.majorid, c.coursename, c.isadvc, c.chapterlistid, c.pointlistid, e.courseeduid,
  e.edusubjectid, s.dt, s.dn
FROM q_site_course s JOIN q_course c ON s.courseid = c.courseid AND s.dn = c.dn
JOIN q_course_subject e ON s.courseid = e.courseid AND s.dn = e.dn
