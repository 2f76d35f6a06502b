-- Lines that are not JSON objects, with their source.
SELECT * FROM (SELECT 'answer_log' AS source, line_id, line FROM answer_log) WHERE NOT (json_valid(line) AND regexp_matches(line, '^\s*\{'))
UNION ALL
SELECT * FROM (SELECT 'member_log' AS source, line_id, line FROM member_log) WHERE NOT (json_valid(line) AND regexp_matches(line, '^\s*\{'))
UNION ALL
SELECT * FROM (SELECT 'registration_log' AS source, line_id, line FROM registration_log) WHERE NOT (json_valid(line) AND regexp_matches(line, '^\s*\{'))
UNION ALL
SELECT * FROM (SELECT 'member_payment_log' AS source, line_id, line FROM member_payment_log) WHERE NOT (json_valid(line) AND regexp_matches(line, '^\s*\{'))
UNION ALL
SELECT * FROM (SELECT 'cart_log' AS source, line_id, line FROM cart_log) WHERE NOT (json_valid(line) AND regexp_matches(line, '^\s*\{'))
UNION ALL
SELECT * FROM (SELECT 'course_payment_log' AS source, line_id, line FROM course_payment_log) WHERE NOT (json_valid(line) AND regexp_matches(line, '^\s*\{'))
UNION ALL
SELECT * FROM (SELECT log AS source, line_id, line FROM dimension_log) WHERE NOT (json_valid(line) AND regexp_matches(line, '^\s*\{'))
