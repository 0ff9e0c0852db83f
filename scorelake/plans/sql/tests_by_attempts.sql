-- Every test with its place by how often it was attempted.
SELECT test_id, title, count(session_id) AS attempts, count(DISTINCT student_id) AS students,
       row_number() OVER (ORDER BY count(session_id) DESC, test_id) AS place
FROM tests LEFT JOIN sessions USING (test_id) GROUP BY test_id, title
