-- Groups of students linked, across tests and through others, by identical wrong answers.
WITH RECURSIVE links AS (
    SELECT test_id, a.student_id, b.student_id AS partner
    FROM sheets a JOIN sheets b USING (test_id, sheet) WHERE a.student_id <> b.student_id
),
reachable AS (
    SELECT student_id, partner FROM links
    UNION SELECT r.student_id, l.partner FROM reachable r JOIN links l ON l.student_id = r.partner
)
SELECT student_id, min(partner) AS group_id, count(DISTINCT partner) AS group_size,
       (SELECT count(DISTINCT test_id) FROM links l WHERE l.student_id = r.student_id) AS matched_tests
FROM reachable r GROUP BY student_id
