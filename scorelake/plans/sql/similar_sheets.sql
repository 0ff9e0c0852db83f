-- Pairs of takers of a test whose wrong answers are nearly the same.
SELECT a.test_id, a.student_id AS student_a, b.student_id AS student_b,
       len(list_intersect(a.sheet, b.sheet)) AS shared_mistakes,
       shared_mistakes / (len(a.sheet) + len(b.sheet) - shared_mistakes) AS similarity
FROM sheets a JOIN sheets b ON a.test_id = b.test_id AND a.student_id < b.student_id
WHERE similarity >= 0.8
