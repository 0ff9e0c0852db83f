-- Where in each test students stop answering.
WITH placed AS (
    SELECT question_id, test_id, sequence_no FROM questions WHERE test_id IS NOT NULL AND sequence_no IS NOT NULL
),
reaches AS (
    SELECT p.test_id, student_id, max(sequence_no) AS reach
    FROM answers JOIN placed p USING (question_id) WHERE student_id IS NOT NULL GROUP BY ALL
)
SELECT p.*,
       (SELECT count(DISTINCT student_id) FROM answers a WHERE a.question_id = p.question_id) AS students_answered,
       (SELECT count(*) FROM reaches r WHERE r.test_id = p.test_id AND reach >= sequence_no) AS students_reached,
       (SELECT count(*) FROM reaches r WHERE r.test_id = p.test_id AND reach = sequence_no) AS students_stopped
FROM placed p
