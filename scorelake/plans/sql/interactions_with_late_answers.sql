-- The interactions that have a late answer, over all their answers.
WITH late AS (
    SELECT * FROM answers
    QUALIFY max(answered_at) OVER (ORDER BY answer_id) > answered_at + INTERVAL 1 HOUR
)
SELECT * FROM interactions
JOIN (SELECT student_id, test_id, question_id, count(*) AS late_answers FROM late GROUP BY ALL)
USING (student_id, test_id, question_id)
