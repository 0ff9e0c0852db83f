-- Answers, students and right answers per test and hour, without double clicks.
SELECT a.test_id, date_trunc('hour', answered_at) AS hour_start, count(*) AS answer_count,
       count(DISTINCT student_id) AS students, count(*) FILTER (submitted_option = correct_option) AS correct_count
FROM (SELECT DISTINCT * EXCLUDE answer_id FROM answers) a LEFT JOIN questions USING (question_id)
WHERE a.test_id IS NOT NULL AND answered_at IS NOT NULL GROUP BY ALL
