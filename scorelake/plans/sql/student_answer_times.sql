-- Per student, the mean seconds between their first and last answer to a question.
SELECT student_id, count(*) AS questions_touched, sum(micros) / count(*) / 1e6 AS avg_time_spent_seconds
FROM timed_interactions GROUP BY student_id
