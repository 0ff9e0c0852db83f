-- Attempts, students and mean score for every combination of day, test title and completion.
SELECT grouping(attempt_date, title, completion)::INT AS rolled_up, attempt_date, title, completion,
       count(*) AS attempts, count(DISTINCT student_id) AS students, avg(score) AS avg_score
FROM filterable_attempts GROUP BY CUBE (attempt_date, title, completion) HAVING count(*) > 0
