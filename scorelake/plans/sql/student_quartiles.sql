-- All students in four equal groups by mean score, from struggling to doing well.
SELECT student_id, count(*) AS tests_taken, avg(score) AS mean_score,
       (ntile(4) OVER (ORDER BY round(avg(score), 9), student_id))::INT AS quartile
FROM attempts GROUP BY student_id
