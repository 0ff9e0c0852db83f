-- Results rolled up to teachers, departments and the platform.
SELECT CASE grouping(department, teacher_id) WHEN 0 THEN 'teacher' WHEN 1 THEN 'department' ELSE 'all' END AS scope,
       department, teacher_id, count(DISTINCT test_id) AS tests_taken, count(DISTINCT student_id) AS students,
       count(*) AS attempts, avg(score) AS avg_score
FROM attempts JOIN tests USING (test_id) JOIN teachers USING (teacher_id)
GROUP BY ROLLUP (department, teacher_id) HAVING count(*) > 0
