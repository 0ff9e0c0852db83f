-- Daily accuracy, overall and per student.
SELECT if(grouping(student_id) = 0, 'student', 'all') AS scope, student_id, answer_date, count(*) AS answer_count,
       count(*) FILTER (is_correct) AS correct_count,
       round(10000 * correct_count / answer_count) / 100 AS accuracy_percent
FROM (SELECT *, answered_at::DATE AS answer_date FROM graded WHERE answered_at IS NOT NULL)
GROUP BY answer_date, ROLLUP (student_id)
HAVING grouping(student_id) = 1 OR student_id IS NOT NULL
