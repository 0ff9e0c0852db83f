-- The accuracy chart and the test overview under three saved views.
WITH views(view_name, first_day, last_day, wanted_title, wanted_completion) AS (
    VALUES ('all', DATE '-infinity', DATE 'infinity', NULL, NULL),
           ('may_incomplete', DATE '2024-05-01', DATE '2024-05-31', NULL, false),
           ('placement_completed', DATE '-infinity', DATE 'infinity', 'General placement quiz', true)
),
judged AS (
    SELECT a.*, EXISTS (FROM completed c WHERE c.student_id = a.student_id AND c.test_id = a.test_id) AS is_completed
    FROM attempts a
)
SELECT view_name, 'accuracy' AS tab, answered_at::DATE AS answer_date, NULL::BIGINT AS test_id, count(*) AS row_count,
       avg(is_correct::INT) AS score, NULL::DOUBLE AS avg_time_spent
FROM graded LEFT JOIN tests USING (test_id), views
WHERE answered_at::DATE BETWEEN first_day AND last_day AND (wanted_title IS NULL OR title = wanted_title)
GROUP BY view_name, answer_date
UNION ALL
SELECT view_name, 'tests', NULL, test_id, count(*), avg(score), avg(total_time_spent)
FROM judged LEFT JOIN tests USING (test_id), views
WHERE first_answer_time::DATE BETWEEN first_day AND last_day AND (wanted_title IS NULL OR title = wanted_title)
  AND (wanted_completion IS NULL OR is_completed = wanted_completion)
GROUP BY view_name, test_id
