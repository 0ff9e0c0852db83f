-- Daily attempts, students and mean score under each saved setting of the filters.
WITH may AS (FROM filterable_attempts WHERE attempt_date BETWEEN '2024-05-01' AND '2024-05-31'),
viewed AS (
    SELECT 'all' AS view_name, * FROM filterable_attempts
    UNION ALL SELECT 'may', * FROM may
    UNION ALL SELECT 'placement', * FROM filterable_attempts WHERE title = 'General placement quiz'
    UNION ALL SELECT 'incomplete', * FROM filterable_attempts f WHERE f.completion = 'incomplete'
    UNION ALL SELECT 'combined', * FROM may WHERE title = 'General placement quiz' AND may.completion = 'incomplete'
)
SELECT view_name, attempt_date, count(*) AS attempts, count(DISTINCT student_id) AS students, avg(score) AS avg_score
FROM viewed GROUP BY ALL
