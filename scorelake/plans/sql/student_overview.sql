-- Each student's tests started and completed, completion rate, mean score and mean time to complete.
WITH started AS (SELECT student_id, count(*) AS n FROM sessions GROUP BY ALL),
handed_in AS (
    SELECT student_id, count(*) AS total, count(*) FILTER (completion_status = 'completed') AS done,
           count(*) FILTER (completion_status <> 'completed') AS undone
    FROM submissions GROUP BY ALL
),
results AS (
    SELECT student_id, avg(score) AS avg_score,
           avg(date_diff('microsecond', test_start_time, test_submit_time)) / 1e6 AS avg_completion_seconds
    FROM summaries GROUP BY ALL
)
SELECT student_id, coalesce(n, 0) AS tests_started, coalesce(done, 0) AS tests_completed,
       coalesce(undone, 0) AS tests_not_completed, round(10000 * done / total) / 100 AS completion_rate,
       avg_score, avg_completion_seconds
FROM started FULL JOIN handed_in USING (student_id) FULL JOIN results USING (student_id)
WHERE student_id IS NOT NULL
