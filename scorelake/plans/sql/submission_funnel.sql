-- Each test's submissions, completion rate and mean time to submit.
WITH first_starts AS (SELECT student_id, test_id, min(start_time) AS start_time FROM sessions GROUP BY ALL),
times AS (
    SELECT test_id, avg(date_diff('microsecond', start_time, submit_time)) / 1e6 AS avg_submit_time
    FROM submissions LEFT JOIN first_starts USING (student_id, test_id) GROUP BY ALL
)
SELECT * FROM completion JOIN times USING (test_id)
