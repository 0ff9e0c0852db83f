-- The one row at the top of the dashboard.
SELECT (SELECT count(*) FROM sessions) AS tests_started,
       (SELECT count(*) FILTER (completion_status = 'completed') FROM submissions) AS tests_completed,
       (SELECT test_id FROM sessions JOIN tests USING (test_id)
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS most_attempted_test_id,
       (SELECT hour(submit_time)::INT FROM submissions WHERE submit_time IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS peak_submission_hour,
       (SELECT count(*) FROM sessions WHERE expiry_time >= '{as_of}') AS active_sessions,
       (SELECT count(*) FROM sessions WHERE expiry_time < '{as_of}') AS expired_sessions,
       (SELECT avg(score) FROM attempts) AS avg_score
