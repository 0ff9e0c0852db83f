-- The hours of answers that were never loaded or loaded twice, as a list for backfills.
WITH hours AS (
    SELECT unnest(['question_interaction_fact', 'test_summary_fact']) AS job_name, *
    FROM (SELECT date_trunc('hour', answered_at) AS hour_start, count(*) AS answer_rows
          FROM answers WHERE answered_at IS NOT NULL GROUP BY ALL)
)
SELECT h.job_name, hour_start, count(run_id) AS covering_runs, if(count(run_id) = 0, 'missed', 'repeated') AS problem,
       answer_rows
FROM hours h
LEFT JOIN etl_runs r ON r.job_name = h.job_name AND r.status = 'success'
    AND r.window_start <= hour_start AND r.window_end >= hour_start + INTERVAL 1 HOUR
GROUP BY h.job_name, hour_start, answer_rows HAVING count(run_id) <> 1
