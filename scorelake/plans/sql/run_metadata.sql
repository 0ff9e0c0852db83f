-- Each job's last run.
SELECT job_name, run_id, window_end AS last_run_time, status FROM numbered_runs WHERE recency = 1
