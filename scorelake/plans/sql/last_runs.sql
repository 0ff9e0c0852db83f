-- The two most recent runs of every job.
SELECT job_name, recency::INT AS recency, run_id, window_end, status, recorded_at FROM numbered_runs WHERE recency <= 2
