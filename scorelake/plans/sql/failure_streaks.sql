-- Every stretch of two or more failed runs of a job, and when it recovered.
WITH failures AS (
    SELECT *, recency - row_number() OVER (PARTITION BY job_name ORDER BY recency) AS streak
    FROM numbered_runs WHERE failed
),
streaks AS (
    SELECT job_name, list(run_id ORDER BY recency DESC) AS runs, min(recency) - 1 AS recency
    FROM failures GROUP BY job_name, streak HAVING count(*) >= 2
)
SELECT job_name, runs[1] AS first_run_id, runs[2] AS alert_run_id, runs[-1] AS last_run_id, len(runs) AS failed_runs,
       recorded_at AS recovered_at
FROM streaks LEFT JOIN numbered_runs USING (job_name, recency)
