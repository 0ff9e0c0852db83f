-- Each job's next window, and whether its last two runs failed.
WITH jobs AS (
    SELECT job_name, date_trunc('hour', max(window_end) FILTER (NOT failed)) AS reached,
           count(*) FILTER (failed AND recency <= 2) = 2 AS critical, date_trunc('hour', TIMESTAMP '{now}') AS due
    FROM numbered_runs GROUP BY job_name
)
SELECT job_name, least(coalesce(reached, due - INTERVAL 1 HOUR), due) AS window_start, due AS window_end,
       date_diff('hour', window_start, due) AS hours_due, critical
FROM jobs
