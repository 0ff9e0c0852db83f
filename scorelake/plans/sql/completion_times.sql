-- Mean time from a student's first session to their submission, per test and overall.
SELECT if(grouping(test_id) = 0, 'test', 'all') AS scope, test_id, count(*) AS attempts,
       avg(date_diff('microsecond', test_start_time, test_submit_time)) / 1e6 AS avg_completion_seconds
FROM summaries WHERE test_start_time IS NOT NULL AND test_submit_time IS NOT NULL
GROUP BY ROLLUP (test_id)
