-- Mean time from a session's start to its last answer, per test and overall.
WITH timed AS (
    SELECT s.test_id, date_diff('microsecond', s.start_time, max(a.answered_at)) AS micros
    FROM sessions s JOIN answers a USING (session_id) GROUP BY session_id, s.test_id, s.start_time
)
SELECT if(grouping(test_id) = 0, 'test', 'all') AS scope, test_id, count(*) AS timed_sessions,
       avg(micros) / 1e6 AS avg_duration_seconds
FROM timed WHERE micros IS NOT NULL GROUP BY ROLLUP (test_id)
