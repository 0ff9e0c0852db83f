-- Active, expired and abandoned sessions, per test and overall.
WITH marked AS (
    SELECT s.test_id, s.expiry_time < '{as_of}' AS expired,
           EXISTS (FROM submissions u WHERE u.student_id = s.student_id AND u.test_id = s.test_id) AS submitted
    FROM sessions s
)
SELECT if(grouping(test_id) = 0, 'test', 'all') AS scope, test_id, count(*) AS total_sessions,
       count(*) FILTER (NOT expired) AS active_sessions, count(*) FILTER (expired) AS expired_sessions,
       count(*) FILTER (expired AND NOT submitted) AS abandoned_sessions
FROM marked GROUP BY ROLLUP (test_id)
