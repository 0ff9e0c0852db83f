-- The session tab's counts and mean duration for every combination of day, test title and status.
WITH described AS (
    SELECT s.start_time::DATE AS session_date, t.title, s.expiry_time < '{as_of}' AS expired,
           CASE WHEN expired THEN 'expired' WHEN NOT expired THEN 'active' END AS status,
           EXISTS (FROM submissions b WHERE b.student_id = s.student_id AND b.test_id = s.test_id) AS submitted,
           date_diff('microsecond', s.start_time,
                     (SELECT max(answered_at) FROM answers a WHERE a.session_id = s.session_id)) AS micros
    FROM sessions s LEFT JOIN tests t USING (test_id)
)
SELECT grouping(session_date, title, status)::INT AS rolled_up, session_date, title, status,
       count(*) AS sessions,
       count(*) FILTER (NOT expired) AS active_sessions,
       count(*) FILTER (expired) AS expired_sessions,
       count(*) FILTER (expired AND NOT submitted) AS abandoned_sessions,
       sum(micros) / count(micros) / 1e6 AS avg_duration_seconds
FROM described GROUP BY CUBE (session_date, title, status) HAVING count(*) > 0
