-- How each test's funnel fills up day by day.
WITH events AS (
    SELECT student_id, test_id, 'started' AS stage, start_time::DATE AS day FROM sessions
    UNION ALL
    SELECT student_id, test_id, if(completion_status = 'completed', 'completed', 'dropped'), submit_time::DATE
    FROM submissions WHERE completion_status IS NOT NULL
),
firsts AS (SELECT student_id, test_id, stage, min(day) AS day FROM events WHERE student_id IS NOT NULL GROUP BY ALL)
SELECT d.test_id, d.day AS funnel_date,
       count(*) FILTER (stage = 'started') AS students_started,
       count(*) FILTER (stage = 'completed') AS students_completed,
       count(*) FILTER (stage = 'dropped') AS students_dropped_midway
FROM (SELECT DISTINCT test_id, day FROM firsts) d JOIN firsts f ON f.test_id = d.test_id AND f.day <= d.day
GROUP BY ALL
