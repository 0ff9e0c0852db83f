-- Session and submission statuses outside their documented sets.
SELECT 'sessions' AS table_name, status AS bad_value, count(*) AS row_count, min(session_id) AS first_id
FROM sessions WHERE status NOT IN ('active', 'expired') GROUP BY status
UNION ALL
SELECT 'submissions', completion_status, count(*), min(submission_id)
FROM submissions WHERE completion_status NOT IN ('completed', 'timeout', 'skipped', 'incomplete')
GROUP BY completion_status
