-- Every session with its test's title and the status that its expiry time implies.
SELECT session_id, test_id, title, s.start_time, expiry_time, derived AS status,
       s.status IS DISTINCT FROM derived AS stored_status_differs
FROM (SELECT *, if(expiry_time < '{as_of}', 'expired', 'active') AS derived FROM sessions) s
JOIN tests USING (test_id)
