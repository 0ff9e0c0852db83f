-- Each submission's session, and whether it came after that expired or after the deadline.
SELECT submission_id, session_id, date_diff('microsecond', s.start_time, submit_time) / 1e6 AS seconds_into_session,
       submit_time > expiry_time AS after_expiry, submit_time > deadline AS after_deadline
FROM submissions u
LEFT JOIN sessions s ON s.student_id = u.student_id AND s.test_id = u.test_id AND s.start_time <= submit_time
LEFT JOIN tests t ON t.test_id = u.test_id
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY s.start_time DESC, session_id DESC) = 1
