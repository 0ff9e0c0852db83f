-- Every answer with its grade, its session's times and the student's submission.
SELECT g.*, s.start_time AS session_start, s.expiry_time, l.submit_time, l.completion_status
FROM graded g
LEFT JOIN sessions s ON s.session_id = g.session_id
LEFT JOIN latest_submissions l ON l.student_id = g.student_id AND l.test_id = g.test_id
