-- Per test, the sessions that ran out without a submission status.
WITH expired AS (SELECT student_id, test_id FROM sessions WHERE expiry_time < '{as_of}')
SELECT test_id, count(*) - count(completion_status) AS expired_sessions
FROM expired LEFT JOIN submissions USING (student_id, test_id)
GROUP BY test_id HAVING expired_sessions > 0
