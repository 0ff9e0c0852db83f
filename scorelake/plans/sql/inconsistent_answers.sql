-- The answers that don't fit their student, test, question or session, and why.
SELECT answer_id,
       CASE WHEN a.student_id IS NULL OR a.test_id IS NULL OR a.question_id IS NULL OR a.session_id IS NULL
                 OR answered_at IS NULL THEN 'missing_value'
            WHEN p.student_id IS NULL OR t.test_id IS NULL OR q.question_id IS NULL OR s.session_id IS NULL
                 THEN 'unknown_reference'
            WHEN q.test_id <> a.test_id THEN 'wrong_test'
            WHEN s.student_id <> a.student_id OR s.test_id <> a.test_id THEN 'wrong_session'
            WHEN answered_at < s.start_time OR answered_at > s.expiry_time THEN 'outside_session' END AS reason
FROM answers a
LEFT JOIN students p ON p.student_id = a.student_id
LEFT JOIN tests t ON t.test_id = a.test_id
LEFT JOIN questions q ON q.question_id = a.question_id
LEFT JOIN sessions s ON s.session_id = a.session_id
WHERE reason IS NOT NULL
