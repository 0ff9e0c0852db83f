-- The sessions that expired without a submission made during them.
SELECT * EXCLUDE status FROM sessions s
WHERE student_id IS NOT NULL AND test_id IS NOT NULL AND start_time IS NOT NULL AND expiry_time < '{as_of}'
  AND NOT EXISTS (
      FROM submissions u
      WHERE u.student_id = s.student_id AND u.test_id = s.test_id AND submit_time BETWEEN start_time AND expiry_time
  )
