-- Tests that a student handed in more than once, and the submission that counts.
SELECT student_id, test_id, count(*) AS submission_count, l.submission_id AS kept_submission_id,
       l.completion_status AS kept_status,
       bool_or(s.completion_status IS DISTINCT FROM l.completion_status) AS conflicting
FROM submissions s JOIN latest_submissions l USING (student_id, test_id)
GROUP BY ALL HAVING count(*) > 1
