-- Nulls and duplicates in every key that should be unique.
WITH key_values(key_name, a, b) AS (
    SELECT 'students.student_id', student_id, 0 FROM students
    UNION ALL SELECT 'teachers.teacher_id', teacher_id, 0 FROM teachers
    UNION ALL SELECT 'tests.test_id', test_id, 0 FROM tests
    UNION ALL SELECT 'questions.question_id', question_id, 0 FROM questions
    UNION ALL SELECT 'sessions.session_id', session_id, 0 FROM sessions
    UNION ALL SELECT 'answers.answer_id', answer_id, 0 FROM answers
    UNION ALL SELECT 'submissions.submission_id', submission_id, 0 FROM submissions
    UNION ALL SELECT 'session_updates.session_id', session_id, 0 FROM session_updates
    UNION ALL SELECT 'submissions.student_id+test_id', student_id, test_id FROM submissions
),
key_names AS (
    SELECT unnest(['students.student_id', 'teachers.teacher_id', 'tests.test_id', 'questions.question_id',
                   'sessions.session_id', 'answers.answer_id', 'submissions.submission_id',
                   'session_updates.session_id', 'submissions.student_id+test_id']) AS key_name
),
counts AS (SELECT key_name, a IS NULL OR b IS NULL AS has_null, count(*) AS n FROM key_values GROUP BY key_name, a, b)
SELECT key_name,
       coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (n > 1 AND NOT has_null) AS duplicate_keys,
       coalesce(sum(n - 1) FILTER (NOT has_null), 0)::BIGINT AS surplus_rows
FROM key_names LEFT JOIN counts USING (key_name) GROUP BY key_name
