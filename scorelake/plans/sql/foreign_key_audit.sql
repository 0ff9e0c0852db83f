-- Values of every foreign key that point to no row.
WITH foreign_keys(child_table, child_column) AS (
    VALUES ('tests', 'teacher_id'), ('questions', 'test_id'), ('sessions', 'student_id'), ('sessions', 'test_id'),
           ('answers', 'student_id'), ('answers', 'test_id'), ('answers', 'question_id'), ('answers', 'session_id'),
           ('submissions', 'student_id'), ('submissions', 'test_id')
),
children(child_table, child_column, id) AS (
    SELECT 'tests', 'teacher_id', teacher_id FROM tests
    UNION ALL SELECT 'questions', 'test_id', test_id FROM questions
    UNION ALL SELECT 'sessions', unnest(['student_id', 'test_id']), unnest([student_id, test_id]) FROM sessions
    UNION ALL SELECT 'submissions', unnest(['student_id', 'test_id']), unnest([student_id, test_id]) FROM submissions
    UNION ALL SELECT 'answers', unnest(['student_id', 'test_id', 'question_id', 'session_id']),
                     unnest([student_id, test_id, question_id, session_id]) FROM answers
),
parents(child_column, id) AS (
    SELECT 'student_id', student_id FROM students
    UNION ALL SELECT 'teacher_id', teacher_id FROM teachers
    UNION ALL SELECT 'test_id', test_id FROM tests
    UNION ALL SELECT 'question_id', question_id FROM questions
    UNION ALL SELECT 'session_id', session_id FROM sessions
)
SELECT k.child_table, k.child_column,
       count(c.child_table) AS total_rows,
       count(c.child_table) - count(c.id) AS null_rows,
       count(c.id) - count(p.id) AS orphan_rows,
       count(DISTINCT c.id) - count(DISTINCT p.id) AS orphan_values
FROM foreign_keys k
LEFT JOIN children c ON c.child_table = k.child_table AND c.child_column = k.child_column
LEFT JOIN parents p ON p.child_column = c.child_column AND p.id = c.id
GROUP BY k.child_table, k.child_column
