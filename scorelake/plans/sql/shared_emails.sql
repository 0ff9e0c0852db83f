-- Student or teacher accounts that share an email address.
WITH people AS (
    SELECT 'students' AS table_name, student_id AS id, email FROM students
    UNION ALL SELECT 'teachers', teacher_id, email FROM teachers
)
SELECT table_name,
       translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email_key,
       count(*) AS accounts, count(DISTINCT email) AS spellings, min(id) AS first_id
FROM people WHERE email_key <> '' GROUP BY ALL HAVING count(*) > 1
