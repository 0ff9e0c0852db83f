-- Per test, account for every raw answer: counted by the facts, or dropped and why.
WITH fates AS (
    SELECT a.test_id,
           CASE WHEN a.student_id IS NULL OR a.test_id IS NULL OR answered_at IS NULL THEN 'missing_values'
                WHEN q.question_id IS NULL THEN 'no_question'
                WHEN s.session_id IS NULL THEN 'no_session'
                ELSE 'counted' END AS fate
    FROM answers a
    LEFT JOIN questions q ON q.question_id = a.question_id
    LEFT JOIN sessions s ON s.session_id = a.session_id
)
SELECT test_id, count(*) AS source_rows,
       count(*) FILTER (fate = 'missing_values') AS missing_values,
       count(*) FILTER (fate = 'no_question') AS no_question,
       count(*) FILTER (fate = 'no_session') AS no_session,
       count(*) FILTER (fate IN ('no_session', 'counted')) AS interaction_fact_answers,
       count(*) FILTER (fate = 'counted') AS summary_fact_answers
FROM fates GROUP BY test_id
