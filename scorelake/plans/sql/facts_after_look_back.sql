-- Both facts over the answers that four runs with a look-back of three hours get to see.
WITH runs AS (
    SELECT run_time, lag(run_time) OVER (ORDER BY run_time) - INTERVAL 3 HOUR AS reach
    FROM unnest(['2024-05-08 19:00', '2024-05-17 15:00', '2024-05-17 16:00', '{as_of}']::TIMESTAMP[]) t(run_time)
),
arrived AS (
    SELECT u.*, coalesce((SELECT min(arrived_at) FROM answer_arrivals l WHERE l.answer_id = u.answer_id), answered_at) AS arrival
    FROM usable u
),
loaded AS (
    FROM arrived
    WHERE EXISTS (FROM runs WHERE greatest(answered_at, arrival) < run_time AND (reach IS NULL OR answered_at >= reach))
),
per_question AS (
    SELECT student_id, test_id, question_id, min(answered_at) AS first_answer_time, max(answered_at) AS last_answer_time,
           count(*) AS answer_count, last(submitted_option ORDER BY answered_at, answer_id) AS final_answer_option,
           last(is_correct ORDER BY answered_at, answer_id) AS is_correct
    FROM loaded GROUP BY ALL
),
per_test AS (
    SELECT student_id, test_id, count(*) AS questions_answered, count(DISTINCT question_id) AS total_questions,
           count(DISTINCT session_id) AS total_sessions, avg(is_correct::INT) AS score
    FROM loaded SEMI JOIN sessions USING (session_id) GROUP BY ALL
)
FROM per_question LEFT JOIN per_test USING (student_id, test_id)
