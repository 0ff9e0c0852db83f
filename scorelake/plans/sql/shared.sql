-- Definitions that every statement in this folder may use.
WITH graded AS (
    SELECT a.*, q.correct_option, coalesce(a.submitted_option = q.correct_option, false) AS is_correct
    FROM answers a JOIN questions q USING (question_id)
),
usable AS (
    SELECT * FROM graded
    WHERE student_id IS NOT NULL AND test_id IS NOT NULL AND answered_at >= '{since}' AND answered_at < '{until}'
),
timed_interactions AS (
    SELECT student_id, test_id, question_id,
           min(answered_at) AS first_answer_time,
           max(answered_at) AS last_answer_time,
           count(*) AS answer_count,
           last(submitted_option ORDER BY answered_at, answer_id) AS final_answer_option,
           last(is_correct ORDER BY answered_at, answer_id) AS is_correct,
           count(*) > 1 AS revisited,
           date_diff('microsecond', min(answered_at), max(answered_at)) AS micros
    FROM usable GROUP BY ALL
),
interactions AS (SELECT * EXCLUDE micros, micros / 1e6 AS time_spent FROM timed_interactions),
question_figures AS (
    SELECT question_id,
           count(*) AS total_attempts,
           count(*) FILTER (is_correct) AS correct_attempts,
           count(*) FILTER (NOT is_correct) AS incorrect_attempts,
           count(*) FILTER (revisited) AS revisits,
           sum(answer_count - 1)::BIGINT AS revisit_count,
           sum(micros) / count(*) / 1e6 AS avg_time_spent,
           round(10000 * correct_attempts / total_attempts) / 100 AS accuracy_percent,
           round(10000 * incorrect_attempts / total_attempts) / 100 AS incorrect_percent,
           round(10000 * revisits / total_attempts) / 100 AS revisit_rate_percent
    FROM timed_interactions GROUP BY question_id
),
points AS (SELECT test_id, student_id, count(*) FILTER (is_correct) AS points FROM interactions GROUP BY ALL),
sheets AS (
    SELECT test_id, student_id, list(question_id || ':' || final_answer_option ORDER BY question_id) AS sheet
    FROM interactions WHERE final_answer_option IS NOT NULL AND NOT is_correct
    GROUP BY ALL HAVING count(*) >= 5
),
latest_submissions AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (PARTITION BY student_id, test_id ORDER BY submit_time DESC NULLS LAST, submission_id DESC) = 1
),
in_session AS (SELECT u.*, s.start_time FROM usable u JOIN sessions s USING (session_id)),
attempts AS (
    SELECT student_id, test_id,
           min(start_time) AS test_start_time,
           min(answered_at) AS first_answer_time,
           count(DISTINCT session_id) AS total_sessions,
           count(DISTINCT question_id) AS total_questions,
           count(*) AS questions_answered,
           date_diff('microsecond', min(answered_at), max(answered_at)) / 1e6 AS total_time_spent,
           count(*) FILTER (is_correct) / count(*) AS score
    FROM in_session GROUP BY ALL
),
summaries AS (
    SELECT student_id, test_id, test_start_time, submit_time AS test_submit_time, completion_status,
           total_sessions, total_questions, questions_answered,
           questions_answered - total_questions AS questions_revisited,
           total_time_spent / questions_answered AS avg_time_per_question,
           total_time_spent, score
    FROM attempts LEFT JOIN latest_submissions USING (student_id, test_id)
),
score_changes AS (
    SELECT student_id, test_id, row_number() OVER w AS attempt_no, test_submit_time, score,
           score - lag(score) OVER w AS score_change
    FROM summaries WHERE test_submit_time IS NOT NULL
    WINDOW w AS (PARTITION BY student_id ORDER BY test_submit_time, test_id)
),
completed AS (SELECT DISTINCT student_id, test_id FROM submissions WHERE completion_status = 'completed'),
filterable_attempts AS (
    SELECT a.student_id, a.score, a.first_answer_time::DATE AS attempt_date, t.title,
           if(c.test_id IS NULL, 'incomplete', 'completed') AS completion
    FROM attempts a
    LEFT JOIN tests t ON t.test_id = a.test_id
    LEFT JOIN completed c ON c.test_id = a.test_id AND c.student_id = a.student_id
),
completion AS (
    SELECT test_id,
           count(*) AS total_submissions,
           count(*) FILTER (completion_status = 'completed') AS completed_submissions,
           total_submissions - completed_submissions AS incomplete_submissions,
           round(10000 * completed_submissions / total_submissions) / 100 AS completion_rate
    FROM submissions WHERE test_id IS NOT NULL GROUP BY test_id
),
funnel_members AS (
    SELECT test_id, 'question' AS stage, question_id AS member FROM questions
    UNION SELECT test_id, 'started', student_id FROM sessions
    UNION SELECT test_id, 'completed', student_id FROM completed
    UNION SELECT test_id, 'dropped', student_id FROM submissions WHERE completion_status <> 'completed'
    UNION SELECT test_id, 'answered_all', student_id
          FROM (SELECT test_id, student_id, count(DISTINCT question_id) AS size FROM answers GROUP BY ALL)
          JOIN (SELECT test_id, count(*) AS size FROM questions GROUP BY ALL) USING (test_id, size)
),
funnels AS (
    SELECT test_id, start_time,
           count(member) FILTER (stage = 'question') AS questions_created,
           count(member) FILTER (stage IN ('started', 'dropped')) AS students_enrolled,
           count(member) FILTER (stage = 'started') AS students_started,
           count(member) FILTER (stage = 'completed') AS students_completed,
           count(member) FILTER (stage = 'answered_all') AS students_answered_all,
           count(member) FILTER (stage = 'dropped') AS students_dropped_midway
    FROM tests LEFT JOIN funnel_members USING (test_id) GROUP BY ALL
),
numbered_runs AS (
    SELECT *, status IS DISTINCT FROM 'success' AS failed,
           row_number() OVER (PARTITION BY job_name ORDER BY recorded_at DESC NULLS LAST, run_id DESC) AS recency
    FROM etl_runs
)
