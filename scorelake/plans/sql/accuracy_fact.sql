-- The graded summary per student and test, in which only final answers count.
WITH per_question AS (
    SELECT student_id, test_id, question_id, count(*) AS answer_count,
           last(is_correct ORDER BY answered_at, answer_id) AS is_correct
    FROM in_session GROUP BY ALL
),
grades AS (
    SELECT student_id, test_id, count(*) AS attempted, count(*) FILTER (answer_count > 1) AS revisited,
           count(*) FILTER (is_correct) AS correct
    FROM per_question GROUP BY ALL
)
SELECT student_id, test_id,
       (SELECT count(*) FROM questions q WHERE q.test_id = grades.test_id) AS total_questions,
       attempted AS questions_attempted, revisited AS questions_revisited, correct AS correct_answers,
       total_time_spent / attempted AS avg_time_per_question,
       round(10000 * correct / attempted) / 100 AS accuracy_percent,
       total_sessions, test_start_time, test_submit_time, completion_status, total_time_spent AS time_spent
FROM grades JOIN summaries USING (student_id, test_id)
