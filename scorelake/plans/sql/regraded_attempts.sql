-- Points and scores under the old keys and under keys in upper case, of the attempts that this concerns.
WITH regraded AS (
    SELECT *, translate(correct_option, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS new_key,
           coalesce(submitted_option = new_key, false) AS is_correct_after,
           session_id IN (SELECT session_id FROM sessions) AS has_session,
           row_number() OVER (PARTITION BY student_id, test_id, question_id ORDER BY answered_at DESC, answer_id DESC) = 1 AS is_final
    FROM usable
)
SELECT student_id, test_id, count(*) FILTER (is_final AND new_key <> correct_option) AS regraded_questions,
       count(*) FILTER (is_final AND is_correct) AS points_before, count(*) FILTER (is_final AND is_correct_after) AS points_after,
       avg(is_correct::INT) FILTER (has_session) AS score_before, avg(is_correct_after::INT) FILTER (has_session) AS score_after
FROM regraded GROUP BY student_id, test_id HAVING regraded_questions > 0
