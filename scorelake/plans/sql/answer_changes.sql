-- Per question, how revisits changed answers, to find the confusing ones.
WITH steps AS (
    SELECT question_id, is_correct, lag(is_correct) OVER w AS was_correct,
           submitted_option IS DISTINCT FROM lag(submitted_option) OVER w AS changed
    FROM usable WINDOW w AS (PARTITION BY student_id, test_id, question_id ORDER BY answered_at, answer_id)
)
SELECT question_id, count(*) AS revisits,
       count(*) FILTER (NOT changed) AS unchanged,
       count(*) FILTER (is_correct AND NOT was_correct) AS wrong_to_right,
       count(*) FILTER (was_correct AND NOT is_correct) AS right_to_wrong,
       count(*) FILTER (changed AND NOT is_correct AND NOT was_correct) AS wrong_to_wrong
FROM steps WHERE was_correct IS NOT NULL GROUP BY question_id
