-- Per question, the mean and median time that students take before answering it.
WITH dwells AS (
    SELECT question_id,
           date_diff('microsecond', coalesce(lag(answered_at) OVER w, start_time), answered_at) / 1e6 AS dwell
    FROM answers JOIN sessions USING (session_id) WHERE answered_at IS NOT NULL
    WINDOW w AS (PARTITION BY session_id ORDER BY answered_at, answer_id)
)
SELECT question_id, count(*) AS timed_answers, avg(dwell) AS mean_seconds, median(dwell) AS median_seconds
FROM dwells WHERE dwell >= 0 AND question_id IS NOT NULL GROUP BY question_id
