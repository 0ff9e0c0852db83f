-- Each summary with its latest submission, and whether that is not the one known in the hour of its last answer.
WITH last_hours AS (SELECT student_id, test_id, date_trunc('hour', max(answered_at)) AS last_hour FROM in_session GROUP BY ALL),
arrived AS (
    SELECT s.*, coalesce((SELECT min(arrived_at) FROM submission_arrivals l WHERE l.submission_id = s.submission_id),
                         submit_time) AS arrival
    FROM submissions s
),
known AS (
    FROM arrived JOIN last_hours USING (student_id, test_id)
    WHERE arrival IS NULL OR date_trunc('hour', arrival) <= last_hour
    QUALIFY row_number() OVER (PARTITION BY student_id, test_id ORDER BY submit_time DESC NULLS LAST, submission_id DESC) = 1
)
SELECT student_id, test_id, test_submit_time, s.completion_status, questions_answered, score,
       if(test_submit_time IS DISTINCT FROM k.submit_time OR s.completion_status IS DISTINCT FROM k.completion_status,
          'updated', 'unchanged') AS action
FROM summaries s LEFT JOIN known k USING (student_id, test_id)
