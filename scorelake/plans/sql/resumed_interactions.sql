-- The interactions that change when the load catches up from its last success.
WITH progress AS (
    SELECT coalesce(date_trunc('hour', max(window_end)), TIMESTAMP '{until}' - INTERVAL 1 HOUR) AS mark
    FROM etl_runs WHERE job_name = 'question_interaction_fact' AND status = 'success'
)
SELECT *, if(first_answer_time < (SELECT mark FROM progress), 'updated', 'inserted') AS action
FROM interactions WHERE last_answer_time >= (SELECT mark FROM progress)
