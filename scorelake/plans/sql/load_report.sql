-- The input rows and fact rows of each of the three loads.
WITH inputs AS (
    SELECT (SELECT count(*) FROM answers WHERE answered_at >= '{since}' AND answered_at < '{until}') AS answer_rows,
           (SELECT count(*) FROM tests WHERE start_time >= '{since}' AND start_time < '{until}') AS test_rows
),
jobs(job_name, input_rows, fact_rows) AS (
    SELECT 'question_interaction_fact', answer_rows, (SELECT count(*) FROM interactions) FROM inputs
    UNION ALL SELECT 'test_summary_fact', answer_rows, (SELECT count(*) FROM attempts) FROM inputs
    UNION ALL SELECT 'test_funnel_fact', test_rows, test_rows FROM inputs
)
SELECT job_name, TIMESTAMP '{since}' AS window_start, TIMESTAMP '{until}' AS window_end, 'success' AS status,
       input_rows, fact_rows
FROM jobs
