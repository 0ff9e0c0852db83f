-- The gaps between successful runs of the two loads of answers, and what each holds.
WITH covering AS (
    FROM etl_runs
    WHERE status = 'success' AND window_start < window_end AND job_name IN ('question_interaction_fact', 'test_summary_fact')
),
gaps AS (
    SELECT a.job_name, a.window_end AS gap_start, min(b.window_start) AS gap_end
    FROM covering a JOIN covering b ON a.job_name = b.job_name AND b.window_end > a.window_end
    GROUP BY ALL HAVING min(b.window_start) > a.window_end
),
counted AS (
    SELECT 'question_interaction_fact' AS job_name, [student_id, test_id, question_id] AS fact_key, answered_at FROM usable
    UNION ALL SELECT 'test_summary_fact', [student_id, test_id], answered_at FROM in_session
),
placed AS (
    SELECT c.*, g.gap_start,
           EXISTS (FROM covering r WHERE r.job_name = c.job_name AND answered_at >= window_start AND answered_at < window_end) AS covered
    FROM counted c LEFT JOIN gaps g ON g.job_name = c.job_name AND answered_at >= gap_start AND answered_at < gap_end
),
stored AS (
    SELECT job_name, fact_key, bool_or(covered) AS known, count(*) FILTER (covered OR gap_start IS NOT NULL) AS answers
    FROM placed GROUP BY ALL
),
recovered AS (SELECT job_name, gap_start, fact_key, count(*) AS missed FROM placed GROUP BY ALL)
SELECT job_name, gap_start, gap_end, coalesce(sum(missed), 0)::BIGINT AS recovered_answers, count(missed) AS fact_rows,
       count(*) FILTER (NOT known) AS new_rows, coalesce(sum(answers), 0)::BIGINT AS stored_answers
FROM gaps LEFT JOIN recovered USING (job_name, gap_start) LEFT JOIN stored USING (job_name, fact_key) GROUP BY ALL
