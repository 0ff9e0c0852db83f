-- Per test, how its started attempts ended.
WITH started AS (
    SELECT student_id, test_id, bool_or(expiry_time IS NULL OR expiry_time >= '{as_of}') AS running
    FROM sessions WHERE student_id IS NOT NULL AND test_id IS NOT NULL GROUP BY ALL
),
outcomes AS (
    SELECT s.test_id,
           CASE WHEN completion_status IN ('completed', 'timeout', 'skipped') THEN completion_status
                WHEN submission_id IS NOT NULL THEN 'other'
                WHEN running THEN 'running'
                WHEN EXISTS (FROM answers a WHERE a.student_id = s.student_id AND a.test_id = s.test_id) THEN 'abandoned'
                ELSE 'never_answered' END AS outcome
    FROM started s LEFT JOIN latest_submissions USING (student_id, test_id)
)
SELECT test_id, outcome, count(*) AS attempts, count(*) / sum(count(*)) OVER (PARTITION BY test_id) AS share
FROM outcomes GROUP BY test_id, outcome
