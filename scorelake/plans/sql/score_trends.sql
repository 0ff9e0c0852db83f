-- Whether each student is improving, declining or flat.
WITH fitted AS (
    SELECT student_id, count(*) AS tests_taken, if(count(*) > 1, regr_slope(score, attempt_no), NULL) AS raw
    FROM score_changes GROUP BY student_id
)
SELECT student_id, tests_taken, if(abs(raw) < 1e-9, 0, raw) AS slope,
       CASE sign(slope) WHEN 1 THEN 'improving' WHEN -1 THEN 'declining' WHEN 0 THEN 'flat' END AS trend
FROM fitted
