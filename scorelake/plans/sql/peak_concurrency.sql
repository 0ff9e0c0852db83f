-- The most sessions open at once, per test and overall.
WITH valid AS (FROM sessions WHERE test_id IS NOT NULL AND start_time < expiry_time),
steps AS (
    SELECT test_id, start_time AS moment, 1 AS step FROM valid UNION ALL SELECT test_id, expiry_time, -1 FROM valid
),
levels AS (
    SELECT 'test' AS scope, test_id, moment, sum(step) OVER (PARTITION BY test_id ORDER BY moment) AS level FROM steps
    UNION ALL SELECT 'all', NULL, moment, sum(step) OVER (ORDER BY moment) FROM steps
)
SELECT scope, test_id, max(level)::BIGINT AS peak_sessions, first(moment ORDER BY level DESC, moment) AS peak_time
FROM levels GROUP BY ALL
