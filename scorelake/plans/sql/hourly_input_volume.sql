-- The input rows of every hourly window, to size runs and skip empty ones.
SELECT date_trunc('hour', moment) AS window_start, count(*) FILTER (is_answer) AS answer_rows,
       count(*) FILTER (NOT is_answer) AS test_rows
FROM (SELECT answered_at AS moment, true AS is_answer FROM answers UNION ALL SELECT start_time, false FROM tests)
WHERE moment IS NOT NULL GROUP BY ALL
