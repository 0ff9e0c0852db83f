-- How consistently each test's questions score its takers.
WITH takers AS (
    SELECT test_id, count(*) AS n, avg(p.points) AS mean_points, var_pop(p.points) AS v FROM points p GROUP BY test_id
),
items AS (SELECT test_id, count(*) FILTER (is_correct) AS solved FROM interactions GROUP BY test_id, question_id),
coefficients AS (
    SELECT test_id, n, count(*) AS k, mean_points,
           k / nullif(k - 1, 0) * (1 - sum(solved / n * (1 - solved / n)) / nullif(v, 0)) AS raw
    FROM takers JOIN items USING (test_id) GROUP BY test_id, n, mean_points, v
)
SELECT test_id, n AS takers, k AS question_count, mean_points, if(abs(raw) < 1e-9, 0, raw) AS reliability
FROM coefficients
