-- How well each question separates strong from weak takers.
WITH scored AS (
    SELECT question_id, is_correct::INT AS correct, p.points - is_correct::INT AS rest
    FROM interactions JOIN points p USING (student_id, test_id)
)
SELECT question_id, count(*) AS responses, avg(correct) AS share_correct,
       CASE WHEN min(correct) = max(correct) OR min(rest) = max(rest) THEN NULL
            WHEN abs(corr(correct, rest)) < 1e-9 THEN 0
            ELSE corr(correct, rest) END AS discrimination
FROM scored GROUP BY question_id
