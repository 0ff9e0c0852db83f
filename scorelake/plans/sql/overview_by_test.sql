-- Every test with its starters, completions, attempts, mean score and mean time.
SELECT test_id, title, students_started, students_completed, count(score) AS total_attempts,
       avg(score) AS avg_score, avg(total_time_spent) AS avg_time_spent
FROM tests JOIN funnels USING (test_id) LEFT JOIN attempts USING (test_id)
GROUP BY ALL
