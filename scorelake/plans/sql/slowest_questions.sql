-- The ten questions on which students spend the most time.
SELECT question_id, avg_time_spent FROM question_figures ORDER BY avg_time_spent DESC, question_id LIMIT 10
