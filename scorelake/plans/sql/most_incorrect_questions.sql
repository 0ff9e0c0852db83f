-- The ten questions with the highest share of wrong final answers.
SELECT question_id, total_attempts, incorrect_attempts, incorrect_percent
FROM question_figures ORDER BY incorrect_percent DESC, question_id LIMIT 10
