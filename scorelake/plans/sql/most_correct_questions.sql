-- The ten questions with the highest share of right final answers.
SELECT question_id, total_attempts, correct_attempts, accuracy_percent
FROM question_figures ORDER BY accuracy_percent DESC, question_id LIMIT 10
