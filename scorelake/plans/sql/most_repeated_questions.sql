-- The ten questions that drew the most repeat answers.
SELECT question_id, total_attempts, revisit_count
FROM question_figures ORDER BY revisit_count DESC, question_id LIMIT 10
