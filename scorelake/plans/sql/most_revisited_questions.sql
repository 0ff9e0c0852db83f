-- The ten questions to which the highest share of students came back.
SELECT question_id, total_attempts, revisits, revisit_rate_percent
FROM question_figures ORDER BY revisit_rate_percent DESC, question_id LIMIT 10
