-- Each answered question's accuracy, revisits, mean time and difficulty level.
SELECT question_id, total_attempts, accuracy_percent, revisit_count, avg_time_spent,
       CASE WHEN accuracy_percent < 40 THEN 'hard' WHEN accuracy_percent < 70 THEN 'medium' ELSE 'easy' END AS difficulty
FROM question_figures
