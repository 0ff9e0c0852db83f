-- The most revisited, most missed and slowest question, with the mean accuracy of all.
SELECT first(question_id ORDER BY revisit_count DESC, question_id) AS most_revisited_question_id,
       first(question_id ORDER BY incorrect_percent DESC, question_id) AS most_incorrect_question_id,
       first(question_id ORDER BY avg_time_spent DESC, question_id) AS slowest_question_id,
       avg(100 * correct_attempts / total_attempts) AS avg_question_accuracy
FROM question_figures
