-- The question tab's totals and headlines for every combination of test title and difficulty.
WITH levelled AS (
    SELECT f.*, title, if(accuracy_percent >= 70, 'easy', if(accuracy_percent >= 40, 'medium', 'hard')) AS difficulty
    FROM question_figures f JOIN questions USING (question_id) LEFT JOIN tests USING (test_id)
)
SELECT grouping(title, difficulty)::INT AS rolled_up, title, difficulty, count(*) AS questions,
       sum(total_attempts)::BIGINT AS total_attempts, sum(revisit_count)::BIGINT AS revisit_count,
       first(question_id ORDER BY revisit_count DESC, question_id) AS most_revisited_question_id,
       first(question_id ORDER BY incorrect_percent DESC, question_id) AS most_incorrect_question_id,
       first(question_id ORDER BY avg_time_spent DESC, question_id) AS slowest_question_id,
       avg(100 * correct_attempts / total_attempts) AS avg_question_accuracy
FROM levelled GROUP BY CUBE (title, difficulty) HAVING count(*) > 0
