-- The key figures of the four tabs that the headline row lacks.
SELECT (SELECT round(10000 * count(*) FILTER (completion_status = 'completed') / nullif(count(*), 0)) / 100
        FROM submissions) AS completion_rate,
       (SELECT count(*) FROM submissions WHERE completion_status <> 'completed') AS tests_not_completed,
       (SELECT avg(date_diff('microsecond', test_start_time, test_submit_time)) / 1e6 FROM summaries) AS avg_completion_seconds,
       (SELECT first(test_id ORDER BY completion_rate DESC, test_id) FROM completion) AS best_test_id,
       (SELECT first(test_id ORDER BY completion_rate, test_id) FROM completion) AS worst_test_id,
       first(question_id ORDER BY revisit_count DESC, question_id) AS most_revisited_question_id,
       first(question_id ORDER BY incorrect_percent DESC, question_id) AS most_incorrect_question_id,
       first(question_id ORDER BY avg_time_spent DESC, question_id) AS slowest_question_id,
       avg(100 * correct_attempts / total_attempts) AS avg_question_accuracy,
       (SELECT count(*) FROM sessions ANTI JOIN submissions USING (student_id, test_id)
        WHERE expiry_time < '{as_of}') AS abandoned_sessions,
       (SELECT avg(date_diff('microsecond', start_time, last_time)) / 1e6
        FROM sessions JOIN (SELECT session_id, max(answered_at) AS last_time FROM answers GROUP BY ALL) USING (session_id)
       ) AS avg_duration_seconds
FROM question_figures
