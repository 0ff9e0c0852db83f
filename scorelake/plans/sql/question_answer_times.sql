-- Per question, the mean seconds between a student's first and last answer.
SELECT question_id, avg_time_spent AS avg_time_spent_seconds FROM question_figures
