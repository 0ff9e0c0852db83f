-- The key figures of questions, attempts and tests, one value per row.
WITH work AS (
    SELECT student_id, test_id, sum(micros) / 1e6 AS total_time_spent, count(*)::DOUBLE AS questions_touched,
           (count(*) FILTER (is_correct))::DOUBLE AS total_correct
    FROM timed_interactions GROUP BY ALL
)
FROM work UNPIVOT (value FOR kpi IN (total_time_spent, questions_touched, total_correct))
UNION ALL BY NAME SELECT 'completion_rate' AS kpi, test_id, completion_rate AS value FROM completion
UNION ALL BY NAME SELECT 'answer_time' AS kpi, question_id, avg_time_spent AS value FROM question_figures
UNION ALL BY NAME (
    FROM (SELECT question_id, avg_time_spent AS slowest, accuracy_percent AS most_correct, revisit_rate_percent AS most_revisited
          FROM question_figures) UNPIVOT (value FOR kpi IN (slowest, most_correct, most_revisited))
    QUALIFY row_number() OVER (PARTITION BY kpi ORDER BY value DESC, question_id) <= 10
)
