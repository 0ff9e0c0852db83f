-- Of the students first active in a week, how many answer in each later week.
WITH weeks AS (
    SELECT DISTINCT student_id, date_trunc('week', answered_at)::DATE AS week
    FROM answers WHERE student_id IS NOT NULL AND answered_at IS NOT NULL
),
cohorts AS (
    SELECT student_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY student_id
)
SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, count(*) AS active_students, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (student_id) GROUP BY cohort_week, week, cohort_size
