-- Tests started, completed and not completed, with the completion rate.
SELECT (SELECT count(*) FROM sessions) AS tests_started,
       count(*) AS total_submissions,
       count(*) FILTER (completion_status = 'completed') AS tests_completed,
       count(completion_status) - tests_completed AS tests_not_completed,
       round(10000 * tests_completed / nullif(total_submissions, 0)) / 100 AS completion_rate
FROM submissions
