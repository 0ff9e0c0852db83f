-- Each student's time, questions touched and questions right in each test.
SELECT student_id, test_id, sum(micros) / 1e6 AS total_time_spent, count(*) AS questions_touched,
       count(*) FILTER (is_correct) AS total_correct
FROM timed_interactions GROUP BY ALL
