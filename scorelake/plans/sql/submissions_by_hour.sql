-- Submissions by hour of the day, with the peak hour marked.
SELECT hour_of_day, count(*) AS submission_count, row_number() OVER (ORDER BY count(*) DESC, hour_of_day) = 1 AS is_peak
FROM (SELECT hour(submit_time)::INT AS hour_of_day FROM submissions WHERE submit_time IS NOT NULL)
GROUP BY hour_of_day
