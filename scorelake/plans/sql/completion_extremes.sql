-- The tests with the highest and the lowest completion rate.
WITH extremes AS (
    SELECT 'highest' AS extreme, max(completion_rate) AS completion_rate FROM completion
    UNION ALL SELECT 'lowest', min(completion_rate) FROM completion
)
SELECT extreme, test_id, title, total_submissions, completion_rate
FROM completion JOIN extremes USING (completion_rate) LEFT JOIN tests USING (test_id)
