-- By how many hours answers arrive late, to decide how far back a load must reach.
WITH delays AS (
    SELECT date_diff('hour', date_trunc('hour', answered_at),
                     date_trunc('hour', max(answered_at) OVER (ORDER BY answer_id))) AS hours_late
    FROM answers WHERE answered_at IS NOT NULL
)
SELECT hours_late, count(*) AS answer_rows,
       sum(count(*)) OVER (ORDER BY hours_late) / sum(count(*)) OVER () AS share_covered
FROM delays GROUP BY hours_late
