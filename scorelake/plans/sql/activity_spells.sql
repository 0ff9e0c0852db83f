-- Each session's spells of activity, which pauses of over ten minutes separate.
WITH gaps AS (
    SELECT session_id, answered_at,
           answered_at > lag(answered_at) OVER (PARTITION BY session_id ORDER BY answered_at) + INTERVAL 10 MINUTE AS pause
    FROM answers WHERE session_id IS NOT NULL AND answered_at IS NOT NULL
),
spells AS (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY session_id ORDER BY answered_at) AS spell FROM gaps)
SELECT session_id, min(answered_at) AS spell_start, max(answered_at) AS spell_end, count(*) AS answer_count
FROM spells GROUP BY session_id, spell
