-- Each session after all extracts are applied, and what became of it.
WITH versions AS (SELECT * FROM session_updates UNION ALL BY NAME SELECT * FROM sessions),
newest AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY extracted_at DESC NULLS LAST) = 1
),
changed AS (SELECT * EXCLUDE extracted_at FROM newest EXCEPT SELECT * FROM sessions)
SELECT *, CASE WHEN session_id NOT IN (SELECT session_id FROM sessions) THEN 'inserted'
               WHEN session_id IN (SELECT session_id FROM changed) THEN 'updated'
               ELSE 'unchanged' END AS action
FROM newest
