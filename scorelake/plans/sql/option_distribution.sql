-- How often each option was the final choice, to spot misleading and unused ones.
WITH objects AS (
    SELECT question_id, correct_option, try_cast(options AS JSON) AS parsed FROM questions
),
offered AS (
    SELECT question_id, entry.key AS option_key, last(entry.value ->> '$' ORDER BY entry.id) AS option_text,
           coalesce(entry.key = correct_option, false) AS is_key
    FROM objects, json_each(parsed) entry WHERE json_type(parsed) = 'OBJECT'
    GROUP BY question_id, entry.key, correct_option
)
SELECT coalesce(o.question_id, i.question_id) AS question_id, option_key, option_text,
       coalesce(is_key, false) AS is_key, count(i.question_id) AS chosen
FROM offered o FULL JOIN interactions i ON i.question_id = o.question_id AND final_answer_option = option_key
GROUP BY ALL
