-- The wrong options chosen most often on the whole platform.
SELECT question_id, submitted_option, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_mistakes
FROM graded WHERE submitted_option <> correct_option GROUP BY question_id, submitted_option
QUALIFY 1000 * estimated_count >= total_mistakes
