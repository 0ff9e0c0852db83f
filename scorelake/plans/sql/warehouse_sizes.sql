-- The tables of a newly set up warehouse, with their numbers of columns and rows.
SELECT table_name, column_count::BIGINT AS column_count, row_count
FROM (VALUES
    ('students', 3, (SELECT count(*) FROM students)),
    ('teachers', 4, (SELECT count(*) FROM teachers)),
    ('tests', 5, (SELECT count(*) FROM tests)),
    ('questions', 6, (SELECT count(*) FROM questions)),
    ('sessions', 6, (SELECT count(*) FROM sessions)),
    ('answers', 7, (SELECT count(*) FROM answers)),
    ('submissions', 5, (SELECT count(*) FROM submissions)),
    ('etl_metadata', 3, 0),
    ('question_interaction_fact', 10, 0),
    ('test_summary_fact', 12, 0),
    ('test_funnel_fact', 7, 0)
) sizes(table_name, column_count, row_count)
