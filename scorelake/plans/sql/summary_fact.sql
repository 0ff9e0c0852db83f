-- The fact per student and test.
SELECT * FROM summaries
