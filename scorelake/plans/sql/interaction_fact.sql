-- The fact per student, test and question.
SELECT * FROM interactions
