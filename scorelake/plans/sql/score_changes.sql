-- How each student's score changed from one submitted test to the next.
SELECT * FROM score_changes
