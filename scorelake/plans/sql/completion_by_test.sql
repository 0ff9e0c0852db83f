-- Each test's completed and incomplete submissions, with its completion rate.
SELECT * FROM completion
