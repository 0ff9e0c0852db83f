"""Statistical models of students, questions and load."""
