"""Domain jobs: members, quizzes, course sales and the daily warehouse runs."""
