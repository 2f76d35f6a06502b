"""tutorlake: a Spark-native warehouse for an online-learning platform.

Raw JSON logs about members, quizzes and course sales are cleaned into typed,
partitioned tables; those feed member profiles, payment history, quiz
dimensions, a wide answer table and course-sales detail; reports and a
registration stream are computed on top.  Every job is a DataFrame plan that
Spark optimizes and distributes; nothing is collected to the driver.
"""

DEFAULT_DAY = "20260304"
"""Business day (``yyyyMMdd``) that day-scoped jobs use when none is given."""

__all__ = ["DEFAULT_DAY"]
