"""Cleaned tables of every raw log, one job per log.

Each job returns the whole cleaned table (every day) of one log landed under
``root``: one row per line that is a JSON object, typed by the log's spec.
Lines that are not JSON objects are left out here and collected by
``log_line_rejects``; the daily warehouse runs write both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tutorlake.sources.ingest import all_rejects, clean_table


def ingest_ad(spark: SparkSession, root: str) -> DataFrame:
    """Ads, site-partitioned."""
    return clean_table(spark, root, "ad")

def ingest_website(spark: SparkSession, root: str) -> DataFrame:
    """Websites, site-partitioned."""
    return clean_table(spark, root, "website")

def ingest_member(spark: SparkSession, root: str) -> DataFrame:
    """Members with name, phone and password masked."""
    return clean_table(spark, root, "member")

def ingest_registration(spark: SparkSession, root: str) -> DataFrame:
    """Registrations with the source code decoded into a name."""
    return clean_table(spark, root, "registration")

def ingest_member_payment(spark: SparkSession, root: str) -> DataFrame:
    """Member payments; the amount stays text as written."""
    return clean_table(spark, root, "member_payment")

def ingest_vip_level(spark: SparkSession, root: str) -> DataFrame:
    """VIP levels, site-partitioned (modification time read from ``last_time``)."""
    return clean_table(spark, root, "vip_level")

def ingest_business(spark: SparkSession, root: str) -> DataFrame:
    """Business lines."""
    return clean_table(spark, root, "business")

def ingest_center(spark: SparkSession, root: str) -> DataFrame:
    """Exam centres."""
    return clean_table(spark, root, "center")

def ingest_center_paper(spark: SparkSession, root: str) -> DataFrame:
    """Centre-to-paper-view links."""
    return clean_table(spark, root, "center_paper")

def ingest_chapter(spark: SparkSession, root: str) -> DataFrame:
    """Chapters."""
    return clean_table(spark, root, "chapter")

def ingest_chapter_list(spark: SparkSession, root: str) -> DataFrame:
    """Chapter lists."""
    return clean_table(spark, root, "chapter_list")

def ingest_course(spark: SparkSession, root: str) -> DataFrame:
    """Quiz courses (sequence read from ``sequnece``)."""
    return clean_table(spark, root, "course")

def ingest_course_subject(spark: SparkSession, root: str) -> DataFrame:
    """Course-to-subject links."""
    return clean_table(spark, root, "course_subject")

def ingest_major(spark: SparkSession, root: str) -> DataFrame:
    """Majors."""
    return clean_table(spark, root, "major")

def ingest_answer(spark: SparkSession, root: str) -> DataFrame:
    """Answers, the quiz fact, with each score rounded to one decimal."""
    return clean_table(spark, root, "answer")

def ingest_paper(spark: SparkSession, root: str) -> DataFrame:
    """Papers with the total score rounded."""
    return clean_table(spark, root, "paper")

def ingest_paper_view(spark: SparkSession, root: str) -> DataFrame:
    """Published paper views."""
    return clean_table(spark, root, "paper_view")

def ingest_point(spark: SparkSession, root: str) -> DataFrame:
    """Knowledge points with the score rounded."""
    return clean_table(spark, root, "point")

def ingest_point_question(spark: SparkSession, root: str) -> DataFrame:
    """Point-to-question links (type read from ``questtype``)."""
    return clean_table(spark, root, "point_question")

def ingest_question(spark: SparkSession, root: str) -> DataFrame:
    """Questions with both scores rounded (missing scores give 0.0)."""
    return clean_table(spark, root, "question")

def ingest_question_type(spark: SparkSession, root: str) -> DataFrame:
    """Question types."""
    return clean_table(spark, root, "question_type")

def ingest_site_course(spark: SparkSession, root: str) -> DataFrame:
    """Courses offered per site."""
    return clean_table(spark, root, "site_course")

def ingest_quiz_website(spark: SparkSession, root: str) -> DataFrame:
    """Quiz websites."""
    return clean_table(spark, root, "quiz_website")

def ingest_sale_course(spark: SparkSession, root: str) -> DataFrame:
    """Courses for sale with typed ids and price."""
    return clean_table(spark, root, "sale_course")

def ingest_cart(spark: SparkSession, root: str) -> DataFrame:
    """Course cart lines with typed ids, money and time."""
    return clean_table(spark, root, "cart")

def ingest_course_payment(spark: SparkSession, root: str) -> DataFrame:
    """Order payments (time read from ``createitme``)."""
    return clean_table(spark, root, "course_payment")

def log_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line that is not a JSON object, with its source table or file."""
    return all_rejects(spark, root)
