"""Course sales, order reconciliation, missing dimensions and retention on worked examples."""

from pyspark.sql import functions as F

from tests.helpers import rows_of, same_rows
from tutorlake.plans import quizzes as Q
from tutorlake.plans.members import retention_report

DAY = "20260304"
CART = "courseid int, orderid string, discount decimal(10,4), sellmoney decimal(10,4), dt string, dn string"
PAYMENT = "orderid string, discount decimal(10,4), paymoney decimal(10,4), dt string, dn string"


def test_ids_that_lose_answers(spark):
    columns = list(Q.DIMENSION_IDS.values())
    answers = spark.createDataFrame([(1, 1, 1, 1, 1, DAY, "webA"), (1, 2, 1, 1, None, DAY, "webA"), (1, 2, 1, 1, 1, DAY, "webA"),
                                     (1, 1, 1, 1, 1, DAY, "webB")], ", ".join(f"{c} int" for c in columns) + ", dt string, dn string")
    known = {name: spark.createDataFrame([(1, "webA"), (1, "webA"), (2, "webB")], f"{c} int, dn string") for name, c in Q.DIMENSION_IDS.items()}
    got = {(r.dimension, r.missing_id, r.dn): r.answers for r in Q.missing_dimensions(answers, known).collect()}
    assert got == {("dim_chapter", 2, "webA"): 2, ("dim_question", None, "webA"): 1} | {(name, 1, "webB"): 1 for name in known}


def test_lost_answers_are_those_listed(spark, small):
    missing = Q.answer_missing_dimensions(spark, small, DAY)
    answers = Q._day(spark, small, "answer", DAY).withColumn("_id", F.monotonically_increasing_id()).cache()
    lost = None
    for name, column in Q.DIMENSION_IDS.items():
        ids = missing.where(F.col("dimension") == name).alias("m")
        rows = answers.alias("a").join(ids, F.expr(f"a.{column} <=> m.missing_id and a.dn <=> m.dn"), "left_semi").select("_id")
        lost = rows if lost is None else lost.union(rows)
    columns = ["userid", "questionid", "chapterid", "sitecourseid", "majorid", "paperviewid", "lasttime", "dn"]
    kept = answers.join(lost, "_id", "left_anti").select(*columns).distinct()
    assert lost.count() and kept.count()
    assert same_rows(kept, Q.answer_detail(spark, small, DAY).select(*columns).distinct())


def test_retention(spark):
    registrations = spark.createDataFrame([(1, "20260227", "webA"), (1, "20260305", "webA"), (2, "20260227", "webA"), (3, "20260301", "webA"),
                                           (0, "20260227", "webA"), (4, "2026-02-27", "webA"), (5, "20260227", None)], "uid bigint, dt string, dn string")
    answers = spark.createDataFrame([(1, "20260227", "webA"), (1, "20260302", "webA"), (1, "20260302", "webA"), (2, "20260302", "webA"),
                                     (3, "20260227", "webA"), (1, "20260303", "webB"), (2, "20260231", "webA")], "userid bigint, dt string, dn string")
    got = rows_of(retention_report(registrations, answers), "reg_dt", "days_after", "registered", "active", "dn")
    assert got == [("20260227", 0, 2, 1, "webA"), ("20260227", 3, 2, 2, "webA")]
