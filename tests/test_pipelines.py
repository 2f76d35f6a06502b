"""Daily warehouse runs: counts match the queries; re-running a day changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F
from tutorlake.plans import members as M
from tutorlake.plans import pipelines as P
from tutorlake.plans import quizzes as Q
from tutorlake.sources.ingest import clean_table

DAY = "20260304"


def _counts(summary):
    return {(r.table_name, r.dt, r.dn): r.rows for r in summary.collect()}


def _per_partition(df, with_day=True):
    keys = ["dt", "dn"] if with_day else ["dn"]
    return {tuple(r[k] for k in keys): r["count"] for r in df.groupBy(*keys).count().collect()}


def test_quiz_day(spark, small, scratch):
    wh = f"{scratch}/quiz_wh"
    first = _counts(P.run_quiz_day(spark, small, DAY, wh))
    detail = {(d, n): c for (t, d, n), c in first.items() if t == "answer_detail"}
    expected = {k: v for k, v in _per_partition(Q.answer_detail(spark, small, DAY)).items()}
    assert detail == expected
    pass_rate = {(d, n): c for (t, d, n), c in first.items() if t == "paper_pass_rate"}
    assert pass_rate == _per_partition(Q.paper_pass_rate(spark, small, DAY))
    answers = {(d, n): c for (t, d, n), c in first.items() if t == "ingest_answer"}
    assert answers == _per_partition(clean_table(spark, small, "answer", DAY))
    assert {t for t, _, _ in first} >= {"dim_chapter", "dim_course", "dim_major", "dim_paper", "dim_question",
                                          "paper_top_dense_rank", "ingest_quiz_website"}
    table = spark.read.parquet(f"{wh}/ads_paper_pass_rate").where(F.col("dt") == int(DAY))
    assert table.count() == sum(pass_rate.values())
    second = _counts(P.run_quiz_day(spark, small, DAY, wh))
    assert first == second


def test_member_day(spark, small, scratch):
    wh = f"{scratch}/member_wh"
    first = _counts(P.run_member_day(spark, small, DAY, wh))
    profile = {(d, n): c for (t, d, n), c in first.items() if t == "member_profile"}
    assert profile == _per_partition(M.member_profile(spark, small, DAY))
    history = {n: c for (t, d, n), c in first.items() if t == "member_history_scd2"}
    assert history == {k[0]: v for k, v in _per_partition(M.member_history_scd2(spark, small, DAY), with_day=False).items()}
    second = _counts(P.run_member_day(spark, small, DAY, wh))
    assert first == second
    assert history == {n: c for (t, d, n), c in second.items() if t == "member_history_scd2"}
    ads = {(d, n) for (t, d, n) in first if t == "ingest_ad"}
    assert all(d is None for d, _ in ads)
