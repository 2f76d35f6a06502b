"""Quiz reports on a worked example and against brute-force window ranking."""

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import same_rows
from tutorlake.operators.ranking import top_k_rows
from tutorlake.plans import quizzes as Q

DETAIL_SCHEMA = ("userid bigint, paperviewid int, paperviewname string, questionid int, chaptername string, "
                 "pointname string, sitecoursename string, coursename string, majorname string, "
                 "shortname string, papername string, score decimal(4,1), spendtime int, "
                 "user_question_answer int, dt string, dn string")


def _row(user, paper, question, score, spend, right, dn="webA"):
    return (user, paper, f"exam {paper}", question, "ch", "pt", "sc", "co", "ma", "m", "pa",
            None if score is None else Decimal(score), spend, right, "20190722", dn)


@pytest.fixture(scope="module")
def detail(spark):
    rows = [_row(1, 10, 100, "100.0", 10, 1), _row(2, 10, 100, "100.0", 20, 1), _row(3, 10, 100, "80.0", 30, 0),
            _row(4, 10, 101, "60.0", 40, 1), _row(5, 10, 101, "20.0", 50, 0), _row(6, 10, 102, "0.0", 60, 0),
            _row(7, 11, 103, "90.0", 15, 1), _row(7, 11, 103, None, 20, 1)]
    return spark.createDataFrame(rows, DETAIL_SCHEMA)


def _by_paper(df, *cols):
    return {r.paperviewid: tuple(r[c] for c in cols) for r in df.collect()}


def test_averages_and_range(detail):
    got = _by_paper(Q.paper_averages_report(detail), "avgscore", "avgspendtime")
    assert got == {10: (Decimal("60.0"), Decimal("35.0")), 11: (Decimal("90.0"), Decimal("17.5"))}
    got = _by_paper(Q.paper_score_range_report(detail), "maxscore", "minscore")
    assert got == {10: (Decimal("100.0"), Decimal("0.0")), 11: (Decimal("90.0"), Decimal("90.0"))}


def test_segments_keep_repeats_and_null_band(detail):
    got = {(r.paperviewid, r.score_segment): r.userids for r in Q.paper_segment_users_report(detail).collect()}
    assert got == {(10, "0-20"): "5,6", (10, "40-60"): "4", (10, "60-80"): "3", (10, "80-100"): "1,2",
                   (11, "80-100"): "7", (11, None): "7"}


def test_pass_rates(detail):
    got = _by_paper(Q.paper_pass_rate_report(detail), "unpasscount", "passcount", "rate")
    assert got == {10: (2, 4, Decimal("0.67")), 11: (0, 1, Decimal("1.00"))}
    got = _by_paper(Q.paper_pass_rate_strict_report(detail), "unpasscount", "passcount", "rate")
    assert got == {10: (3, 3, Decimal("0.50"))}


def test_question_error_rate(detail):
    got = {r.questionid: (r.errcount, r.rightcount, r.rate) for r in Q.question_error_rate_report(detail).collect()}
    assert got == {100: (1, 2, Decimal("0.33")), 101: (1, 1, Decimal("0.50"))}
    got = {r.questionid: r.rate for r in Q.question_error_rate_report(detail, keep_one_sided=True).collect()}
    assert got == {100: Decimal("0.33"), 101: Decimal("0.50"), 102: Decimal("1.00"), 103: Decimal("0.00")}


def _ranked(detail, method, best):
    return top_k_rows(detail, ["paperviewid"], "score", 3, method=method, ascending=not best, nulls_first=not best).select(*Q.RANK_COLUMNS)


def _ranks(df):
    return sorted((r.paperviewid, r.userid, str(r.score), r.rk) for r in df.collect())


def test_rank_reports(detail):
    top = _ranks(_ranked(detail, "rank", best=True))
    assert [(u, rk) for p, u, s, rk in top if p == 10] == [(1, 1), (2, 1), (3, 3)]
    assert [(s, rk) for p, u, s, rk in top if p == 11] == [("90.0", 1), ("None", 2)]
    dense = _ranks(_ranked(detail, "dense_rank", best=True))
    assert [(u, rk) for p, u, s, rk in dense if p == 10] == [(1, 1), (2, 1), (3, 2), (4, 3)]
    low = _ranks(_ranked(detail, "rank", best=False))
    assert [(u, rk) for p, u, s, rk in low if p == 10] == [(4, 3), (5, 2), (6, 1)]
    assert [(s, rk) for p, u, s, rk in low if p == 11] == [("90.0", 2), ("None", 1)]


@pytest.mark.parametrize("method,best", [("rank", True), ("rank", False), ("dense_rank", True),
                                         ("dense_rank", False)])
def test_ranking_matches_window_functions(spark, method, best):
    # Many ties, NULL scores and one hot paper view spread over two sites.
    rows = []
    for i in range(600):
        paper = 1007 if i % 3 else 1000 + i % 7
        score = None if i % 17 == 0 else Decimal(f"{(i * 7) % 23}.{i % 2 * 5}")
        rows.append(_row(i, paper, i % 11, None if score is None else str(score), i, i % 2, "webA" if i % 5 else "webB"))
    detail = spark.createDataFrame(rows, DETAIL_SCHEMA)
    order = F.col("score").desc_nulls_last() if best else F.col("score").asc_nulls_first()
    fn = F.rank() if method == "rank" else F.dense_rank()
    brute = (detail.withColumn("rk", fn.over(Window.partitionBy("paperviewid").orderBy(order)))
             .where("rk <= 3").select(*Q.RANK_COLUMNS))
    assert same_rows(_ranked(detail, method, best), brute)


def test_rank_is_computed_on_distinct_scores(detail, capsys):
    # The window runs over (paper view, score) aggregates, and rows are joined back on both keys.
    _ranked(detail, "dense_rank", best=True).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "HashAggregate" in plan and "paperviewid" in plan
