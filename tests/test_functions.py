"""Scalar rules of the cleaned tables, on small hand-made rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import lines_frame
from tutorlake.functions.codes import decode_reg_source, decode_stream_channel, score_segment
from tutorlake.functions.masking import mask_fullname, mask_password, mask_phone
from tutorlake.sources.ingest import clean_lines, reject_lines
from tutorlake.sources.logspecs import SPECS


def test_rejects_lines_that_are_not_objects(spark):
    raw = ["[1]", "null", "3", '{"a":', "", "   ", '"text"', "{}", '{"uid": 1} trailing', "plain words"]
    lines = lines_frame(spark, raw)
    kept = clean_lines(lines, SPECS["member_payment"])
    rejected = reject_lines(lines, "member_payment_log")
    assert kept.count() == 2  # "{}" and the object followed by text
    assert sorted(r.line_id for r in rejected.collect()) == [1, 2, 3, 4, 5, 6, 7, 10]
    assert {r.source for r in rejected.collect()} == {"member_payment_log"}


def test_integer_and_text_rules(spark):
    raw = [{"uid": "12", "paymoney": 578.60}, {"uid": 12, "paymoney": "1e3"}, {"paymoney": None},
           {"uid": "-", "paymoney": 1e3}, {"uid": 12.5, "siteid": True}, {"uid": 3000000001, "vip_id": " 7 "}]
    # json.dumps writes 578.6; put the literal back to check that numbers keep their text
    raw[0] = '{"uid": "12", "paymoney": 578.60}'
    raw[3] = '{"uid": "-", "paymoney": 1e3}'
    df = clean_lines(lines_frame(spark, raw), SPECS["member_payment"])
    got = [(r.uid, r.paymoney, r.siteid, r.vip_id) for r in df.collect()]
    assert got == [(12, "578.60", 0, 0), (12, "1e3", 0, 0), (0, None, 0, 0), (None, "1e3", 0, 0),
                   (None, None, None, 0), (3000000001, None, 0, 7)]


def test_scores_round_half_up(spark):
    raw = [{"score": "2.25"}, {"score": "-2.25"}, {"score": 54.25}, {"score": "999.96"}, {"score": "abc"}, {}]
    df = clean_lines(lines_frame(spark, raw), SPECS["answer"])
    assert [r.score for r in df.collect()] == [Decimal("2.3"), Decimal("-2.3"), Decimal("54.3"), None, None, None]
    q = clean_lines(lines_frame(spark, [{}, {"score": None, "splitscore": "0.25"}]), SPECS["question"])
    assert [(r.score, r.splitscore) for r in q.collect()] == [(Decimal("0.0"), Decimal("0.0")),
                                                              (Decimal("0.0"), Decimal("0.3"))]


def test_sales_types(spark):
    raw = [{"courseid": "x12", "orderid": "O1", "discount": "0.85", "sellmoney": 1000000,
            "createtime": "2026-03-02 08:00:00"},
           {"courseid": 3013, "discount": 0.123456, "sellmoney": "12.5", "createtime": "2026-03-02T08:00:00Z"},
           {"createtime": "yesterday"}]
    df = clean_lines(lines_frame(spark, raw), SPECS["cart"])
    rows = df.collect()
    assert [r.courseid for r in rows] == [None, 3013, None]
    assert [r.discount for r in rows] == [Decimal("0.8500"), Decimal("0.1235"), None]
    assert [r.sellmoney for r in rows] == [None, Decimal("12.5000"), None]
    assert [str(r.createtime) for r in rows] == ["2026-03-02 08:00:00", "2026-03-02 08:00:00", "None"]


def test_misspelt_keys_are_read_first(spark):
    raw = [{"orderid": "O1", "createitme": "2026-03-02 01:00:00", "createtime": "2026-03-02 02:00:00"},
           {"orderid": "O2", "createtime": "2026-03-02 03:00:00"}]
    df = clean_lines(lines_frame(spark, raw), SPECS["course_payment"])
    assert [str(r.createtime) for r in df.collect()] == ["2026-03-02 01:00:00", "2026-03-02 03:00:00"]
    c = clean_lines(lines_frame(spark, [{"sequnece": "7", "sequence": "9"}, {"sequence": "9"}]), SPECS["course"])
    assert [r.sequence for r in c.collect()] == ["7", "9"]


def test_masking(spark):
    # Names and numbers below are made up for the test.
    df = spark.createDataFrame(
        [("王小明", "13812345678", "secret"), ("", "8613812345678", None), (None, "12345", "x"),
         (" Ann", "13812345678/13912345678", "")],
        "name string, phone string, pw string")
    got = df.select(mask_fullname(F.col("name")).alias("n"), mask_phone(F.col("phone")).alias("p"),
                    mask_password(F.col("pw")).alias("w")).collect()
    assert [tuple(r) for r in got] == [
        ("王XX", "138****5678", "******"), ("XX", "861****345678", None), (None, "12345", "******"),
        (" XX", "138****5678/139****5678", "******")]


def test_code_tables(spark):
    df = spark.createDataFrame([("1",), ("2",), ("3",), ("4",), ("9",), (None,), ("01",)], "c string")
    got = df.select(decode_reg_source(F.col("c")).alias("r"), decode_stream_channel(F.col("c")).alias("s")).collect()
    assert [r.r for r in got] == ["PC", "Mobile", "App", "WeChat", "other", "other", "other"]
    assert [r.s for r in got] == ["pc", "APP", "other", "other", "other", "other", "other"]


def test_score_bands(spark):
    df = spark.createDataFrame([(Decimal(x),) for x in ["0", "20", "20.1", "60", "100", "100.1", "-0.1"]],
                               "s decimal(4,1)")
    got = [r.b for r in df.select(score_segment(F.col("s")).alias("b")).collect()]
    assert got == ["0-20", "0-20", "20-40", "40-60", "80-100", None, None]


def test_parse_runs_after_lines_are_spread(spark, medium, capsys):
    from tutorlake.sources.ingest import clean_table
    clean_table(spark, medium, "answer").explain()
    plan = capsys.readouterr().out
    assert plan.index("parseJson") < plan.index("RoundRobinPartitioning")  # above the exchange in the tree
