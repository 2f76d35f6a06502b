"""Member profile, reports and payment history."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import same_rows
from tutorlake.operators.history import backfill, merge_day
from tutorlake.operators.ordering import first_row, picked
from tutorlake.plans import members as M
from tutorlake.sources.logspecs import SPECS

DAY = "20260304"


@pytest.fixture(scope="module")
def inputs(spark, medium):
    return M.MemberInputs.load(spark, medium, DAY)


@pytest.fixture(scope="module")
def profile(inputs):
    return M.member_profile_table(inputs).cache()


def _brute_profile(enriched, zero_filled=False):
    cols = M.PROFILE_COLUMNS
    order = ["reg_createtime", "vip_id"] + [c for c in cols if c not in ("reg_createtime", "vip_id")]
    agg = enriched.groupBy("uid", "dn").agg(
        F.sum(F.col("paymoney").try_cast("decimal(20,4)")).alias("_pm"), F.count("paymoney").alias("_np"),
        F.max("vip_level").alias("_vl"), F.min("vip_start_time").alias("_vs"), F.max("vip_end_time").alias("_ve"),
        F.max("vip_last_modify_time").alias("_vlm"), F.max("vip_next_level").alias("_vn"),
        first_row(order, cols, "f"))
    special = {"paymoney": F.col("_pm").cast("decimal(20,4)"), "vip_level": F.col("_vl"),
               "vip_start_time": F.col("_vs"), "vip_end_time": F.col("_ve"),
               "vip_last_modify_time": F.col("_vlm"), "vip_next_level": F.col("_vn")}
    return agg.select(*[special.get(c, picked("f", c)).alias(c) for c in cols])


def test_profile_equals_aggregate_over_full_join(inputs, profile):
    brute = _brute_profile(M.enriched_members(inputs))
    assert same_rows(profile, brute)


def test_profile_is_one_row_per_member(profile, inputs):
    assert profile.count() == profile.select("uid", "dn").distinct().count()
    assert profile.count() == inputs.members.select("uid", "dn").distinct().count()


def test_zero_filled_variant(inputs, profile):
    zf = M.member_profile_zero_filled_table(inputs)
    joined = zf.alias("z").join(profile.alias("p"), ["uid", "dn"])
    bad = joined.where("(p.paymoney IS NULL AND z.paymoney <> 0) OR "
                       "(p.paymoney IS NOT NULL AND z.paymoney <> p.paymoney)")
    assert bad.count() == 0
    assert zf.where("paymoney IS NULL").count() <= profile.where("paymoney IS NULL").count()


def test_report_counts_sum_to_profile(profile):
    total = profile.count()
    for col in ["appregurl", "sitename", "regsourcename", "adname", "memberlevel", "vip_level"]:
        report = M.count_by(profile, col)
        assert report.agg(F.sum("num")).first()[0] == total
        assert report.where(F.col(col) == "null").count() == 0


def test_top_payers(profile):
    top = M.top_payers(profile).collect()
    groups = {}
    for r in top:
        groups.setdefault((r.dn, r.memberlevel), []).append(r)
    for rows in groups.values():
        assert [r.rownum for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= 3


def test_who_paid_most(spark):
    """Ties go to the smaller id, and members who paid nothing come last."""
    paid = {1: 5, 2: 50, 3: 50, 4: None, 5: 7, 6: 1}
    rows = [(u, "gold", None if p is None else Decimal(p), "webA") for u, p in paid.items()] + [(7, "gold", None, "webB"), (8, None, Decimal(1), "webA")]
    profile = spark.createDataFrame(rows, "uid bigint, memberlevel string, paymoney decimal(20,4), dn string")
    for column in M.TOP_PAYER_COLUMNS:
        if column not in (*profile.columns, "rownum"):
            profile = profile.withColumn(column, F.lit(column))
    got = sorted((r.dn, str(r.memberlevel), r.rownum, r.uid) for r in M.top_payers(profile).collect())
    assert got == [("webA", "None", 1, 8), ("webA", "gold", 1, 2), ("webA", "gold", 2, 3), ("webA", "gold", 3, 5), ("webB", "gold", 1, 7)]


def test_zero_filled_differences(spark):
    """Ids that match no site or level survive; times come from the last joined row, the next level from the first."""
    def table(log, *rows):
        return spark.createDataFrame([tuple(row.get(c) for c in SPECS[log].columns) for row in rows], SPECS[log].schema)

    own = {"uid": 1, "dn": "webA"}
    level = {"dn": "webA", "vip_level": "v"}
    made = M.MemberInputs(
        table("member", own | {"dt": DAY}, {"uid": 2, "dn": "webA", "dt": DAY}),
        table("registration", own | {"websiteid": 77, "createtime": "2026"}),
        table("member_payment", own | {"vip_id": 1, "paymoney": "3"}, own | {"vip_id": 2, "paymoney": "4"}, own | {"vip_id": 9, "paymoney": "1"}),
        table("ad"), table("website"),
        table("vip_level", level | {"vip_id": 1, "last_modify_time": "z", "next_level": "a"}, level | {"vip_id": 2, "last_modify_time": "b", "next_level": "z"}))
    columns = ("uid", "paymoney", "siteid", "vip_id", "vip_last_modify_time", "vip_next_level")
    got = {tuple(r) for r in M.member_profile_zero_filled_table(made).select(*columns).collect()}
    assert got == {(1, Decimal("8.0000"), 77, 1, None, "a"), (2, Decimal("0.0000"), None, None, None, None)}
    got = {tuple(r) for r in M.member_profile_table(made).select(*columns).collect()}
    assert got == {(1, Decimal("8.0000"), None, 1, "z", "z"), (2, None, None, None, None, None)}


def test_version_on_a_day(spark):
    """The version that covers the day, whatever was paid later."""
    history = backfill(_day(spark, [(1, "10", "2026-03-02"), (1, "5", "2026-03-04"), (1, "7", "2026-03-05"), (2, "1", "2026-03-05")]))
    profile = spark.createDataFrame([(1, "20260304", "webA"), (2, "20260304", "webA"), (None, "20260304", "webA")], "uid bigint, dt string, dn string")
    for day, expected in (("20260303", ("2026-03-02", "10.0000")), ("20260304", ("2026-03-04", "15.0000"))):
        got = {r.uid: (r.history_start_time, str(r.history_paymoney)) for r in M.profile_with_history(profile, history, day).collect()}
        assert got == {1: expected, 2: (None, "None"), None: (None, "None")}


HIST = "uid bigint, paymoney decimal(20,4), vip_level string, start_time string, end_time string, dn string"


def _day(spark, rows):
    return spark.createDataFrame([(u, Decimal(p), "gold", s, "9999-12-31", "webA") for u, p, s in rows], HIST)


def test_history_worked_example(spark):
    days = {"2019-07-22": [(1, "150.5"), (2, "10")], "2019-07-23": [(1, "20")], "2019-07-25": [(1, "5")]}
    history = spark.createDataFrame([], HIST)
    for day, rows in days.items():
        history = merge_day(history, _day(spark, [(u, p, day) for u, p in rows]), day).cache()
    got = sorted((r.uid, r.start_time, str(r.paymoney), r.end_time) for r in history.collect())
    assert got == [(1, "2019-07-22", "150.5000", "2019-07-23"), (1, "2019-07-23", "170.5000", "2019-07-25"),
                   (1, "2019-07-25", "175.5000", "9999-12-31"), (2, "2019-07-22", "10.0000", "9999-12-31")]
    again = merge_day(history, _day(spark, [(1, "5", "2019-07-25")]), "2019-07-25")
    assert same_rows(again, history)
    all_days = _day(spark, [(u, p, d) for d, rows in days.items() for u, p in rows])
    assert same_rows(backfill(all_days), history)


def test_backfill_equals_day_by_day(spark, medium):
    payments = M.clean_table(spark, medium, "member_payment")
    levels = M.clean_table(spark, medium, "vip_level")
    daily = M.daily_payment_versions(payments, levels).cache()
    history = spark.createDataFrame([], HIST)
    for (day,) in sorted(payments.select("dt").where("dt IS NOT NULL").distinct().collect()):
        start = f"{day[:4]}-{day[4:6]}-{day[6:]}"
        history = merge_day(history, daily.where(F.col("start_time") == start), start).cache()
    assert same_rows(backfill(daily), history)
    open_versions = history.where("end_time = '9999-12-31'").groupBy("uid", "dn").count()
    assert open_versions.where("count <> 1").count() == 0
