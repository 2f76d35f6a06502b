"""Daily warehouse runs: raw logs -> cleaned tables -> wide tables -> reports.

Each run writes its tables under a warehouse root and returns one row per
written table and partition (``table_name, dt, dn, rows``), counted from what
was written.  Overwrites are dynamic, so re-running a day replaces exactly
that day's partitions and leaves the others alone; quiz and sales logs write
the day's partitions, member-side logs every partition present in the log.
Rejected lines go to a ``rejects`` table partitioned by source.  Member
history is written as a new snapshot per run, never over the table it reads;
a warehouse without history starts from a backfill of the earlier days.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake import DEFAULT_DAY
from tutorlake.operators.history import HISTORY_SCHEMA, backfill, merge_day
from tutorlake.plans import members as M
from tutorlake.plans import quizzes as Q
from tutorlake.plans import sales as S
from tutorlake.plans.warehouse import Warehouse
from tutorlake.sources.ingest import checked_lines
from tutorlake.sources.logspecs import MEMBER_LOGS, QUIZ_LOGS, SALES_LOGS, SPECS
from tutorlake.sources.raw import read_lines
from tutorlake.sources.tables import partition_row_counts, replace_slice

INGEST_QUERY = {name: f"ingest_{name}" for name in SPECS}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


class DayRun:
    """Writes of one warehouse run, with the row counts of what it wrote."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, day: str):
        self.spark = spark
        self.wh = warehouse
        self.day = day
        self.counts: list[DataFrame] = []

    def write(self, df: DataFrame, table: str, query_name: str, partition_cols=("dt", "dn"),
              day_only: bool = True, order_by: dict[str, bool] | None = None) -> DataFrame:
        """Replace the day in ``table`` (or the whole table) with ``df``; return the written rows read back."""
        path = self.wh.path(table)
        by_day = day_only and "dt" in partition_cols
        replace_slice(df, path, partition_cols, {"dt": self.day} if by_day else None, order_by)
        written = self.spark.read.schema(df.schema).parquet(path)
        if by_day:
            written = written.where(F.col("dt") == self.day)
        written = written.select(*df.columns)
        self.counts.append(partition_row_counts(written, query_name, partition_cols))
        return written

    def load_log(self, name: str, root: str, day_only: bool) -> DataFrame:
        """Clean one log, quarantine its rejects, write its table; return what was written.

        The lines are parsed once; rows and rejects are both written from that.
        """
        spec = SPECS[name]
        day_only = day_only and "dt" in spec.partition_cols
        lines = read_lines(self.spark, root, spec.source_table, spec.log_file)
        checked = checked_lines(lines, spec, self.day if day_only else None).persist(StorageLevel.DISK_ONLY)
        rejects = checked.where("not kept").select(F.lit(spec.source).alias("source"), "line_id", F.col("rejected").alias("line"))
        replace_slice(rejects, self.wh.path("rejects"), ("source",), {"source": spec.source})
        written = self.write(checked.where("kept").select(*spec.columns), f"dwd_{name}", INGEST_QUERY[name], spec.partition_cols, day_only=day_only)
        checked.unpersist()
        return written

    def summary(self) -> DataFrame:
        return _union(self.counts).select("table_name", "dt", "dn", F.col("rows").cast("bigint"))


class HistoryStore:
    """Member history kept as numbered snapshots under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _all(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(HISTORY_SCHEMA + ", snapshot bigint").parquet(self.path)
        except Exception as exc:  # nothing written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def latest(self) -> int | None:
        snaps = self._all()
        if snaps is None:
            return None
        v = snaps.agg(F.max("snapshot").alias("v")).first()["v"]
        return None if v is None else int(v)

    def current(self) -> DataFrame:
        v = self.latest()
        if v is None:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(f"{self.path}/snapshot={v}")

    def write_next(self, history: DataFrame) -> tuple[int, DataFrame]:
        v = (self.latest() or 0) + 1
        target = f"{self.path}/snapshot={v}"
        history.write.mode("overwrite").parquet(target)
        return v, self.spark.read.schema(HISTORY_SCHEMA).parquet(target)


MEMBER_REPORTS = {
    "members_by_url": "appregurl", "members_by_site": "sitename", "members_by_source": "regsourcename",
    "members_by_ad": "adname", "members_by_level": "memberlevel", "members_by_vip_level": "vip_level",
}


def run_member_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY,
                   warehouse: str | None = None) -> DataFrame:
    """Member warehouse for ``day``: six logs, profile, history snapshot, seven reports."""
    run = DayRun(spark, Warehouse(spark, warehouse, root), day)
    t = {name: run.load_log(name, root, day_only=False) for name in MEMBER_LOGS}
    inputs = M.MemberInputs(t["member"].where(F.col("dt") == day), t["registration"], t["member_payment"],
                            t["ad"], t["website"], t["vip_level"])
    profile = run.write(M.member_profile_table(inputs), "dws_member", "member_profile")

    store = HistoryStore(spark, run.wh.path("dws_member_zipper"))
    stored = store.current() if store.latest() is not None else \
        backfill(M.daily_payment_versions(t["member_payment"].where(F.col("dt") < day), t["vip_level"]))
    day_rows = M.daily_payment_versions(t["member_payment"].where(F.col("dt") == day), t["vip_level"])
    _, history = store.write_next(merge_day(stored, day_rows, f"{day[:4]}-{day[4:6]}-{day[6:]}"))
    run.counts.append(partition_row_counts(history, "member_history_scd2", ("dn",)))

    for query, column in MEMBER_REPORTS.items():
        run.write(M.count_by(profile, column), f"ads_{query}", query)
    run.write(M.top_payers(profile), "ads_member_top_payers", "member_top_payers",
              order_by=REPORT_ORDER["member_top_payers"])
    return run.summary()


QUIZ_REPORTS = {
    "paper_averages": lambda day: Q.paper_averages_report(day.counted()),
    "paper_score_range": lambda day: Q.paper_score_range_report(day.counted()),
    "paper_segment_users": lambda day: Q.paper_segment_users_report(day.counted()),
    "paper_pass_rate": lambda day: Q.paper_pass_rate_report(day.counted()),
    "question_error_rate": lambda day: Q.question_error_rate_report(day.counted()),
    "paper_top_dense_rank": lambda day: day.ranked("dense_rank", best=True),
    "paper_bottom_dense_rank": lambda day: day.ranked("dense_rank", best=False),
}

#: Order of the rows in the files of ordered reports: columns, and whether they ascend.
REPORT_ORDER = {
    "paper_averages": {"avgscore": False, "avgspendtime": False},
    "question_error_rate": {"errcount": False},
    "member_top_payers": {"memberlevel": True, "rownum": True},
}


def run_quiz_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY,
                 warehouse: str | None = None) -> DataFrame:
    """Quiz warehouse for ``day``: 17 logs, five dimensions, the answer table, seven reports."""
    run = DayRun(spark, Warehouse(spark, warehouse, root), day)
    t = {name: run.load_log(name, root, day_only=True) for name in QUIZ_LOGS}
    stored = Q.QuizDay(t["answer"], *[run.write(build(*[t[table] for table in tables]), f"dws_{name}", name)
                                      for name, (build, tables) in Q.DIMENSIONS.items()])
    run.write(stored.detail(), "dws_user_paper_detail", "answer_detail")
    for name, report in QUIZ_REPORTS.items():
        run.write(report(stored), f"ads_{name}", name, order_by=REPORT_ORDER.get(name))
    return run.summary()


def run_sales_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY, strategy: str = "plain",
                  warehouse: str | None = None, buckets: int | None = None) -> DataFrame:
    """Course sales for ``day``: three logs, then the sales detail by ``strategy``."""
    if strategy not in S.STRATEGIES:
        raise ValueError(f"strategy must be one of {S.STRATEGIES}")
    wh = Warehouse(spark, warehouse, root)
    run = DayRun(spark, wh, day)
    t = {name: run.load_log(name, root, day_only=True) for name in SALES_LOGS}
    query = "sales_detail" if strategy == "plain" else f"sales_detail_{strategy}"
    if strategy == "bucketed":
        cart_b = S.ingest_cart_bucketed(spark, root, wh.root, buckets)
        pay_b = S.ingest_course_payment_bucketed(spark, root, wh.root, buckets)
        run.counts.append(partition_row_counts(cart_b, "ingest_cart_bucketed"))
        run.counts.append(partition_row_counts(pay_b, "ingest_course_payment_bucketed"))
        detail = S.sales_detail_from_buckets(cart_b, pay_b, t["sale_course"], day)
    elif strategy == "salted":
        detail = S.sales_detail_salted(t["cart"], t["sale_course"], t["course_payment"])
    elif strategy == "broadcast":
        detail = S.sales_detail_broadcast(t["cart"], t["sale_course"], t["course_payment"])
    else:
        detail = S.sales_detail_plain(t["cart"], t["sale_course"], t["course_payment"])
    run.write(detail, "dws_salecourse_detail", query)
    return run.summary()


def member_warehouse_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return run_member_day(spark, root, day)


def quiz_warehouse_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return run_quiz_day(spark, root, day)


def sales_warehouse_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY, strategy: str = "salted") -> DataFrame:
    return run_sales_day(spark, root, day, strategy)
