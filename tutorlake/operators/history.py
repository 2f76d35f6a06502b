"""Slowly changing history of member payments (one version per payment day).

A version is ``uid, paymoney, vip_level, start_time, end_time, dn`` with
``[start_time, end_time)`` days; the open version ends ``9999-12-31`` and
``paymoney`` is the cumulative paid total.  Windows are partitioned by member,
so a window holds at most one row per payment day of one member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = "9999-12-31"
HISTORY_COLUMNS = ["uid", "paymoney", "vip_level", "start_time", "end_time", "dn"]
HISTORY_SCHEMA = ("uid bigint, paymoney decimal(20,4), vip_level string, start_time string, "
                  "end_time string, dn string")

_NEW = "__new"


def _add(a, b):
    """a + b ignoring NULL operands; NULL only when both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def append_versions(stored: DataFrame, day_versions: DataFrame) -> DataFrame:
    """Stored history plus the day's versions, unchanged (duplicates kept)."""
    return stored.select(*HISTORY_COLUMNS).unionByName(day_versions.select(*HISTORY_COLUMNS))


def merge_day(stored: DataFrame, day_versions: DataFrame, day_start: str) -> DataFrame:
    """Apply one day's versions to a history.

    Stored versions starting on the day are replaced; every member's versions
    are re-linked so each ends where the next starts; a new version's total is
    its day total plus the previous version's total.  Re-running a day yields
    the same history.
    """
    kept = stored.where(F.col("start_time") != day_start).select(*HISTORY_COLUMNS, F.lit(False).alias(_NEW))
    new = day_versions.select(*HISTORY_COLUMNS, F.lit(True).alias(_NEW))
    both = kept.unionByName(new)
    w = Window.partitionBy("uid", "dn").orderBy("start_time")
    prev_total = F.lag("paymoney").over(w)
    total = F.when(F.col(_NEW), _add(F.col("paymoney"), prev_total)).otherwise(F.col("paymoney"))
    end = F.coalesce(F.lead("start_time").over(w), F.lit(OPEN_END))
    return both.select("uid", total.cast("decimal(20,4)").alias("paymoney"), "vip_level", "start_time",
                       end.alias("end_time"), "dn")


def version_on(history: DataFrame, day_start: str) -> DataFrame:
    """The version of each member that is valid on a day (``yyyy-MM-dd``), if there is one.

    Totals are cumulative, so later payments don't change it.
    """
    return history.where((F.col("start_time") <= day_start) & (F.col("end_time") > day_start))


def backfill(daily_versions: DataFrame) -> DataFrame:
    """History built from every day's versions at once (equal to merging day by day)."""
    w = Window.partitionBy("uid", "dn").orderBy("start_time")
    running = F.sum("paymoney").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.coalesce(F.lead("start_time").over(w), F.lit(OPEN_END))
    return daily_versions.select("uid", running.cast("decimal(20,4)").alias("paymoney"), "vip_level",
                                 "start_time", end.alias("end_time"), "dn")
