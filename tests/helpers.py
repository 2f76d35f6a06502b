"""Small helpers for building input tables in tests."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def lines_frame(spark: SparkSession, lines: list) -> DataFrame:
    """A landed line table: ``line_id`` 1..n and the raw text (dicts become JSON)."""
    rows = [(i + 1, json.dumps(x, ensure_ascii=False) if isinstance(x, dict) else x) for i, x in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, line string")


def rows_of(df: DataFrame, *cols: str) -> list[tuple]:
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
