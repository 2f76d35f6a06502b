"""Writing and reading warehouse tables.

Tables are Parquet folders partitioned by ``dt``/``dn`` (or ``dn`` alone).
Overwrites are *dynamic*: only the partitions present in the written rows are
replaced, so re-running one day never touches another.  Before writing, rows
are rebalanced by the partition columns, which keeps files per partition few
without forcing a whole partition (``webA`` holds most rows) into one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def replace_slice(df: DataFrame, path: str, partition_cols=("dt", "dn"), fixed: dict[str, str] | None = None,
                  order_by: dict[str, bool] | None = None) -> None:
    """Replace the part of the table where the leading partition columns have the ``fixed`` values.

    Everything stored there goes, also partitions that ``df`` no longer has rows for;
    without ``fixed`` the whole table is replaced.  ``df`` holds rows of that part only.
    With ``order_by`` (columns, and whether they ascend) the rows of each file have that order.
    """
    fixed = fixed or {}
    folder = "/".join([path, *(f"{name}={value}" for name, value in fixed.items())])
    rest = [c for c in partition_cols if c not in fixed]
    rows = df.drop(*fixed)
    if rest:
        # Most rows may have one site: their hashes spread them, also those that a single task made.
        rows = rows.withColumn("__share", F.xxhash64(*rows.columns)).hint("rebalance", *rest, "__share").drop("__share")
    else:
        rows = rows.hint("rebalance")
    if order_by:
        rows = rows.sortWithinPartitions(*rest, *order_by, ascending=[*[True] * len(rest), *order_by.values()])
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*rest) if rest else writer).parquet(folder)


def read_if_written(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """The Parquet table at ``path``; without rows when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _days(rows: DataFrame) -> dict[str | None, tuple]:
    """Number of rows of each day, and a sum of hashes that changes with them."""
    row = F.xxhash64(*[F.col(c) for c in sorted(rows.columns)]).cast("decimal(38,0)")
    return {day.dt: (day.rows, day.hashes) for day in rows.groupBy("dt").agg(F.count("*").alias("rows"), F.sum(row).alias("hashes")).collect()}


def update_bucketed(df: DataFrame, table: str, path: str, bucket_col: str, buckets: int, compression: str = "snappy") -> bool:
    """Bring a catalog table up to date with ``df``; True if anything had to be written.

    The table is partitioned by ``dt``, and each day is bucketed and sorted by ``bucket_col``:
    tables with equal buckets join on that column without a shuffle.  Only days whose rows
    changed are written; if a day has gone, the whole table is.  Files of another number of
    buckets lie in a folder of their own.
    """
    spark, folder = df.sparkSession, f"{path}/buckets-{buckets}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    old, new = _days(read_if_written(spark, columns, folder).select(*df.columns)), _days(df)
    mode = "dynamic" if new.keys() >= old.keys() else "static"
    spark.sql(f"DROP TABLE IF EXISTS {table}")  # the files stay
    spark.sql(f"""CREATE TABLE {table} ({columns}) USING parquet OPTIONS (partitionOverwriteMode '{mode}', compression '{compression}')
                  PARTITIONED BY (dt) CLUSTERED BY ({bucket_col}) SORTED BY ({bucket_col}) INTO {buckets} BUCKETS LOCATION '{folder}'""")
    if old:
        spark.catalog.recoverPartitions(table)
    changed = [day for day in old | new if old.get(day) != new.get(day)]
    if not changed:
        return False
    is_changed = F.col("dt").isin([day for day in changed if day is not None])
    rows = df if mode == "static" else df.where(is_changed | F.col("dt").isNull() if None in changed else is_changed)
    rows.select(*spark.table(table).columns).repartition(buckets, bucket_col).write.mode("overwrite").insertInto(table)
    return True


def partition_row_counts(df: DataFrame, table_name: str, partition_cols=("dt", "dn")) -> DataFrame:
    """``table_name, dt, dn, rows`` for each partition of ``df``; dt is NULL without a day."""
    dt = F.col("dt") if "dt" in partition_cols else F.lit(None).cast("string")
    return (df.groupBy(dt.alias("dt"), F.col("dn"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "dt", "dn", "rows"))
