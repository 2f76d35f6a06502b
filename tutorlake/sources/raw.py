"""Readers for the landed raw inputs.

Raw logs arrive as line tables (``line_id``, ``line``); the dimension files
share one table with a ``log`` column naming the file.  The registration topic
and the consumer-offset ledger have their own shapes.  All readers take the
folder holding the landed tables as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "line_id bigint, line string"
DIMENSION_LINE_SCHEMA = "line_id bigint, log string, line string"
TOPIC_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value string"
LEDGER_SCHEMA = "groupid string, topic string, partition int, untilOffset bigint"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when its input has fewer splits than cores.

    A landed log in one file with one row group is read by a single task; the
    JSON parse that follows is the expensive step, so the raw lines are spread
    first.  Inputs that already have enough splits are left alone.
    """
    target = parallelism or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_lines(spark: SparkSession, root: str, table: str, log_file: str | None = None) -> DataFrame:
    """``line_id``, ``line`` of a landed log; ``log_file`` selects one dimension file.

    Traffic logs are spread over the cluster before parsing (see ``spread``);
    dimension files are small and fixed in size, so they are read as they are.
    """
    schema = DIMENSION_LINE_SCHEMA if table == "dimension_log" else LINE_SCHEMA
    df = spark.read.schema(schema).parquet(table_path(root, table))
    if log_file is not None:
        return df.where(F.col("log") == log_file).select("line_id", "line")
    return spread(df.select("line_id", "line"))


def read_topic(spark: SparkSession, root: str, name: str = "register_topic") -> DataFrame:
    """Records of a topic landed as a table (topic, partition, offset, timestamp, value)."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(table_path(root, name))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """A consumer-offset ledger (groupid, topic, partition, untilOffset)."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)
