"""Where the warehouse tables live.

A warehouse is a root folder on shared storage with one sub-folder per table.
Jobs take it as an argument; the default is a folder under the session's
``spark.sql.warehouse.dir``, which is shared storage on a cluster.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def default_warehouse(spark: SparkSession, source_root: str | None = None) -> str:
    """``<spark.sql.warehouse.dir>/tutorlake``, one sub-folder per landing folder.

    Keeping the tables of different landing folders apart stops a history
    snapshot built from one data set from feeding a run over another.
    """
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tutorlake"
    if not source_root:
        return base
    name = source_root.rstrip("/").rsplit("/", 1)[-1] or "root"
    digest = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:8]
    return f"{base}/{name}-{digest}"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str | None = None, source_root: str | None = None):
        self.spark = spark
        self.root = (root or default_warehouse(spark, source_root)).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read_day(self, table: str, schema: StructType, day: str) -> DataFrame:
        """Rows of one day of a table partitioned by ``dt`` first; no other day is listed or read."""
        columns = StructType([field for field in schema if field.name != "dt"])
        rows = self.spark.read.schema(columns).parquet(f"{self.path(table)}/dt={day}")
        return rows.withColumn("dt", F.lit(day)).select(*schema.names)
