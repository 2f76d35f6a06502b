"""Append newly landed text logs to stored tables, each file once.

A landing folder has a sub-folder ``log=<name>`` for each raw log, where text files arrive at
any time and in any number.  One file stream for each log remembers in its checkpoint which
files it has loaded, known by their paths, so a file that is offered again adds nothing.

Rows are only ever added.  Those of one load lie in partitions of their own, which replace
themselves when a load is repeated after a failure: nothing is lost or stored twice.  Lines
that are not JSON objects are stored beside the table's rows, apart from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tutorlake.sources.ingest import checked_lines
from tutorlake.sources.logspecs import QUIZ_LOGS, SALES_LOGS, SPECS

#: Logs whose tables grow by appending; business lines are few and replaced as a whole.
APPENDED_LOGS = (*(name for name in QUIZ_LOGS if name != "business"), *SALES_LOGS)
#: Spark forgets, and ignores, files older than this; logs may arrive late with any date.
FILE_AGE = "36500d"


@dataclass
class LogFiles:
    """Text logs under ``landing``, their tables under ``tables``, and what was loaded under ``checkpoints``."""

    spark: SparkSession
    landing: str
    tables: str
    checkpoints: str
    compression: str = "snappy"

    def append(self, batch: DataFrame, name: str, load: int) -> None:
        """Store a batch of lines (column ``line``) as load number ``load`` of a table."""
        rows = checked_lines(batch, SPECS[name]).withColumn("load", F.lit(load).cast("long"))
        (rows.hint("rebalance", "kept", "dt", "dn").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("compression", self.compression)
         .partitionBy("kept", "dt", "dn", "load").parquet(f"{self.tables}/{name}"))

    def start(self, name: str, available_now: bool = True) -> StreamingQuery:
        """Load the files of one log: those there now, or all that come until the query is stopped.

        A line ends at a line feed, a carriage return or both.
        """
        files = (self.spark.readStream.schema("value string").option("maxFileAge", FILE_AGE)
                 .text(f"{self.landing}/log={SPECS[name].source}"))
        writer = (files.select(F.col("value").alias("line")).writeStream.option("checkpointLocation", f"{self.checkpoints}/{name}")
                  .foreachBatch(lambda batch, load: self.append(batch, name, load)))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    def load(self, names: tuple[str, ...] = APPENDED_LOGS) -> None:
        """Load all files that have landed and were not loaded before."""
        for query in [self.start(name) for name in names]:
            query.awaitTermination()

    def _stored(self, name: str) -> DataFrame:
        schema = f"{SPECS[name].schema}, rejected string, kept boolean, load bigint"
        return self.spark.read.schema(schema).parquet(f"{self.tables}/{name}")

    def rows(self, name: str) -> DataFrame:
        """All rows of a table; filters on ``dt`` and ``dn`` read only their partitions."""
        return self._stored(name).where("kept").select(*SPECS[name].columns)

    def rejects(self, name: str) -> DataFrame:
        """Lines that are not JSON objects, with the load that brought them."""
        return self._stored(name).where("not kept").select(F.lit(SPECS[name].source).alias("source"), F.col("rejected").alias("line"), "load")
