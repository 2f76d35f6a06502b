"""Publish raw log lines as records of a topic.

Every line becomes one unkeyed record whose value is the line unchanged
(empty and repeated lines included).  Records go to Kafka when servers are
given, otherwise to a topic-shaped Parquet folder that the offline topic
source can stream from.  Executors write in parallel; nothing passes through
the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.session import shared_dir
from tutorlake.sources.raw import table_path

DEFAULT_TOPICS = {"registration_log": "register_topic", "answer_log": "qz_log", "member_log": "member_log"}


def topic_records(lines: DataFrame, topic: str) -> DataFrame:
    """(topic, value) for every line."""
    return lines.select(F.lit(topic).alias("topic"), F.col("line").alias("value"))


def publish(lines: DataFrame, topic: str, folder: str | None = None,
            bootstrap_servers: str | None = None) -> DataFrame:
    """Write the records of ``lines`` to Kafka or to ``folder``; return the records."""
    records = topic_records(lines, topic)
    if bootstrap_servers:
        (records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
    elif folder:
        records.write.mode("append").parquet(folder)
    else:
        raise ValueError("give a folder or Kafka bootstrap servers")
    return records


def publish_log_lines(spark: SparkSession, root: str, table: str = "registration_log", topic: str | None = None,
                      folder: str | None = None, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish every line of the landed ``table`` to ``topic``; return the published records.

    Without Kafka servers the records land in ``folder`` (default: a new
    folder under the shared checkpoint directory) and are read back from there.
    """
    topic = topic or DEFAULT_TOPICS.get(table, table)
    lines = spark.read.parquet(table_path(root, table)).select("line")
    if bootstrap_servers:
        return publish(lines, topic, bootstrap_servers=bootstrap_servers)
    folder = folder or shared_dir(spark, "tutorlake_topics", topic, uuid.uuid4().hex)
    publish(lines, topic, folder=folder)
    return spark.read.schema("topic string, value string").parquet(folder)
