"""Follow quiz answers and keep each member's mastery of every knowledge point up to date.

A point is tested by the questions linked to it on a site.  Per member and point the stream's
state holds which of them were answered, and which were answered right at least once.  These
are sets, so repeated answers, any order of arrival and any size of batches give the same
result.  The positions reached in the topic pass through the same query and are saved after
the results of their batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tutorlake.sources.ingest import clean_lines, clean_table
from tutorlake.sources.logspecs import SPECS
from tutorlake.sources.raw import table_path
from tutorlake.streaming.newest import NewestByKey
from tutorlake.streaming.registrations import BATCH_INTERVAL, RegistrationStreams, StreamRun, start_query
from tutorlake.streaming.topics import LedgerStore, LineTopic

GROUP = "qz_point_group"
MASTERY_SCHEMA = "userid bigint, pointid int, dn string, answered bigint, correct bigint"


def _given(*columns: str) -> Column:
    """Ids that are there: a missing key was read as 0."""
    out = F.col("dn").isNotNull()
    for column in columns:
        out = out & (F.col(column) != 0)
    return out


def question_links(point_questions: DataFrame) -> DataFrame:
    """Which questions test a point of a site: distinct ``pointid``, ``questionid``, ``dn``."""
    return point_questions.where(_given("pointid", "questionid")).select("pointid", "questionid", "dn").distinct()


def mastery_changes(records: DataFrame, links: DataFrame) -> DataFrame:
    """Streaming aggregate of topic records: mastery of points, and positions of topic partitions.

    Rows of the first kind have a ``userid``, those of the second a ``topic``.
    """
    answers = clean_lines(records.select(F.col("offset").alias("line_id"), F.col("value").alias("line")), SPECS["answer"])
    tested = answers.where(_given("userid", "questionid")).select("userid", "questionid", "dn", "question_answer").join(links, ["questionid", "dn"])
    none = F.lit(None)
    counted = tested.select(
        none.cast("string").alias("topic"), none.cast("int").alias("partition"), "userid", "pointid", "dn", "questionid",
        F.when(F.col("question_answer") == 1, F.col("questionid")).alias("right"), none.cast("bigint").alias("offset"))
    reached = records.select(
        "topic", "partition", none.cast("bigint").alias("userid"), none.cast("int").alias("pointid"), none.cast("string").alias("dn"),
        none.cast("int").alias("questionid"), none.cast("int").alias("right"), "offset")
    return counted.unionByName(reached).groupBy("topic", "partition", "userid", "pointid", "dn").agg(
        F.size(F.collect_set("questionid")).cast("bigint").alias("answered"), F.size(F.collect_set("right")).cast("bigint").alias("correct"),
        (F.max("offset") + 1).alias("untilOffset"))


class PointMastery:
    """The mastery job over one topic; its folder keeps checkpoint, results and saved positions."""

    def __init__(self, spark: SparkSession, source, links: DataFrame, run: StreamRun, ledger: LedgerStore, group: str = GROUP,
                 available_now: bool = True):
        self.links, self.run, self.ledger, self.group, self.available_now = links, run, ledger, group, available_now
        self.topic = RegistrationStreams(spark, source, run, ledger, group)
        self.table = NewestByKey(spark, run.output("mastery"), MASTERY_SCHEMA, ["userid", "pointid", "dn"])

    def start(self) -> StreamingQuery:
        def handle(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            self.table.write(batch.where("topic is null"), F.lit(batch_id))
            self.ledger.move(self.group, batch.where("topic is not null"))
            batch.unpersist()
        trigger = {"availableNow": True} if self.available_now else {"processingTime": BATCH_INTERVAL}
        return start_query(mastery_changes(self.topic.records("mastery"), self.links), "mastery", self.run, "update", handle, trigger)

    def current(self) -> DataFrame:
        """``questions`` of each point that a member has met, how many were ``answered``, and ``correct`` at least once."""
        questions = self.links.groupBy("pointid", "dn").agg(F.count("*").alias("questions"))
        return (self.table.current().join(questions, ["pointid", "dn"])
                .select("userid", "pointid", "questions", "answered", "correct", "dn"))


def point_mastery_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Mastery after all answers landed under ``root``; with a ``folder``, later calls continue where this one stops."""
    run = StreamRun(folder) if folder else StreamRun.fresh(spark, "mastery")
    source = LineTopic(table_path(root, "answer_log") + "*", "qz_log")
    job = PointMastery(spark, source, question_links(clean_table(spark, root, "point_question")), run, LedgerStore(spark, run.output("ledger")))
    job.start().awaitTermination()
    return job.current()
