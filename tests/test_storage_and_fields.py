"""Values that a log may hold in odd shapes, and tables whose rows go away."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import lines_frame, rows_of
from tutorlake.functions.json_fields import json_text, json_timestamp
from tutorlake.sources.ingest import clean_lines
from tutorlake.sources.logspecs import SPECS
from tutorlake.operators.ranking import value_ranks
from tutorlake.plans.quizzes import distinct_users_estimate
from tutorlake.sources.tables import replace_slice



def _field(spark, line, column):
    return lines_frame(spark, [line]).withColumn("p", F.expr("try_parse_json(line)")).select(column.alias("x")).first().x


def test_text_field_ignores_numbers_of_nested_objects(spark):
    text = json_text("p", "line", "orderid")
    assert _field(spark, '{"x":{"orderid":5},"orderid":"12"}', text) == "12"
    assert _field(spark, '{"x":{"orderid":5},"orderid":12.50}', text) == "12.50"


def test_text_of_equal_numbers_in_nested_objects(spark):
    """The literal is the line's own, whatever nested objects, lists and quoted braces hold."""
    lines = ['{"x":{"orderid":5.0},"orderid":5}', '{"x":[{"y":{"orderid":5.0}},{"orderid":"a\\"}"}],"t":"{\\"orderid\\":5.0","orderid":5}',
             '{"orderid":5.00,"x":{"orderid":5}}', '{"orderid":5e0}', '{"orderid":"{[5.0"}', '{"x":{"orderid":5}}']
    got = clean_lines(lines_frame(spark, lines).repartition(1), SPECS["course_payment"]).select("orderid").collect()
    assert sorted(str(r.orderid) for r in got) == sorted(["5", "5", "5.00", "5e0", "{[5.0", "None"])


def test_timestamps_need_a_full_date(spark):
    time = json_timestamp("p", "t").cast("string")
    assert _field(spark, '{"t":"12:30:00"}', time) is None
    assert _field(spark, '{"t":"2026-3-2 8:0:0"}', time) is None
    assert _field(spark, '{"t":"2026-03-02 08:00:00"}', time) == "2026-03-02 08:00:00"
    assert _field(spark, '{"t":"2026-03-02T08:00:00Z"}', time) == "2026-03-02 08:00:00"


def test_replacing_a_day_removes_partitions_without_rows(spark, scratch):
    path, schema = f"{scratch}/slices", "x int, dt string, dn string"
    replace_slice(spark.createDataFrame([(1, "1", "a"), (2, "1", "b"), (3, "1", "b")], schema), path, fixed={"dt": "1"})
    replace_slice(spark.createDataFrame([(4, "2", "b")], schema), path, fixed={"dt": "2"})
    replace_slice(spark.createDataFrame([(5, "1", "a")], schema), path, fixed={"dt": "1"})
    assert rows_of(spark.read.schema(schema).parquet(path), "x", "dt", "dn") == [(4, "2", "b"), (5, "1", "a")]


def test_ranks_and_users_with_missing_values(spark):
    scores = spark.createDataFrame([("p", 5), ("p", 5), ("p", 4), ("p", None)], "g string, v int")
    ranks = value_ranks(scores, ["g"], "v", 3)
    assert ranks.schema["rk"].dataType.typeName() == "integer"
    assert {(r.v, r.rk) for r in ranks.collect()} == {(5, 1), (4, 3)}
    answers = spark.createDataFrame([(1, "d", "n", None), (2, "d", "n", 7)], "paperviewid int, dt string, dn string, userid bigint")
    assert rows_of(distinct_users_estimate(answers), "paperviewid", "users") == [(1, 0), (2, 1)]


def test_a_large_site_is_written_by_several_tasks(spark, scratch):
    """Also when one task made all of its rows."""
    size, path = "spark.sql.adaptive.advisoryPartitionSizeInBytes", f"{scratch}/large_site"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        replace_slice(spark.range(0, 200_000, 1, 1).withColumn("dn", F.lit("webA")), path, ("dn",))
    finally:
        spark.conf.set(size, before)
    written = spark.read.parquet(path)
    assert len(written.inputFiles()) > 1
    assert written.count() == written.distinct().count() == 200_000
