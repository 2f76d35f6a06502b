"""Text logs are appended once, whatever the order, number and repetition of loads."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import functions as F

from tests.helpers import same_rows
from tutorlake.sources.ingest import clean_table
from tutorlake.streaming.log_files import LogFiles

COURSE = {"courseid": 1, "majorid": 2, "coursename": "é", "sequnece": "7", "dt": "20260302", "dn": "webA"}


def _land(folder: str, name: str, text: str, age_days: int = 0) -> str:
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{name}"
    with open(path, "w", newline="") as file:
        file.write(text)
    stat = os.stat(path)
    os.utime(path, (stat.st_atime, stat.st_mtime - age_days * 86_400))
    return path


def _logs(spark, scratch) -> LogFiles:
    root = f"{scratch}/log-files-{uuid.uuid4().hex}"
    return LogFiles(spark, f"{root}/landing", f"{root}/tables", f"{root}/checkpoints")


def test_files_load_once(spark, scratch):
    logs = _logs(spark, scratch)
    folder = f"{logs.landing}/log=QzCourse.log"
    line = json.dumps(COURSE, ensure_ascii=False)
    other = json.dumps(COURSE | {"dn": None, "courseid": 9})
    first = _land(folder, "a.log", f"{line}\r\n{line}\rnot an object\n\n{other}")
    logs.load(("course",))
    assert sorted((r.courseid, r.sequence, r.dt, r.dn) for r in logs.rows("course").collect()) == [
        (1, "7", "20260302", "webA"), (1, "7", "20260302", "webA"), (9, "7", "20260302", None)]
    assert sorted(r.line for r in logs.rejects("course").collect()) == ["", "not an object"]
    before = {path for path, _, names in os.walk(logs.tables) for n in names if n.endswith(".parquet")}

    # The same file again with a new date, and another one that is months old.
    os.utime(first)
    logs.load(("course",))
    assert logs.rows("course").count() == 3
    _land(folder, "b.log", line, age_days=200)
    logs.load(("course",))
    assert logs.rows("course").count() == 4
    assert before <= {path for path, _, names in os.walk(logs.tables) for n in names if n.endswith(".parquet")}


def test_a_repeated_load_replaces_itself(spark, scratch):
    logs = _logs(spark, scratch)
    lines = spark.createDataFrame([(json.dumps(COURSE),), ("[1]",)], "line string")
    for load in (0, 1, 1):
        logs.append(lines, "course", load)
    assert logs.rows("course").count() == 2 and logs.rejects("course").count() == 2


def test_rows_equal_the_cleaned_table(spark, small, scratch):
    """However lines are split into files and loads."""
    logs = _logs(spark, scratch)
    lines = spark.read.parquet(f"{small}/cart_log.parquet").select("line")
    parts = lines.where(~F.col("line").rlike("[\\r\\n]")).randomSplit([0.2, 0.5, 0.3], 1)
    for i, part in enumerate(parts):
        part.repartition(i + 1).write.mode("append").text(f"{logs.landing}/log=cart_log")
        if i:
            logs.load(("cart",))
    assert same_rows(logs.rows("cart"), clean_table(spark, small, "cart"))


def test_nothing_landed(spark, scratch):
    logs = _logs(spark, scratch)
    os.makedirs(f"{logs.landing}/log=cart_log")
    logs.load(("cart",))
