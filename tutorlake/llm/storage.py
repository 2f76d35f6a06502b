"""Intermediate tables on storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table under ``spark.checkpoint.dir`` and read it back.

    What follows starts from the files: it is not computed twice, and a lost executor
    takes nothing with it.  The files stay, since the result is read later; the folder is
    meant to be emptied by its owner, like any checkpoint folder.
    """
    spark = frame.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    path = f"{folder.rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
