"""Fit classifiers on bounded samples of labelled texts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A classifier learns from so many labelled texts, and so many bytes of them, at most.
SAMPLE_ROWS = 8000
SAMPLE_BYTES = 48 << 20

Model = TypeVar("Model")


def fit_on_sample(fit: Callable[[pa.Array, np.ndarray], Model], docs: DataFrame, labels: DataFrame, label: str, *,
                  key: str = "doc_id", text: str = "text", rows: int = SAMPLE_ROWS, size: int = SAMPLE_BYTES) -> Model:
    """The model that ``fit`` makes of whole texts and labels of a random sample, always the same one.

    A task fits it, so the driver holds the model only.  Rows of ``labels`` are taken in
    the order of a hash of their key, so the sample spreads over all of them; rows without
    a key or label are left out, and so are single texts of ``size`` bytes or more.  Texts are
    chosen by their size before they are fetched, so no task ever gets more than ``size``
    bytes of them.  The sample has fewer texts than ``rows`` when some have no document or
    ``size`` bytes are reached; rows that repeat count once.  Labels and documents that give no
    sample at all are an error.
    """
    order = F.xxhash64(F.col(key).cast("string"))
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .select(F.col(key).alias("_key"), F.col(label).alias("_label"), order.alias("_order"))
              .orderBy("_order", "_key", "_label").limit(rows))
    source = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    sizes = (source.join(F.broadcast(chosen), "_key").select("_key", "_label", "_order", F.xxhash64("_text").alias("_hash"), F.octet_length("_text").alias("_size"))
             .where(F.col("_size") < size).distinct().orderBy("_order", "_label", "_hash").limit(rows))
    so_far = F.sum(F.col("_size") + 1).over(Window.orderBy("_order", "_label", "_hash").rowsBetween(Window.unboundedPreceding, 0))
    fitting = sizes.withColumn("_so_far", so_far).where(F.col("_so_far") <= size).select("_key", "_label", "_order", "_hash")
    sample = (source.join(F.broadcast(fitting), "_key").where(F.xxhash64("_text") == F.col("_hash")).dropDuplicates(["_key", "_label", "_hash"])
              .repartition(1).sortWithinPartitions("_order", "_label", "_hash").select("_text", "_label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            table = pa.Table.from_batches(parts)
            model = fit(table.column("_text").combine_chunks(), np.array(table.column("_label").to_pylist()))
            yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})

    fitted = sample.mapInArrow(run, "model binary").collect()
    if fitted:
        return pickle.loads(fitted[0].model)
    if not chosen.isEmpty() and not docs.isEmpty():
        raise ValueError(f"no labelled text to learn {label} from: no document has a label's {key}, or all are too long")
    return fit(pa.array([], pa.string()), np.array([]))
