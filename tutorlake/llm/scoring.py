"""Apply a NumPy function to the texts of a DataFrame, keeping its other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tutorlake.llm.textarrays import Chunk, chunks


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores added until no column has it."""
    lower = {column.lower() for column in taken}
    while name.lower() in lower:
        name += "_"
    return name


def with_text_columns(docs: DataFrame, added: dict[str, str], compute: Callable[[Chunk], dict[str, np.ndarray]],
                      *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add columns that ``compute`` makes from chunks of whole texts.

    ``added`` maps the new columns to their Spark types.  ``keep`` names the columns of
    ``docs`` to return beside them (all of them if None).  A new column replaces one of
    the same name, ignoring case.  Null texts are computed as empty ones.
    """
    new = {name.lower() for name in added}
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(n, T._parse_datatype_string(t)) for n, t in added.items()])
    columns = [docs[f"`{c}`"] for c in keep]
    at = keep.index(text) if text in keep else len(keep)
    source = docs.select(*columns, *([] if text in keep else [docs[f"`{text}`"].alias(free_name(keep, "text"))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [compute(chunk) for chunk in chunks(batch.column(at))]
            if parts:
                columns = [pa.array(np.concatenate([p[name] for p in parts])) for name in added]
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *columns], names=[*keep, *added])

    return source.mapInArrow(run, schema)
