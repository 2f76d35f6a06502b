"""Token counts of whole texts, as a tokenizer file gives them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tutorlake.llm.segments import encoder, text_batches


def count_tokens(docs: DataFrame, tokenizer: str, *, text: str = "text", n_bytes: str = "n_bytes",
                 n_tokens: str = "n_tokens", keep: list[str] | None = None) -> DataFrame:
    """Add the UTF-8 size and the number of tokens of every text.

    ``tokenizer`` is the path of a byte-level BPE file (``.json``) that every executor can
    read.  Texts are handed over by Arrow and encoded in batches balanced by size, long
    ones cut at boundaries that no token crosses; only counts leave the function.  Strings
    of special tokens count as those tokens, as the tokenizer does by default.  A null
    text counts as an empty one.  New columns replace those of the same names.
    """
    new = {n_bytes.lower(), n_tokens.lower()}
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    schema = T.StructType([docs.schema[c] for c in keep]
                          + [T.StructField(n_bytes, T.LongType()), T.StructField(n_tokens, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoder(tokenizer, len)
        for batch in batches:
            texts = [text or "" for text in batch.column(len(keep)).to_pylist()]
            sizes = [len(text.encode()) for text in texts]
            counts = [sum(values) for part in text_batches(texts) for values in count.encode(texts[part])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                names=[*keep, n_bytes, n_tokens])

    return docs.select(*[f"`{c}`" for c in keep], docs[text].alias("__text")).mapInArrow(run, schema)
