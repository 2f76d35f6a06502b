"""Pack tokenized documents into training sequences of a fixed size.

Documents become pieces: token ids followed by a separator, cut only where they exceed a
sequence.  Packing depends on lengths alone, and there are no more lengths than tokens in
a sequence, so the plan is made from the number of pieces of each length:

* a piece above a third of the capacity shares a sequence with at most one other such
  piece; from the longest on, each is matched with the longest partner that fits;
* smaller pieces, from the longest on, go where the gap that fits them is tightest, and
  open new sequences when there is none.

The plan names sequences by ranges, e.g. "pieces 0 to 99 of length 700 go to sequences 40
to 139 at offset 1348".  Spark numbers the pieces of each length and looks their place up,
so all documents are packed together without gathering them anywhere.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tutorlake.llm.segments import encoder, text_batches
from tutorlake.llm.storage import stored

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _id_bytes(ids: np.ndarray) -> bytes:
    return ids.tobytes()


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, *, key: str = "doc_id",
                     text: str = "text", separator: int = 0, with_ids: bool = False) -> DataFrame:
    """A row for each piece: its document, number, start, length and the CRC-32 of its ids.

    ``with_ids`` adds the token ids themselves, as little-endian 32-bit integers.  A null text
    is an empty one, whose only token is the separator.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(tokenizer, _id_bytes)
        end, step = _id_bytes(np.array([separator], "<u4")), 4 * capacity
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), [text or "" for text in batch.column(1).to_pylist()]
            for part in text_batches(texts):
                rows = []
                for name, values in zip(keys[part], ids.encode(texts[part]), strict=True):
                    whole = b"".join(values) + end
                    for piece, start in enumerate(range(0, len(whole), step)):
                        own = whole[start:start + step]
                        rows.append((name, piece, start // 4, len(own) // 4, zlib.crc32(own), own)[:len(types)])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values(), strict=True)], names=list(types))

    types = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    if with_ids:
        types["ids"] = pa.binary()
    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(run, PIECES + (", ids binary" if with_ids else ""))


@dataclass
class Run:
    """``count`` equal sequences from ``first`` on, filled up to ``used``."""

    first: int
    count: int
    used: int


def plan(counts: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """For each length, where its pieces go: rows of (first piece, first sequence, pieces a sequence, offset)."""
    places: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in counts}
    placed = dict.fromkeys(counts, 0)
    left = dict(counts)
    gaps: list[list[Run]] = [[] for _ in range(capacity + 1)]
    sequences = 0

    def put(run: Run, length: int, each: int) -> None:
        places[length].append((placed[length], run.first, each, run.used))
        placed[length] += run.count * each
        left[length] -= run.count * each
        run.used += length * each

    large = sorted((length for length in counts if 3 * length > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((other for other in large if other + length <= capacity and left[other]
                            and (other != length or left[other] > 1)), None)
            if partner is None:
                count = left[length]
            elif partner == length:
                count = left[length] // 2
            else:
                count = min(left[length], left[partner])
            run = Run(sequences, count, 0)
            sequences += count
            put(run, length, 1)
            if partner is not None:
                put(run, partner, 1)
            gaps[capacity - run.used].append(run)
    for length in sorted((length for length in counts if 3 * length <= capacity), reverse=True):
        gap = length
        while left[length]:
            while gap <= capacity and not gaps[gap]:
                gap += 1
            if gap > capacity:
                each = min(capacity // length, left[length])
                run = Run(sequences, left[length] // each, 0)
                sequences += run.count
            else:
                run = gaps[gap].pop()
                each = min(gap // length, left[length])
                if run.count * each > left[length]:
                    rest = left[length] // each
                    gaps[gap].append(Run(run.first + rest, run.count - rest, run.used))
                    run.count = rest
            put(run, length, each)
            gaps[capacity - run.used].append(run)
            gap = min(gap, max(length, capacity - run.used))
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def numbered(pieces: DataFrame, buckets: int) -> DataFrame:
    """Number the pieces of each length from 0 on (``rank``), a length being spread over ``buckets`` groups."""
    spread = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (spread.groupBy("length", "_bucket").agg(F.count("*").alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    own = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "ids_crc32"))
    return (spread.withColumn("_own", own).join(starts, ["length", "_bucket"])
            .withColumn("rank", F.col("_before") + F.col("_own") - 1).drop("_bucket", "_own", "_before"))


def pack(pieces: DataFrame, capacity: int, *, buckets: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (rows of ``tokenized_pieces``, read more than once)."""
    if buckets is None:
        buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = {row.length: row.rows for row in pieces.groupBy("length").agg(F.count("*").alias("rows")).collect()}
    places = plan(counts, capacity)
    columns = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            order = np.argsort(length, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
                if len(at):
                    size = int(length[at[0]])
                    table = places[size]
                    first, run_start, each, used = table[np.searchsorted(table[:, 0], rank[at], "right") - 1].T
                    sequence[at] = run_start + (rank[at] - first) // each
                    offset[at] = used + (rank[at] - first) % each * size
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(sequence), pa.array(offset)],
                                             names=[*columns, "sequence_id", "offset"])

    added = T.StructType(pieces.schema.fields).add("sequence_id", "long").add("offset", "long")
    return numbered(pieces, buckets).mapInArrow(run, added)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int, *, key: str = "doc_id", text: str = "text",
                   separator: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens; see ``tokenized_pieces``."""
    pieces = tokenized_pieces(docs, tokenizer, capacity, key=key, text=text, separator=separator, with_ids=with_ids)
    return pack(stored(pieces, "pieces"), capacity)
