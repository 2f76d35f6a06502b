"""Find passages that repeat with a fixed period, and leave one copy of what repeats.

Word ``i`` and lag ``q`` match when word ``i - q`` is the same; matches at one lag form a
diagonal, and a diagonal of ``m`` matches is a stretch of ``m + q`` words with period ``q``.
Diagonals are followed sparsely: a word looks only at the nearest earlier place where the
last ``span`` words up to it occurred, for spans of 1, 2, 4, ... words.  Where a stretch has
``q`` as its smallest period and ``span`` is at least ``q``, that place lies exactly ``q``
words back, and it does so for all words of the diagonal and no others.  So every run is
found once, at the first span that reaches its period, and a text of one repeated word costs
``n log n`` steps like any other.  All texts of a chunk are worked on at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tutorlake.llm.textarrays import Chunk, Words, chunks, mix, words

#: A run has at least so many words, and so many periods.
RUN_WORDS = 6
RUN_PERIODS = 4

RUN_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"
_ARROW_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def runs_of_words(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Runs as rows of (start, length, period), ordered by start and period.

    ``hashes`` are the words of several texts one after another, ``rows`` the bounds of the
    texts among them; starts count over all texts.
    """
    sizes = np.diff(rows)
    texts = np.repeat(np.arange(len(sizes)), sizes)
    first, size = rows[:-1][texts], sizes[texts]
    at = np.flatnonzero(size >= RUN_WORDS)
    keys = mix(hashes + mix(texts.astype(np.uint64) + np.uint64(1)))
    found, span = [], 1
    while len(at):
        order = np.argsort(keys[at], kind="stable")
        sorted_keys = keys[at[order]]
        same = np.concatenate([[False], sorted_keys[1:] == sorted_keys[:-1], [False]])
        lag = np.zeros(len(at), np.int64)
        again = np.flatnonzero(same)
        lag[order[again]] = at[order[again]] - at[order[again - 1]]
        lag[(2 * lag <= span) | (lag > span)] = 0

        # A diagonal goes on while the next word has the same lag.
        linked = (np.diff(at) == 1) & (lag[1:] == lag[:-1])
        begins = np.flatnonzero(np.concatenate([[True], ~linked]) & (lag > 0))
        ends = np.flatnonzero(np.concatenate([~linked, [True]]) & (lag > 0))
        period = lag[begins]
        length = at[ends] - at[begins] + span + period
        good = length >= np.maximum(RUN_WORDS, RUN_PERIODS * period)
        found.append(np.stack([at[ends] - length + 1, length, period], 1)[good])

        # Twice the words repeat only where both halves do, and the text must have room for a run.
        repeated = np.zeros(len(keys), bool)
        repeated[at[order[same[1:] | same[:-1]]]] = True
        at = at[repeated[at] & (at - first[at] >= 2 * span - 1) & (size[at] >= RUN_PERIODS * (span + 1))]
        at = at[repeated[at - span]]
        longer = mix(keys[at] + mix(keys[at - span]))
        keys = np.zeros(len(keys), np.uint64)
        keys[at] = longer
        span *= 2
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _first_copies(chunk: Chunk, found: Words, runs: np.ndarray) -> pa.Array:
    """The texts without the words that repeat an earlier period, joined by single spaces."""
    change = np.zeros(len(found.starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    # Each word takes the byte after it along as the separator, but for the last of its text.
    last = np.zeros(len(kept), bool)
    places = np.flatnonzero(kept)
    text = np.searchsorted(found.rows, places, "right")
    last[places[np.flatnonzero(np.diff(text, append=-1))]] = True
    edges = np.zeros(len(chunk.data) + 2, np.int8)
    edges[found.starts[kept]] = 1
    np.subtract.at(edges, found.ends[kept] + ~last[kept], 1)
    taken = np.cumsum(edges[:-2]).astype(bool)
    word = np.zeros(len(chunk.data) + 1, np.int8)
    word[found.starts] = 1
    np.subtract.at(word, found.ends, 1)
    space = np.cumsum(word)[:-1] == 0
    data = np.where(space, np.uint8(32), chunk.data)[taken]
    offsets = np.concatenate([[0], np.cumsum(taken)])[chunk.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))


def _columns(chunk: Chunk) -> tuple[pa.Array, pa.Array, pa.Array]:
    found = words(chunk)
    runs = runs_of_words(found.hashes, found.rows)
    bounds = np.searchsorted(runs[:, 0], found.rows)
    starts = runs[:, 0] - np.repeat(found.rows[:-1], np.diff(bounds))
    entries = pa.StructArray.from_arrays([pa.array(starts), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(_ARROW_RUN))
    return (pa.array(np.diff(found.rows).astype(np.int64)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), entries),
            _first_copies(chunk, found, runs))


def find_periodic_runs(docs: DataFrame, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to every row.

    ``runs`` holds each longest possible stretch of words with a smallest period ``q`` that has
    at least ``max(6, 4 * q)`` words: the number of its first word, its length and its period,
    ordered by start and period.  Runs may overlap.  ``collapsed`` is the text without the
    words that come after the first period of a run, its words joined by single spaces.

    Words end at ASCII white space only.  A null text is an empty one: no words, no runs, an
    empty ``collapsed``.  Rows are independent, so repeated rows give repeated results.
    ``keep`` names the columns to return beside the new ones (all if None); one with the name
    of a new column is replaced.  A task needs about 150 times the size of its longest text.
    """
    added = {"n_words": "bigint", "runs": RUN_TYPE, "collapsed": "string"}
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in added]
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(n, T._parse_datatype_string(t)) for n, t in added.items()])
    # The text comes last and under no name of its own, since any name may be taken.
    source = docs.select(*[docs[f"`{c}`"] for c in keep], docs[f"`{text}`"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(len(keep))):
                part = batch.slice(chunk.first, len(chunk.offsets) - 1)
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], *_columns(chunk)], names=[*keep, *added])

    return source.mapInArrow(run, schema)
