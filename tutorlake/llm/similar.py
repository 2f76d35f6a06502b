"""Join documents whose sets of word n-grams are alike (Jaccard similarity).

Two sets that overlap enough share one of their rarest members: of a set of n, only the
first n - ceil(t n) + 1 in a common order need to be looked at.  The steps:

1. count how often shingles occur in all documents, and order them rare first;
2. send the prefix of every set to the tasks that own its shingles.  Documents that meet
   there are candidates if their sizes and the places of the shared shingle allow enough
   overlap.  Documents with equal sets travel as one;
3. candidates form clusters.  The sets of a cluster's documents meet once, however many
   shingles they share, and each pair is verified once: a bound on the overlap from how
   the sets spread over hash classes, then the exact overlap by a matrix product.

Tasks pass on which documents hang together, never all pairs.  Clusters too large for a
task are cut into blocks, and pairs of blocks are compared.  Sets hold 52-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorlake.llm.bloom import possible_member
from tutorlake.llm.components import components, roots
from tutorlake.llm.scoring import free_name
from tutorlake.llm.storage import stored
from tutorlake.llm.textarrays import Chunk, chunks, mix, ngram_hashes, words

SHINGLE = 5
PERCENT = 80
#: Documents of a cluster that one task compares with each other.
BLOCK = 2000
#: The order of shingles looks at this many leading bits of their hash.
ORDER_BITS = 24
#: Shingles that occur less often count as equally rare.
FREQUENT = 4
#: Shingles whose counts are added up before they are sent.
BLOCK_SHINGLES = 1_000_000
_TOKEN_BITS = 52
_LOW = np.uint64((1 << 46) - 1)


def shingle_sets(chunk: Chunk, size: int) -> np.ndarray:
    """Distinct shingles as (row << 52 | hash), sorted.  A text with fewer words is one shingle."""
    found = words(chunk, lower=True)
    count = np.diff(found.rows)
    row = np.repeat(np.arange(len(count), dtype=np.uint64), count)
    grams = ngram_hashes(found.hashes, size)
    whole = row[:len(grams)] == row[len(row) - len(grams):]
    parts = [(row[:len(grams)][whole] << np.uint64(_TOKEN_BITS)) | (grams[whole] >> np.uint64(12))]
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        if len(short):
            own = ngram_hashes(found.hashes, n)[found.rows[short]]
            parts.append((short.astype(np.uint64) << np.uint64(_TOKEN_BITS)) | (own >> np.uint64(12)))
    return np.unique(np.concatenate(parts))


def _planes(x: np.ndarray) -> bytes:
    """Integers as their lowest bytes, then their next ones, and so on.

    The high bytes are mostly zeros, which Spark's compression removes from shuffles.
    """
    return x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes()


def _whole(planes: pa.BinaryScalar, kind: type) -> np.ndarray:
    """The integers that ``_planes`` took apart."""
    each = np.frombuffer(planes.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(each.T).view(kind).reshape(-1)


def _steps(x: np.ndarray) -> bytes:
    """Sorted integers as planes of their differences, which are smaller."""
    return _planes(np.diff(x, prepend=x.dtype.type(0)))


def _summed(steps: pa.BinaryScalar, kind: type) -> np.ndarray:
    """The sorted integers that ``_steps`` took apart."""
    return np.cumsum(_whole(steps, kind), dtype=kind)


def _prefix_size(n: np.ndarray, percent: int) -> np.ndarray:
    return n - (n * percent + 99) // 100 + 1


def _rarity(docs: DataFrame, text: str, size: int, parts: int) -> np.ndarray:
    """For the leading bits of a hash, the logarithm of the most frequent shingle's count."""
    bits = parts.bit_length() - 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distinct shingles of blocks of texts with their counts, so that a frequent one is sent once a block."""
        def block() -> pa.RecordBatch:
            own, times = np.unique(np.concatenate(waiting), return_counts=True)
            cuts = np.searchsorted(own, np.arange(1, parts, dtype=np.uint64) << np.uint64(32 - bits))
            return pa.RecordBatch.from_pydict({
                "part": pa.array(range(parts), pa.int32()), "own": pa.array([_steps(x) for x in np.split(own, cuts)], pa.binary()),
                "times": pa.array([_planes(x) for x in np.split(times.astype(np.uint32), cuts)], pa.binary())})

        waiting, held = [], 0
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                waiting.append(((shingle_sets(chunk, size) >> np.uint64(20)) & np.uint64(0xFFFFFFFF)).astype(np.uint32))
                held += len(waiting[-1])
                if held >= BLOCK_SHINGLES:
                    yield block()
                    waiting, held = [], 0
        if waiting:
            yield block()

    def count(table: pa.Table) -> pa.Table:
        own, which = np.unique(np.concatenate([_summed(x, np.uint32) for x in table.column("own")]), return_inverse=True)
        times = np.bincount(which, np.concatenate([_whole(x, np.uint32) for x in table.column("times")]), len(own))
        own, often = own[times >= FREQUENT], np.log2(times[times >= FREQUENT]).astype(np.uint8)
        out = np.zeros(1 << (ORDER_BITS - bits), np.uint8)
        np.maximum.at(out, (own >> np.uint32(32 - ORDER_BITS)) & np.uint32(len(out) - 1), often)
        return pa.table({"part": table.column("part")[:1], "often": pa.array([out.tobytes()], pa.binary())})

    counted = (docs.select(text).mapInArrow(deal, "part int, own binary, times binary").groupBy("part").applyInArrow(count, "part int, often binary"))
    out = np.zeros((parts, 1 << (ORDER_BITS - bits)), np.uint8)
    for row in counted.collect():
        out[row.part] = np.frombuffer(row.often, np.uint8)
    return out.reshape(-1)


def _prefixes(batches: Iterator[pa.RecordBatch], often: np.ndarray, size: int, percent: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Sizes and fingerprints of sets, and their prefixes dealt out by shingle.

    There are at most ``2 ** ORDER_BITS`` parts, so the part and the bits above those tell
    shingles apart.
    """
    for batch in batches:
        for chunk in chunks(batch.column(1)):
            rows = len(chunk.offsets) - 1
            sets = shingle_sets(chunk, size)
            row, token = (sets >> np.uint64(_TOKEN_BITS)).astype(np.int64), sets & np.uint64((1 << _TOKEN_BITS) - 1)
            n = np.bincount(row, minlength=rows)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(token), dtype=np.uint64)])
            bounds = np.concatenate([[0], np.cumsum(n)])
            prints = mix(total[bounds[1:]] - total[bounds[:-1]] + n.astype(np.uint64))
            rank = often[(token >> np.uint64(_TOKEN_BITS - ORDER_BITS)).astype(np.int64)].astype(np.uint64)
            ordered = np.sort((sets & ~np.uint64((1 << _TOKEN_BITS) - 1)) | (rank << np.uint64(46)) | (token & _LOW))
            place = np.arange(len(ordered)) - bounds[row]
            first = np.zeros(rows, bool)
            first[np.unique(prints, return_index=True)[1]] = True
            keep = (place < _prefix_size(n, percent)[row]) & first[row]
            row, place, ordered = row[keep], place[keep], ordered[keep] & np.uint64((1 << _TOKEN_BITS) - 1)
            scattered = mix(ordered)
            part = (scattered % np.uint64(parts)).astype(np.int64)
            by_part = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[by_part], np.arange(1, parts))
            split = lambda x: pa.array([_planes(y) for y in np.split(x[by_part], cuts)], pa.binary())
            doc_cuts = np.arange(1, parts) * rows // parts
            deal = lambda x: pa.array([y.tobytes() for y in np.split(x, doc_cuts)], pa.binary())
            keys = batch.column(0)[chunk.first:chunk.first + rows]
            known = np.asarray(keys.is_valid())
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(range(parts), pa.int32()), "doc": deal(np.asarray(keys.fill_null(0))), "known": deal(known),
                "doc_n": deal(n.astype(np.int32)), "doc_print": deal(prints), "token": split(scattered >> np.uint64(ORDER_BITS)),
                "print": split(prints[row]), "n": split(n[row].astype(np.int32)), "place": split(place.astype(np.int32))})


_DEALT = ("part int, doc binary, known binary, doc_n binary, doc_print binary, token binary, print binary, n binary, place binary")


def _meet(table: pa.Table, percent: int) -> pa.Table:
    """Pass documents on, and link those that may be alike given one shared shingle of their prefixes."""
    read = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)])
    token, prints, n, place = (np.concatenate([_whole(x, kind) for x in table.column(name)]) for name, kind in
                               [("token", np.uint64), ("print", np.int64), ("n", np.int32), ("place", np.int32)])
    order = np.lexsort((prints, n, token))
    token, prints, n, place = token[order], prints[order], n[order], place[order]
    new = np.ones(len(token), bool)
    new[1:] = (token[1:] != token[:-1]) | (prints[1:] != prints[:-1])
    token, prints, n, place = (x[new].astype(np.int64) for x in (token, prints, n, place))
    nodes, which = np.unique(prints, return_inverse=True)
    a, b = [], []
    at = np.arange(len(token))
    ends = np.searchsorted(token, token, "right") if len(token) else at
    crowded = ends - np.searchsorted(token, token) > 32
    for step in range(1, 33):
        i = at[at + step < ends[at]]
        if not len(i):
            break
        j = i + step
        enough = 100 * n[i] >= percent * n[j]
        if step == 1:  # in crowded groups, sizes alone link neighbours, which spans all that pass
            near = enough & crowded[i]
            a.append(which[i[near]]), b.append(which[j[near]])
        shared = np.minimum(n[i] - place[i], n[j] - place[j]) + np.minimum(place[i], place[j])
        close = enough & ~crowded[i] & ((100 + percent) * shared >= percent * (n[i] + n[j]))
        a.append(which[i[close]]), b.append(which[j[close]])
        at = i[enough]
    root = roots(len(nodes), np.concatenate([np.zeros(0, np.int64), *a]), np.concatenate([np.zeros(0, np.int64), *b]))
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    doc, known = read("doc", np.int64), read("known", bool)
    none = pa.nulls(len(linked), pa.int64())
    return pa.table({
        "doc": pa.concat_arrays([pa.array(doc, mask=~known), none]),
        "n": pa.concat_arrays([pa.array(read("doc_n", np.int32).astype(np.int64)), none]),
        "a": pa.array(np.concatenate([read("doc_print", np.int64), nodes[linked]])),
        "b": pa.concat_arrays([pa.nulls(len(doc), pa.int64()), pa.array(nodes[root[linked]])])})


def _overlaps(sets: list[np.ndarray], percent: int, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets that are alike.  With ``left`` mixed, only pairs of a left and another set."""
    n = np.array([len(s) for s in sets], np.float32)
    row, every = np.repeat(np.arange(len(sets)), n.astype(np.int64)), np.concatenate(sets)
    need = percent * (n[:, None] + n[None, :])
    open_ = np.triu(np.ones((len(sets), len(sets)), bool), 1)
    if left.any() and not left.all():
        open_ &= left[:, None] != left[None, :]
    spread = np.bincount(row * 8 + (every & np.uint64(7)).astype(np.int64), minlength=8 * len(sets)).reshape(-1, 8).astype(np.float32)
    most = sum(np.minimum(spread[:, None, c], spread[None, :, c]) for c in range(8))
    open_ &= (100 + percent) * most >= need
    alive = open_.any(0) | open_.any(1)
    if not alive.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keep = alive[row]
    _, which, count = np.unique(every[keep], return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared) - 1
    own, which = row[keep][shared[which]], column[which[shared[which]]]
    order = np.argsort(which, kind="stable")
    own, which = own[order], which[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(which, [start, start + 4096])
        has = np.zeros((len(sets), min(4096, int(shared.sum()) - start)), np.float32)
        has[own[a:b], which[a:b] - start] = 1
        both += has @ has.T
    return np.nonzero(open_ & ((100 + percent) * both >= need))


def _verify(table: pa.Table, percent: int) -> pa.Table:
    """Links of the documents that are alike, as a star for each group that hangs together.

    A document whose row repeats comes more than once, which makes no difference to links.
    """
    cluster, prints = np.asarray(table.column("cluster")), np.asarray(table.column("print"))
    left, sets = np.asarray(table.column("left").combine_chunks()), table.column("set")
    order = np.argsort(cluster, kind="stable")
    a, b = [], []
    for at in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
        i, j = _overlaps([_summed(sets[int(k)], np.uint64) for k in at], percent, left[at])
        root = roots(len(at), i, j)
        linked = np.flatnonzero(root != np.arange(len(at)))
        a.append(prints[at[linked]]), b.append(prints[at[root[linked]]])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def similar_documents(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                      percent: int = PERCENT) -> DataFrame:
    """For each document its number of distinct shingles and the smallest key it is linked with.

    Two documents are linked when their sets' overlap is at least ``percent`` of their
    union; links carry on.  Returns ``doc_id`` (the key as a long), ``n_shingles`` and
    ``component_id``.  Texts without words, and null ones, are linked with nothing.  Equal
    texts are linked, also under one key.  A document without a key is linked through equal
    texts only, and gives no component its name.
    """
    spark = docs.sparkSession
    parts = 1 << max(int(spark.conf.get("spark.sql.shuffle.partitions")) - 1, 1).bit_length()
    parts = min(parts, 1 << ORDER_BITS)
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    often = _rarity(source, "text", shingle, parts)
    met = stored(source.mapInArrow(lambda batches: _prefixes(batches, often, shingle, percent, parts), _DEALT)
                 .groupBy("part").applyInArrow(lambda table: _meet(table, percent), "doc long, n long, a long, b long"), "candidates")
    listed = met.where("b is null").select("doc", "n", F.col("a").alias("print"))

    # Clusters of candidates, with one document for each set; large ones in blocks.
    clusters = components(met.where("b is not null and a != b").select("a", "b"))
    members = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct()).distinct()
    sizes = members.groupBy("root").agg(F.count("*").alias("members"))
    chosen = stored(listed.where("n > 0 and doc is not null").groupBy("print").agg(F.min("doc").alias("doc"))
                    .join(members.withColumnRenamed("node", "print"), "print").join(sizes, "root"), "cluster-members")
    is_chosen = possible_member(chosen.select(F.xxhash64("doc").alias("h")), "h")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                rows, sets = len(chunk.offsets) - 1, shingle_sets(chunk, shingle)
                cuts = np.searchsorted(sets, np.arange(1, rows, dtype=np.uint64) << np.uint64(_TOKEN_BITS))
                own = [(x & np.uint64((1 << _TOKEN_BITS) - 1)) for x in np.split(sets, cuts)]
                prints = [mix(mix(x).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(x)))[0] for x in own]
                yield pa.RecordBatch.from_pydict({
                    "doc": batch.column(0)[chunk.first:chunk.first + rows], "own_print": pa.array(np.array(prints, np.uint64).view(np.int64)),
                    "set": pa.array([_steps(x) for x in own], pa.binary())})

    sets = source.where(is_chosen(F.xxhash64("key"))).mapInArrow(gather, "doc long, own_print long, set binary")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    compared = (chosen.join(sets, "doc").where("print = own_print")
                .withColumn("block", F.pmod(F.xxhash64("print"), blocks).cast("int"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                .select(F.col("root").alias("cluster"), "print", "set", (F.col("block") < F.col("other")).alias("left"),
                        F.when(F.col("members") <= BLOCK, F.struct(F.pmod(F.xxhash64("root"), F.lit(4 * parts)).alias("task"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))
                        .otherwise(F.struct(F.col("root").alias("task"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))).alias("task")))
    links = compared.groupBy("task").applyInArrow(lambda table: _verify(table, percent), "a long, b long")

    alike = components(links).withColumnRenamed("node", "print")
    grouped = listed.join(alike, "print", "left").withColumn("root", F.coalesce("root", "print"))
    names = grouped.groupBy("root").agg(F.min("doc").alias("component_id"))
    return (grouped.join(names, "root")
            .select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id")))


def one_of_each(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                percent: int = PERCENT) -> DataFrame:
    """Keep of each group of linked documents the one with the smallest key, with all its columns.

    Rows that repeat both key and text stay once.  Keys may repeat with other texts, which are
    documents of their own.  A document without a key stays if none of its group has one.
    """
    row = F.xxhash64(F.col(key), F.col(text))
    marked = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), row.alias("row"))
    groups = stored(similar_documents(marked, key="row", text="text", shingle=shingle, percent=percent), "groups")
    rows = stored(marked.groupBy("row").agg(F.first("key").alias("key"), F.count("*").alias("rows")), "rows")
    linked = groups.where("doc_id != component_id").select("component_id", F.col("doc_id").alias("row"))
    linked = linked.unionByName(linked.select("component_id", F.col("component_id").alias("row"))).distinct()
    named = linked.join(rows.select("row", "key"), "row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("key").isNull(), "key", "row")).alias("first"))
    own = free_name(docs.columns, "row")
    others = named.join(first, "component_id").where("row != first.row").select(F.col("row").alias(own))
    repeated = rows.where("rows > 1").select(F.col("row").alias(own))
    kept = docs.withColumn(own, row).join(others, own, "left_anti")
    if not repeated.isEmpty():
        once = kept.join(repeated, own, "left_semi").dropDuplicates([own])
        kept = kept.join(repeated, own, "left_anti").unionByName(once)
    return kept.select(*[f"`{c}`" for c in docs.columns])
