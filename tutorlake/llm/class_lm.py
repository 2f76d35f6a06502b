"""Score texts with a class-based bigram language model (Brown classes).

A word's probability is that of its class after the class before it, times the word's
share of its class.  Classes come from exchange clustering: each unit moves to the class
that raises the likelihood of all class bigrams most.  Every word that the training texts
have a few times is a unit of its own; rarer words are grouped by their last two bytes, so
that every word, seen or not, has a class.

The most frequent words and the endings are clustered first, one after another.  From there
all units move in sweeps.  The corpus counts of unit bigrams are added up once and dealt out by unit,
so that a task finds which classes stand before and after its units without asking others, and chooses
their classes given the bigrams of all classes.

Word counts cover the whole corpus and are too many for one machine.  Each block of texts
sends its distinct words, each once, to the tasks that own them; those add up the corpus
counts and answer with them, and the block, which has kept where its words occur, adds up
their logarithms for each document.  The driver and every
task hold the hash and class of each clustered word, nine bytes for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm.storage import stored
from tutorlake.llm.textarrays import Chunk, chunks, mix, words

#: Words with so many training tokens are clustered, and the most frequent words in any case.
CLUSTERED_FROM = 5
FREQUENT_WORDS = 1000
ENDINGS = 512
CLASSES = 32
#: A sweep that raises the log-likelihood by less than this for each token hardly matters.
LEAST_RISE = 0.0005
#: Units that move at once can spoil each other's gain, so after the first sweep every third unit moves.
TURNS = 3
#: Tokens in a block of texts.
BLOCK_TOKENS = 1 << 19
#: Texts and stored rows that a task's Python worker gets at once.
TEXTS_AT_ONCE, ROWS_AT_ONCE = 1000, 4
END = np.uint64(0xE5D)

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens (words, then one end for each text), their endings and the texts' bounds."""
    found = words(chunk, lower=True)
    last = _LOWER[chunk.data[found.ends - 1]]
    second = np.where(found.ends - found.starts > 1, _LOWER[chunk.data[np.maximum(found.ends - 2, 0)]], np.uint64(0))
    endings = (mix(last << np.uint64(8) | second) % np.uint64(ENDINGS)).astype(np.uint16)
    return (np.insert(found.hashes, found.rows[1:], END), np.insert(endings, found.rows[1:], 0),
            found.rows + np.arange(len(found.rows)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts, a row each: their distinct words in order, and in which documents each occurs."""
    task, number = TaskContext.get().partitionId(), 0

    def block(texts: list[tuple]) -> pa.RecordBatch:
        size = np.concatenate([np.diff(bounds) for *_, bounds in texts])
        doc, key, train = (np.concatenate([t[i] for t in texts]) for i in range(3))
        word, ending = (np.concatenate([t[i] for t in texts]) for i in (3, 4))
        owner = np.repeat(np.arange(len(size), dtype=np.uint16), size)
        order = np.argsort(word, kind="stable")
        word, ending, owner = word[order], ending[order], owner[order]
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        count = np.diff(np.concatenate([first, [len(word)]])).astype(np.uint32)
        learnt = np.add.reduceat(train[owner], first, dtype=np.uint32)
        values = {"word": word[first], "learnt": learnt, "ending": ending[first], "count": count, "owner": owner,
                  "doc": doc, "key": key, "train": train, "size": size.astype(np.int64)}
        return pa.RecordBatch.from_pydict({"block": pa.array([task << 32 | number], pa.int64())}
                                          | {name: pa.array([x.tobytes()], pa.binary()) for name, x in values.items()})

    waiting, held, rows = [], 0, 0
    for batch in batches:
        for chunk in chunks(batch.column(3)):
            if rows + len(chunk.offsets) > 60_000 or held >= BLOCK_TOKENS:
                yield block(waiting)
                waiting, held, rows, number = [], 0, 0, number + 1
            own = slice(chunk.first, chunk.first + len(chunk.offsets) - 1)
            word, ending, bounds = tokens(chunk)
            waiting.append((*(np.asarray(batch.column(i)[own]) for i in range(3)), word, ending, bounds))
            held, rows = held + len(word), rows + len(bounds)
    if waiting:
        yield block(waiting)


_BLOCK = ("block long, word binary, learnt binary, ending binary, count binary, owner binary, doc binary, key binary, "
          "train binary, size binary")
_QUESTION = "part int, block long, word binary, learnt binary, ending binary"
_ANSWER = "part int, block long, often binary, frequent binary, frequent_ending binary, kinds binary, total long"
_KINDS = {"word": np.uint64, "learnt": np.uint32, "ending": np.uint16}


def _ask(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words, once, dealt out by their leading bits."""
    limits = np.arange(1, parts, dtype=np.uint64) << np.uint64(65 - parts.bit_length())
    for batch in batches:
        for row in batch.to_pylist():
            each = {name: np.frombuffer(row[name], kind) for name, kind in _KINDS.items()}
            cuts = np.searchsorted(each["word"], limits)
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array(range(parts), pa.int32()), "block": pa.array([row["block"]] * parts, pa.int64())}
                | {name: pa.array([y.tobytes() for y in np.split(x, cuts)], pa.binary()) for name, x in each.items()})


def _clustered(word: np.ndarray, often: np.ndarray) -> np.ndarray:
    """Where the words to cluster are, the most frequent first."""
    most = max(FREQUENT_WORDS, np.count_nonzero(often >= CLUSTERED_FROM))
    top = np.lexsort((word, -often))[:most]
    return top[often[top] > 0]


def _answer(table: pa.Table) -> pa.Table:
    """Corpus counts of the words of one part, for each block that asked; the words to cluster."""
    each = {name: [np.frombuffer(x.as_buffer(), kind) for x in table.column(name)] for name, kind in _KINDS.items()}
    distinct, first, which = np.unique(np.concatenate(each["word"]), return_index=True, return_inverse=True)
    learnt = np.bincount(which, np.concatenate(each["learnt"]), len(distinct)).astype(np.int64)
    ending = np.concatenate(each["ending"])[first]
    often = [_planes(x) for x in np.split(learnt[which], np.cumsum([len(x) for x in each["word"]])[:-1])]
    top, none = _clustered(distinct, learnt), [b""] * len(often)
    binary = {"often": [*often, learnt[top].tobytes()], "frequent": [*none, distinct[top].tobytes()], "frequent_ending": [*none, ending[top].tobytes()],
              "kinds": [*none, np.bincount(ending[learnt > 0], minlength=ENDINGS).tobytes()]}
    return pa.table({"part": pa.array([*table.column("part").to_pylist(), None], pa.int32()),
                     "block": pa.array([*table.column("block").to_pylist(), None], pa.int64())}
                    | {name: pa.array(values, pa.binary()) for name, values in binary.items()}
                    | {"total": pa.array([*[0] * len(often), int(learnt.sum())], pa.int64())})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of blocks with the logarithms of their words' counts added up."""
    for batch in batches:
        for row in batch.to_pylist():
            often = np.concatenate([_from_planes(answer["often"]) for answer in row["answers"]])
            count, owner, size = (np.frombuffer(row[name], kind) for name, kind in (("count", np.uint32), ("owner", np.uint16), ("size", np.int64)))
            add = lambda values: np.bincount(owner, np.repeat(values, count), len(size))
            yield pa.RecordBatch.from_pydict({
                "doc": pa.array(np.frombuffer(row["doc"], np.int64)), "text_key": pa.array(np.frombuffer(row["key"], np.int64)),
                "train": pa.array(np.frombuffer(row["train"], bool)), "n_tokens": pa.array(size), "n_known": pa.array(add(often > 0).astype(np.int64)),
                "logs": pa.array(add(np.log10(often + 0.5)))})


def _f(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def gains(pairs: np.ndarray, old: np.ndarray, right: np.ndarray, left: np.ndarray, itself: np.ndarray) -> np.ndarray:
    """Log-likelihood that each unit adds in each class, all other units staying.

    ``pairs`` counts class bigrams with every unit in its ``old`` class.  ``right`` and
    ``left`` count the classes after and before each unit, ``itself`` the unit after itself.
    """
    at, alone = np.arange(len(old)), itself[:, None]
    right, left = right.astype(float), left.astype(float)
    right[at, old] -= itself
    left[at, old] -= itself
    rest = np.repeat(pairs[None], len(old), 0)
    rest[at, old] -= right
    rest[at, :, old] -= left
    rest[at, old, old] -= itself
    # Tokens beside the unit stay in their classes wherever it goes.
    row, column = rest.sum(2) + left, rest.sum(1) + right
    diagonal, now = np.diagonal(rest, axis1=1, axis2=2), _f(rest)
    return ((_f(rest + right[:, None]) - now).sum(2) + (_f(rest + left[:, :, None]) - now).sum(1)
            + _f(diagonal + right + left + alone) - _f(diagonal + right) - _f(diagonal + left) + _f(diagonal)
            - _f(row + right.sum(1, keepdims=True) + alone) + _f(row) - _f(column + left.sum(1, keepdims=True) + alone) + _f(column))


def exchange(bigrams: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """Assign units to classes such that class bigrams are likeliest, given counts of unit bigrams."""
    units = len(bigrams)
    weight = bigrams.sum(0) + bigrams.sum(1)
    own = np.zeros(units, np.int64)
    own[np.argsort(-weight, kind="stable")] = np.arange(units) % classes
    one = np.eye(classes)[own]
    pairs = one.T @ bigrams @ one
    after, before = bigrams @ one, bigrams.T @ one  # class counts to the right and left of each unit
    for _ in range(sweeps):
        moved = 0
        for u in np.argsort(-weight, kind="stable"):
            if not weight[u]:
                continue
            old, self_ = own[u], bigrams[u, u]
            gain = gains(pairs, own[u:u + 1], after[u:u + 1], before[u:u + 1], self_[None])[0]
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-6:
                continue
            moved += 1
            own[u] = new
            for c, sign in ((old, -1), (new, 1)):
                # A bigram of the unit with itself is in both counts and follows the unit.
                after[:, c] += sign * bigrams[:, u]
                before[:, c] += sign * bigrams[u]
            pairs = np.eye(classes)[own].T @ after
        if not moved:
            break
    return own


@dataclass
class Units:
    """Words that are units of their own, sorted by hash; all other words are units by their ending."""

    words: np.ndarray

    def of(self, word: np.ndarray, ending: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return ending.astype(np.int64)
        at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        return np.where(self.words[at] == word, ENDINGS + at, ending)

    def previous(self, unit: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The unit before each token; a text begins after the end of another."""
        before = np.concatenate([[0], unit[:-1]])
        before[bounds[:-1]] = self.of(np.array([END]), np.zeros(1, np.uint16))[0]
        return before


def _bigrams(docs: DataFrame, units: Units, parts: int) -> np.ndarray:
    """Counts of unit bigrams in the training texts."""
    size = ENDINGS + len(units.words)
    step = -(-size * size // parts)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int32)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                word, ending, bounds = tokens(chunk)
                unit = units.of(word, ending)
                total += np.bincount(units.previous(unit, bounds) * size + unit, minlength=size * size).astype(np.int32)
        at = np.flatnonzero(total)
        cuts = np.searchsorted(at, np.arange(1, parts) * step)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(range(parts), pa.int32()), "pair": pa.array([x.astype(np.int32).tobytes() for x in np.split(at, cuts)], pa.binary()),
            "count": pa.array([x.tobytes() for x in np.split(total[at], cuts)], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        read = lambda name: np.frombuffer(b"".join(table.column(name).to_pylist()), np.int32)
        total = np.bincount(read("pair") - part * step, read("count"), step)
        return pa.table({"part": pa.array([part], pa.int32()), "total": pa.array([total.tobytes()], pa.binary())})

    out = np.zeros((parts, step))
    for row in docs.mapInArrow(pairs, "part int, pair binary, count binary").groupBy("part").applyInArrow(add, "part int, total binary").collect():
        out[row.part] = np.frombuffer(row.total)
    return out.reshape(-1)[:size * size].reshape(size, size)


def _planes(x: np.ndarray) -> bytes:
    """Counts in as few bytes as the largest needs, which stand first, all lowest bytes together: long runs of zeros compress well."""
    width = max(1, -(-int(x.max(initial=0)).bit_length() // 8))
    return bytes([width]) + x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(x: bytes) -> np.ndarray:
    x = np.frombuffer(x, np.uint8)
    planes = x[1:].reshape(x[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :x[0]] = planes.T
    return out.view("<i8").ravel()


@contextmanager
def _rows_in_batch(spark: SparkSession, most: int) -> Iterator[None]:
    """Send tasks' Python workers ``most`` rows at once: those of blocks and parts have a megabyte or more each."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _unit_bigrams(docs: DataFrame, units: Units, parts: int) -> DataFrame:
    """The distinct bigrams of units in the training texts, each with its count, dealt out by either unit.

    Unit ``u`` is number ``u // parts`` of part ``u % parts``.  Each part has a row: its units with the
    units after them, and with those before them.  A pair is one number, stored as its distance from the last.
    """
    size = ENDINGS + len(units.words)
    step = -(-size // parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> Iterator[pa.RecordBatch]:
            before, unit = (np.concatenate(x) for x in zip(*waiting, strict=True))
            for after, this, other in ((True, before, unit), (False, unit, before)):
                pair, often = np.unique((this % parts * step + this // parts) * size + other, return_counts=True)
                cuts = np.searchsorted(pair, np.arange(1, parts) * step * size)
                pairs = [np.diff(x, prepend=i * step * size) for i, x in enumerate(np.split(pair, cuts))]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(range(parts), pa.int32()), "after": pa.array([after] * parts),
                    "pair": pa.array([_planes(x) for x in pairs], pa.binary()), "often": pa.array(map(_planes, np.split(often, cuts)), pa.binary())})

        waiting, held = [], 0
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                word, ending, bounds = tokens(chunk)
                unit = units.of(word, ending)
                waiting.append((units.previous(unit, bounds), unit))
                held += len(unit)
                if held >= BLOCK_TOKENS:
                    yield from block()
                    waiting, held = [], 0
        if waiting:
            yield from block()

    def add(table: pa.Table) -> pa.Table:
        out = {"part": pa.array([table.column("part")[0].as_py()], pa.int32())}
        after = np.asarray(table.column("after"))
        for side, rows in (("after", np.flatnonzero(after)), ("before", np.flatnonzero(~after))):
            pair, often = (table.column(name).take(pa.array(rows)) for name in ("pair", "often"))
            pair = np.concatenate([np.cumsum(_from_planes(x.as_buffer())) for x in pair])
            order = np.argsort(pair)
            pair, often = pair[order], np.concatenate([_from_planes(x.as_buffer()) for x in often])[order]
            first = np.flatnonzero(np.diff(pair, prepend=-1))
            often = np.add.reduceat(often, first) if len(first) else often
            out |= {side: pa.array([_planes(np.diff(pair[first], prepend=0))], pa.binary()), f"{side}_often": pa.array([_planes(often)], pa.binary())}
        return pa.table(out)

    return stored(docs.mapInArrow(count, "part int, after boolean, pair binary, often binary").groupBy("part")
                  .applyInArrow(add, "part int, after binary, after_often binary, before binary, before_often binary"), "unit-bigrams")


def _pairs(pair: pa.Scalar, often: pa.Scalar, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A part's units by their number, the units beside them, and how often."""
    return *np.divmod(np.cumsum(_from_planes(pair.as_buffer())), size), _from_planes(often.as_buffer())


def _class_bigrams(bigrams: DataFrame, own: np.ndarray, parts: int) -> np.ndarray:
    """Counts of class bigrams in the training texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES)
        for batch in batches:
            for part, *row in zip(*batch.columns, strict=True):
                unit, other, often = _pairs(*row, len(own))
                total += np.bincount(own[part.as_py()::parts][unit].astype(np.int64) * CLASSES + own[other], often, len(total))
        yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})

    rows = bigrams.select("part", "after", "after_often").mapInArrow(count, "total binary").collect()
    return sum((np.frombuffer(row.total) for row in rows), np.zeros(CLASSES * CLASSES)).reshape(CLASSES, CLASSES)


def _moved(bigrams: DataFrame, pairs: np.ndarray, own: np.ndarray, parts: int, turn: int) -> np.ndarray:
    """The best class of every unit whose turn it is, all others staying."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, *row in zip(*batch.columns, strict=True):
                part = part.as_py()
                new = own[part::parts].copy()

                def classes(unit: np.ndarray, other: np.ndarray, often: np.ndarray) -> np.ndarray:
                    return np.bincount(unit * CLASSES + own[other], often, len(new) * CLASSES).reshape(-1, CLASSES)

                unit, other, often = _pairs(*row[:2], len(own))
                same = unit * parts + part == other
                right, itself = classes(unit, other, often), np.bincount(unit[same], often[same], len(new))
                left = classes(*_pairs(*row[2:], len(own)))
                turns = (np.arange(len(new)) * parts + part - turn) % TURNS
                able = np.flatnonzero((right.any(1) | left.any(1)) & ((turns == 0) | (turn == 0)))
                for at in np.split(able, range(256, len(able), 256)):
                    gain = gains(pairs, new[at], right[at], left[at], itself[at])
                    best = gain.argmax(1)
                    rise = gain[np.arange(len(at)), best] - gain[np.arange(len(at)), new[at]]
                    new[at] = np.where(rise > 1e-6, best, new[at])
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "own": pa.array([new.tobytes()], pa.binary())})

    out = own.copy()
    for row in bigrams.mapInArrow(choose, "part int, own binary").collect():
        out[row.part::parts] = np.frombuffer(row.own, np.uint8)
    return out


def cluster(docs: DataFrame, units: Units, own: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Move all units between classes, starting from ``own``; returns their classes and the class bigrams.

    Sweeps go on until ``TURNS`` of them in a row, in which every unit has its turn, hardly
    raise the likelihood any more.
    """
    spark, best, turn, idle = docs.sparkSession, None, 0, 0
    with _rows_in_batch(spark, TEXTS_AT_ONCE):
        bigrams = _unit_bigrams(docs, units, parts)
    while idle < TURNS:
        with _rows_in_batch(spark, ROWS_AT_ONCE):
            pairs = _class_bigrams(bigrams, own, parts)
        likelihood = _f(pairs).sum() - _f(pairs.sum(0)).sum() - _f(pairs.sum(1)).sum()
        rise = np.inf if best is None else likelihood - best[0]
        idle = 0 if rise > LEAST_RISE * pairs.sum() else idle + 1
        if rise > 0:
            best = likelihood, own, pairs
        _, own, pairs = best
        with _rows_in_batch(spark, ROWS_AT_ONCE):
            own = _moved(bigrams, pairs, own, parts, turn)
        turn += 1
    return best[1:]


def score_texts(docs: DataFrame, train: Column, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Logarithms (base 10) of every text's probability, learning from the rows where ``train`` holds.

    Returns ``doc_id`` (the key as a long), ``train``, ``n_tokens``, ``n_known`` (tokens that
    the training texts have), ``train_tokens``, ``base_score`` (single words, half a count added
    to each) and ``score`` (the class model).  Tokens are words with A-Z in lower case, then one
    end for each text, so that an empty or null text has a score too.  Perplexity is
    ``10 ** (-score / n_tokens)``.  A null ``train`` counts as false.
    """
    parts = 1 << max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1, 1).bit_length()
    source = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-1)).alias("doc"),
                         F.xxhash64(F.col(text), F.col(key).isNull()).alias("text_key"), F.col(key).isNotNull().alias("has_key"),
                         F.coalesce(train, F.lit(False)).alias("train"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spark = docs.sparkSession
    with _rows_in_batch(spark, TEXTS_AT_ONCE):
        blocks = stored(source.select("doc", "text_key", "train", "text").mapInArrow(_blocks, _BLOCK), "word-blocks")
    with _rows_in_batch(spark, ROWS_AT_ONCE):
        answers = stored(blocks.select("block", "word", "learnt", "ending").mapInArrow(lambda b: _ask(b, parts), _QUESTION)
                         .groupBy("part").applyInArrow(_answer, _ANSWER), "word-counts")
    for_block = (answers.where("block is not null").groupBy("block")
                 .agg(F.sort_array(F.collect_list(F.struct("part", "often"))).alias("answers")))
    with _rows_in_batch(spark, ROWS_AT_ONCE):
        base = stored(blocks.select("block", "count", "owner", "doc", "key", "train", "size").join(for_block, "block")
                      .mapInArrow(_add_up, "doc long, text_key long, train boolean, n_tokens long, n_known long, logs double"), "word-scores")

    # Totals and the words to cluster.
    read = lambda rows, name, kind: np.concatenate([np.zeros(0, kind), *(np.frombuffer(row[name], kind) for row in rows)])
    tops = answers.where("block is null").select("frequent", "often", "frequent_ending", "kinds", "total").collect()
    word, often, ending = read(tops, "frequent", np.uint64), read(tops, "often", np.int64), read(tops, "frequent_ending", np.uint16)
    total = sum(row.total for row in tops)
    kinds = read(tops, "kinds", np.int64).reshape(-1, ENDINGS).sum(0)
    distinct = int(kinds.sum())
    top = _clustered(word, often)
    kinds -= np.bincount(ending[top], minlength=ENDINGS)
    first, top = Units(np.sort(word[top[:FREQUENT_WORDS]])), top[np.argsort(word[top])]
    units = Units(word[top])

    training = source.where("train").select("text")
    with _rows_in_batch(spark, TEXTS_AT_ONCE):
        start = exchange(_bigrams(training, first, parts), CLASSES).astype(np.uint8)
    own, pairs = cluster(training, units, np.concatenate([start[:ENDINGS], start[first.of(word[top], ending[top])]]), 4 * parts)
    in_class = pairs.sum(0)
    kinds_of = np.bincount(own, np.concatenate([kinds, np.ones(len(top))]), CLASSES)
    share = (in_class + 1) / (in_class.sum() + CLASSES)
    step = np.log10((pairs + 5 * share) / (pairs.sum(1, keepdims=True) + 5))
    # An ending may be all that an unseen word has, so each class keeps half a count for it.
    within = np.log10(in_class + 0.5 * (kinds_of + 1))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(2)):
                word, ending, bounds = tokens(chunk)
                unit = units.of(word, ending)
                value = step[own[units.previous(unit, bounds)], own[unit]] - within[own[unit]]
                rows = slice(chunk.first, chunk.first + len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([*(batch.column(i)[rows] for i in (0, 1, 3)), pa.array(np.add.reduceat(value, bounds[:-1]))],
                                                 names=["doc", "text_key", "has_key", "steps"])

    steps = source.select("doc", "text_key", "text", "has_key").mapInArrow(follow, "doc long, text_key long, has_key boolean, steps double")
    summed = steps.groupBy("doc", "text_key", "has_key").agg(F.first("steps").alias("steps"))
    none = float(np.log10(total + 0.5 * (distinct + 1)))
    return (base.join(summed, ["doc", "text_key"])
            .select(F.when(F.col("has_key"), F.col("doc")).alias("doc_id"), "train", "n_tokens", "n_known",
                    F.lit(total).cast("long").alias("train_tokens"), (F.col("logs") - F.col("n_tokens") * none).alias("base_score"),
                    (F.col("logs") + F.col("steps")).alias("score")))
