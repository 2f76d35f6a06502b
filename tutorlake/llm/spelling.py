"""Group spelling variants: words of a corpus that are one edit apart.

The vocabulary is an acceptor, and one edit (an inserted, deleted or replaced letter) a
transducer; composed with the acceptor again, they accept the pairs of words that are near.
A vocabulary can outgrow any machine, so the composition is cut by where the edit happens.
A word's letters fall into a few windows, and two near words agree on all but one window:

1. each word goes, for every window, to the group of the words that have the same letters
   around it, with the letters inside as its middle;
2. a task builds the minimal acceptor of the middles of many groups.  A group is one initial
   state of it, and groups with the same middles share that state;
3. the composition runs from each initial state once, for all groups that share it, and its
   accepted pairs are numbered by the order of words in the state's language.

An edit has one place, the first letter at which the words differ, so a pair is found in one
window only and nothing needs to be made distinct.  A window of a usual word is four letters
wide, which bounds a group by the alphabet and not by the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorlake.llm.storage import stored
from tutorlake.llm.textarrays import LETTERS, chunks, mix, words

#: Letters in a window, and windows in a word; longer words have wider windows.
WINDOW = 4
WINDOWS = 16
#: Middles that a task works on at once, about.
PART_ROWS = 200_000


def _count_words(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """Distinct words of chunks of texts with their numbers."""
    for batch in batches:
        for chunk in chunks(batch.column(0)):
            # U+00C0 to U+00FF are the two-byte letters that begin with C3; other scripts part words.
            latin = (chunk.data < 0x80) | (chunk.data == 0xC3)
            latin[1:] |= chunk.data[:-1] == 0xC3
            data = np.where(latin, chunk.data, np.uint8(32))
            data += ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
            found = words(chunk._replace(data=data), kind=LETTERS)
            letters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
            long = np.flatnonzero(letters[found.ends] - letters[found.starts] >= shortest)
            _, first, count = np.unique(found.hashes[long], return_index=True, return_counts=True)
            starts, ends = found.starts[long[first]], found.ends[long[first]]
            offsets = np.concatenate([[0], np.cumsum(ends - starts)])
            taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
            text = pa.LargeStringArray.from_buffers(len(count), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken))
            yield pa.RecordBatch.from_arrays([text.cast(pa.string()), pa.array(count.astype(np.int64))], names=["word", "n"])


def _middles(vocabulary: DataFrame, shortest: int, parts: int) -> DataFrame:
    """Each word's middle for every window, as the shorter and as the longer word of a pair."""
    size = F.char_length("word")
    pair = vocabulary.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("longer")).withColumn("size", size - F.col("longer"))
    windows = F.least(F.ceil(F.col("size") / WINDOW), F.lit(WINDOWS)).cast("int")
    cut = (pair.where(F.col("size") >= shortest).withColumn("windows", windows)
           .withColumn("window", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
           .withColumn("lo", F.expr("int(window * size div windows)")).withColumn("hi", F.expr("int((window + 1) * size div windows)")))
    around = F.xxhash64("size", "window", F.expr("substring(word, 1, lo)"), F.expr("substring(word, hi + longer + 1)"))
    return cut.select(F.pmod(around, F.lit(parts)).alias("part"), around.alias("around"), "longer", (F.col("hi") - F.col("lo")).alias("width"),
                      (F.col("hi") == F.col("size")).alias("last"), F.expr("substring(word, lo + 1, hi - lo + longer)").alias("middle"), "word", "n")


class Acceptor(NamedTuple):
    """A minimal acceptor of words of one length.  Transitions are sorted by state and letter.

    ``skips`` counts the words of a state's language that come before those of a transition,
    so the sum along a path is the number of its word.
    """

    keys: np.ndarray
    targets: np.ndarray
    skips: np.ndarray
    bounds: np.ndarray

    def leaving(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All transitions of ``states``: the place among ``states``, the transition and its letter."""
        first, count = self.bounds[states], self.bounds[states + 1] - self.bounds[states]
        which = np.repeat(np.arange(len(states)), count)
        at = np.arange(len(which)) + np.repeat(first - np.cumsum(count) + count, count)
        return which, at, self.keys[at] % 256

    def find(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The transition of each state for a letter, or -1."""
        keys = states * 256 + letters
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)


def minimal_acceptor(group: np.ndarray, letters: np.ndarray) -> tuple[Acceptor, np.ndarray]:
    """The acceptor of sorted distinct words, and each group's initial state.

    ``letters`` has a row for each word.  States that accept the same endings are one; they
    are told apart by 64-bit hashes of their endings.
    """
    width = letters.shape[1]
    rest = [np.ones(len(letters), np.uint64)]
    for d in reversed(range(width)):
        rest.insert(0, mix(rest[0] * np.uint64(0x9E3779B97F4A7C15) + letters[:, d]))
    new = np.diff(group, prepend=group[0] - 1) != 0
    firsts = [np.flatnonzero(new)]
    for d in range(width):
        new[1:] |= letters[1:, d] != letters[:-1, d]
        firsts.append(np.flatnonzero(new))
    languages = [np.add.reduceat(mix(x), first) for x, first in zip(rest, firsts, strict=True)]
    known, example, state = np.unique(np.concatenate(languages), return_index=True, return_inverse=True)
    at = np.cumsum([0, *map(len, firsts)])
    chosen = np.zeros(at[-1], bool)
    chosen[example] = True
    keys, targets, skips = [], [], []
    for d in range(width):
        parent = np.searchsorted(firsts[d], firsts[d + 1], "right") - 1
        keep = chosen[at[d] + parent]
        parent, first = parent[keep], firsts[d + 1][keep]
        keys.append(state[at[d] + parent] * 256 + letters[first, d])
        targets.append(state[at[d + 1]:at[d + 2]][keep])
        skips.append(first - firsts[d][parent])
    order = np.argsort(np.concatenate(keys))
    keys, targets, skips = (np.concatenate(x)[order] for x in (keys, targets, skips))
    return Acceptor(keys, targets, skips, np.searchsorted(keys, np.arange(len(known) + 1) * 256)), state[:at[1]]


class Paths(NamedTuple):
    """Paths of the composition: where they started, both states, both word numbers and the letter inserted last."""

    start: np.ndarray
    left: np.ndarray
    right: np.ndarray
    i: np.ndarray
    j: np.ndarray
    letter: np.ndarray

    @classmethod
    def begin(cls, left: np.ndarray, right: np.ndarray) -> Paths:
        none = np.zeros(len(left), np.int64)
        return cls(np.arange(len(left)), left, right, none, none, none)

    def at(self, where: np.ndarray) -> Paths:
        return Paths(*(x[where] for x in self))

    def also(self, other: Paths) -> Paths:
        return Paths(*map(np.concatenate, zip(self, other, strict=True)))

    def on(self, a: Acceptor, b: Acceptor) -> Paths:
        """Both sides read the same letter, which must not be the one inserted before it."""
        which, s, letter = a.leaving(self.left)
        t = b.find(self.right[which], letter)
        good = (t >= 0) & (letter != self.letter[which])
        which, s, t = which[good], s[good], t[good]
        return Paths(self.start[which], a.targets[s], b.targets[t], self.i[which] + a.skips[s], self.j[which] + b.skips[t], np.zeros(len(s), np.int64))


def replaced(words_: Acceptor, starts: np.ndarray, width: int) -> Paths:
    """Pairs of words that differ in one letter, each once."""
    same = Paths.begin(starts, starts)
    edited = same.at(np.zeros(0, np.int64))
    for _ in range(width):
        which, s, letter = words_.leaving(same.left)
        pair, t, other = words_.leaving(same.right[which])
        smaller = letter[pair] < other
        pair, t = pair[smaller], t[smaller]
        which, s = which[pair], s[pair]
        edit = Paths(same.start[which], words_.targets[s], words_.targets[t], same.i[which] + words_.skips[s],
                     same.j[which] + words_.skips[t], np.zeros(len(s), np.int64))
        edited, same = edited.on(words_, words_).also(edit), same.on(words_, words_)
    return edited


def inserted(shorter: Acceptor, longer: Acceptor, left: np.ndarray, right: np.ndarray, width: int, at_end: np.ndarray) -> Paths:
    """Pairs of a word of ``width`` letters and one with a letter more, each once.

    The letter is inserted where the words first differ; behind the last letter only for
    starts where ``at_end`` holds.
    """
    same = Paths.begin(left, right)
    edited = same.at(np.zeros(0, np.int64))
    for place in range(width + 1):
        if place == width:
            same = same.at(at_end[same.start])
        which, t, letter = longer.leaving(same.right)
        edit = Paths(same.start[which], same.left[which], longer.targets[t], same.i[which], same.j[which] + longer.skips[t], letter)
        edited, same = edited.on(shorter, longer).also(edit), same.on(shorter, longer)
    return edited


def _copies(of: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair found at a start, all groups that have this start: the pair's place and the group."""
    order = np.argsort(of, kind="stable")
    first, last = np.searchsorted(of[order], found), np.searchsorted(of[order], found, "right")
    which = np.repeat(np.arange(len(found)), last - first)
    return which, order[np.arange(len(which)) + np.repeat(first - np.cumsum(last - first) + last - first, last - first)]


def _near(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Rows of near words, given the middles of many groups, in no order and each pair once."""
    group, longer, width = (table.column(name).to_numpy() for name in ("around", "longer", "width"))
    last, middle = np.asarray(table.column("last").combine_chunks()), table.column("middle").combine_chunks()
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size in np.unique(width):
        sides = []
        for more in (0, 1):
            at = np.flatnonzero((width == size) & (longer == more))
            letters = "".join(middle.take(pa.array(at)).to_pylist()).encode("latin-1")
            letters = np.frombuffer(letters, np.uint8).reshape(len(at), size + more)
            order = np.lexsort((*letters.T[::-1], group[at]))
            at = at[order]
            if not len(at):
                break
            acceptor, starts = minimal_acceptor(group[at], letters[order])
            sides.append((acceptor, starts, *np.unique(group[at], return_index=True), at))
        if not sides:
            continue
        acceptor, starts, groups, first, at = sides[0]
        once, of = np.unique(starts, return_inverse=True)
        pairs = replaced(acceptor, once, size)
        which, where = _copies(of, pairs.start)
        a.append(at[first[where] + pairs.i[which]])
        b.append(at[first[where] + pairs.j[which]])
        if len(sides) == 2:
            bigger, starts2, groups2, first2, at2 = sides[1]
            _, x, y = np.intersect1d(groups, groups2, assume_unique=True, return_indices=True)
            once, of = np.unique(np.stack([starts[x], starts2[y], last[at[first[x]]]], 1), axis=0, return_inverse=True)
            pairs = inserted(acceptor, bigger, once[:, 0], once[:, 1], size, once[:, 2] == 1)
            which, where = _copies(of.reshape(-1), pairs.start)
            a.append(at[first[x[where]] + pairs.i[which]])
            b.append(at2[first2[y[where]] + pairs.j[which]])
    return np.concatenate(a), np.concatenate(b)


def _near_words(table: pa.Table) -> pa.Table:
    """For each word with near ones among these middles: how many, and the most frequent."""
    a, b = _near(table)
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    n, word = table.column("n").to_numpy(), table.column("word").combine_chunks()
    rows, near = np.unique(np.concatenate([a, b])), np.zeros(table.num_rows, np.int64)
    near[rows[pc.sort_indices(word.take(pa.array(rows))).to_numpy()]] = np.arange(len(rows))
    order = np.lexsort((near[b], -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.diff(a, prepend=-1))
    return pa.table({"word": word.take(pa.array(a[first])), "near": pa.array(np.diff(np.append(first, len(a)))),
                     "form": word.take(pa.array(b[first])), "form_n": pa.array(n[b[first]])})


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one: ``word`` and ``root``.

    Each form is ``ratio`` times as frequent as its word, so chains are short, and every
    round doubles the steps taken.
    """
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")


def spelling_variants(docs: DataFrame, *, text: str = "text", shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """The words of all texts with their near words and the spelling that they vary.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, that
    have at least ``shortest`` letters and occur ``least`` times.  Returns one row a word:
    ``word``; ``n``, how often it occurs; ``n_near``, how many words are one edit away;
    ``form``, the most frequent of these (of equal ones the first in code-point order) if it
    is at least ``ratio`` times as frequent, else null, with its number ``form_n``; and
    ``root``, where following the forms from the word ends.

    Null texts have no words; repeated rows count again.  A table without words gives no rows.
    """
    counted = docs.select(text).mapInArrow(lambda batches: _count_words(batches, shortest), "word string, n long")
    vocabulary = stored(counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "vocabulary")
    parts = 1 + vocabulary.count() * 5 // PART_ROWS
    near = (_middles(vocabulary, shortest, parts).groupBy("part")
            .applyInArrow(_near_words, "word string, near long, form string, form_n long"))
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = near.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    words_ = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.form")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "spellings")
    roots = _roots(words_.where("form is not null"))
    return words_.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
