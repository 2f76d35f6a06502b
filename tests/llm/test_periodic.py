"""Periodic runs compared with a search over all lags in plain Python."""

from __future__ import annotations

import random
import re

import pytest

from tutorlake.llm.periodic import find_periodic_runs


def runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every longest stretch with its smallest period, by trying each lag at each place."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            stretch = words[start:end]
            smaller = any(all(stretch[i] == stretch[i - p] for i in range(p, len(stretch))) for p in range(1, q))
            if len(stretch) >= max(6, 4 * q) and not smaller:
                found.append((start, len(stretch), q))
            start = end - q + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], found: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, q in found for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def repetitive() -> list:
    """Made-up texts over small alphabets, which are full of overlapping and nested repeats."""
    draw = random.Random(11)
    out = [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", "b c " * 9, " a\tb\n" * 4, "x " * 3000, "long" * 20_000,
           "a a a b " * 6, "a b a b a b a b a c a b a b a b a b a"]
    for size in (8, 20, 60, 200):
        for _ in range(60):
            out.append(" ".join(draw.choices("ab" if size < 30 else "abc", k=size)))
    for _ in range(80):  # a passage repeated up to an uneven end, with words around it
        passage = draw.choices("abcdefgh", k=draw.randint(1, 30))
        length = int(len(passage) * draw.uniform(3, 7))
        out.append(" ".join([*draw.choices("abcdefgh", k=draw.randint(0, 20)), *(passage * 8)[:length], *draw.choices("abcdefgh", k=draw.randint(0, 9))]))
    return out


def test_runs_and_collapsed_texts(spark, repetitive):
    docs = spark.createDataFrame(list(enumerate(repetitive)), "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in find_periodic_runs(docs, keep=["doc_id"]).collect()}
    assert len(got) == len(repetitive)
    for i, text in enumerate(repetitive):
        words = re.findall(r"[^ \t-\r]+", text or "")
        if len(set(words)) == 1 and len(words) > 1000:  # the search over all lags would take too long
            expected = [(0, len(words), 1)]
        else:
            expected = runs(words)
        assert got[i] == (len(words), expected, collapsed(words, expected)), text


def test_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([("z " * 6, 1, None), ("z " * 6, 1, None)], "text string, Runs int, n_words2 int")
    out = find_periodic_runs(docs)
    assert out.columns == ["text", "n_words2", "n_words", "runs", "collapsed"]
    assert [r.collapsed for r in out.collect()] == ["z", "z"]
    assert find_periodic_runs(docs.limit(0)).count() == 0
