"""Mixing of sources: targets, exact quotas, fair shards and odd rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tutorlake.llm.mixing import mix_sources, shard_rows, split_quotas


def filled(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Targets by sharing the excess again until no source has too much."""
    left, full = share * sum(sizes.values()), {}
    while True:
        open_ = {s: weights[s] for s in sizes if s not in full}
        level = left / sum(open_.values()) if open_ else 0
        over = [s for s in open_ if level * open_[s] > most * sizes[s]]
        if not over:
            return full | {s: level * w for s, w in open_.items()}
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


@pytest.mark.parametrize("share", [0.3, 1.0, 1.5, 2.0])
def test_targets_and_words_taken(spark, share):
    # Made-up documents of 0 to 40 words, a third of them from one source.
    rows = [(i, " ".join(["w"] * (i * 7 % 41)), [None, "a", "a", "a", "b", "é", "Z", "tiny", "none"][i % 9 if i % 9 != 7 or i < 9 else 1], "x") for i in range(900)]
    weights = {None: 2, "a": 1, "b": 3, "é": 2, "Z": 1, "tiny": 3, "none": 1}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(4)
    given = spark.createDataFrame(list(weights.items()), "source string, weight int")
    mixed = mix_sources(docs, given, shards=6, share=share)
    got = mixed.collect()
    assert mixed.columns == ["doc_id", "text", "source", "size", "source_size", "target", "draws"]
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for _, text, source, _ in rows:
        sizes[source] += len(text.split())
    for r in got:
        words = sum(d.words for d in r.draws)
        assert r.size == len(r.text.split()) and r.source_size == sizes[r.source] and words <= 2 * r.size
        taken[r.source] += words
        targets[r.source] = r.target
    assert len(got) == len(rows)
    assert targets == pytest.approx(filled(sizes, weights, share, 2.0))
    assert dict(taken) == {s: int(t + 0.5) for s, t in targets.items()}

    again = mix_sources(docs.repartition(2), given, shards=6, share=share, keep=["doc_id"])
    assert {r.doc_id: r.draws for r in again.collect()} == {r.doc_id: r.draws for r in got}
    dealt = shard_rows(mixed).collect()
    assert sum(r.words for r in dealt) == sum(taken.values())
    assert {r.shard for r in dealt} == set(range(6))


def test_quotas_are_dealt_fairly(spark):
    quotas = {1: 3000, 2: 500, 3: 1, 4: 0, 5: 77}
    rows = split_quotas(spark.createDataFrame(list(quotas.items()), "source int, n long"), 37).collect()
    by_source, by_shard = defaultdict(int), defaultdict(int)
    for r in rows:
        by_source[r.source] += r.n
        by_shard[r.shard] += r.n
    assert dict(by_source) == {s: n for s, n in quotas.items() if n}
    assert len(by_shard) == 37 and max(by_shard.values()) - min(by_shard.values()) <= 6
    # Hypergeometric: the mean is 3578 / 37 * 500 / 3578 with a variance close to 11.3.
    second = [next((r.n for r in rows if r.shard == i and r.source == 2), 0) for i in range(37)]
    assert 5 < sum((n - 500 / 37) ** 2 for n in second) / 36 < 22


def test_odd_rows(spark):
    rows = [(1, "a b c", None), (1, "a b c", None), (1, None, "s"), (None, "d e", "s"), (None, "", "s"), (2, "w " * 50_000, "t"), (3, "no weight", "u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([(None, 1), ("s", 1), ("t", 1)], "source string, weight int")
    got = mix_sources(docs, weights, shards=3).collect()
    assert sorted(r.size for r in got) == [0, 0, 2, 2, 3, 3, 50_000]
    assert [len(r.draws) for r in got if r.source == "u" or not r.size] == [0, 0, 0]
    assert [sum(d.words for d in r.draws) for r in got if r.source is None] == [6, 6]
    assert mix_sources(docs.limit(0), weights, shards=3).collect() == []
    assert mix_sources(docs.where("text is null"), weights, shards=3).first().draws == []
