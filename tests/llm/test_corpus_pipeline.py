"""The whole pipeline on made-up documents: what goes, what stays, and that training gets every token."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_what_stays_and_what_goes(spark, scratch):
    draw = random.Random(2)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n)).capitalize() + "."
    rude = lambda n: " ".join(w if draw.random() > 0.1 else draw.choice(["blasted", "wretched", "vile"]) for w in prose(n).split())
    junk = lambda n: " ".join(draw.choices(["$$$", "CLICK", "###", "$$$ BUY", "!!!"], k=n))
    kinds = {"good": prose, "toxic": rude, "poor": junk}
    rows = [(i, kinds[kind](draw.randint(80, 300)), kind) for i, kind in enumerate(draw.choices(list(kinds), [6, 2, 2], k=700))]
    labels = [(i, int(kind != "poor"), int(kind == "toxic")) for i, _, kind in rows[:500]]
    question = prose(40)
    first = next(text for _, text, kind in rows if kind == "good")
    extra = {9001: first, 9002: first + " End", 9003: prose(60) + " " + question + " " + prose(60), 9004: prose(5000)}
    rows += [(i, text, "good") for i, text in extra.items()]
    root = f"{scratch}/pipeline"
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(4).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q1", question), ("q2", "never seen words of another question " * 4)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")

    pieces, packed = defaultdict(dict), defaultdict(list)
    for r in corpus_pipeline.run(spark, root).collect():
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4")
        packed[r.sequence_id].append((r.offset, r.length))
        assert len(pieces[r.doc_id][r.start]) == r.length
    kinds_of, texts = {i: kind for i, _, kind in rows}, {i: text for i, text, _ in rows}
    good = {i for i, kind in kinds_of.items() if kind == "good"} - {9001, 9002, 9003}
    assert len(good - pieces.keys()) <= 0.02 * len(good)
    assert len(pieces.keys() - good) <= 0.02 * len(rows) and not pieces.keys() & {9001, 9002, 9003}

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i in [*list(pieces)[:40], 9004]:
        ids = np.concatenate([pieces[i][start] for start in sorted(pieces[i])])
        assert ids.tolist() == [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 0]
    for places in packed.values():
        ends = np.cumsum([0, *(length for _, length in sorted(places))])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= corpus_pipeline.SEQUENCE_TOKENS
