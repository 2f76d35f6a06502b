"""Operators compared with plain Python over the same small texts."""

from __future__ import annotations

import math
import os
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tutorlake.llm.class_lm import gains, score_texts
from tutorlake.llm.decontaminate import contamination, without_contaminated
from tutorlake.llm.host_rules import judge_by_host
from tutorlake.llm.packing import pack_documents, plan
from tutorlake.llm.similar import one_of_each, similar_documents
from tutorlake.llm.token_counts import count_tokens
from tutorlake.llm.url_filter import judge_urls

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_similar_documents(docs, texts):
    sets = []
    for text in texts:
        w = words((text or "").translate(LOWER))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    kept = one_of_each(docs.withColumn("print", F.lit("x")).unionByName(docs.limit(3).withColumn("print", F.lit("x"))))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_keys_that_repeat_with_other_texts(spark):
    rows = [(1, "one two three four five six"), (2, "one two three four five six"), (2, "seven"), (2, "seven"), (2, None), (None, "seven"),
            (None, "eight"), (None, "eight"), (3, "")]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], rows[2], rows[4], rows[6], rows[8]]))


def test_contamination(spark, docs, texts):
    long = next(t for t in reversed(texts) if len(words(t)) > 60)
    items = [(1, " ".join(words(long)[:30]).upper()), (2, "Five, SIX"), (3, "---"), (4, None), (5, " ".join(words(long)[40:53])), (1, "b")]
    def cut(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = defaultdict(set)
    for item, text in items:
        w = cut(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i:i + 13])].add(str(item))
    expected = {}
    for i, text in enumerate(texts):
        w, hit, found = cut(text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if tuple(w[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found |= windows[tuple(w[at:at + size])]
        expected[i] = (len(w), len(hit), sorted(found))
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, bench).collect()}
    assert got == expected
    clean = {r.doc_id for r in without_contaminated(docs, bench).collect()}
    assert clean == {i for i, (n, hit, _) in expected.items() if not hit or 20 * hit < n}
    assert contamination(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_token_counts_and_packing(docs, texts):
    encode = lambda name: [e.ids for e in Tokenizer.from_file(tokenizer(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, tokenizer("byte_bpe_50k.json")).collect()}
    assert counts == {i: (len((texts[i] or "").encode()), len(ids)) for i, ids in enumerate(encode("byte_bpe_50k.json"))}

    pieces, total = set(), 0
    for i, ids in enumerate(encode("word_bpe_49k.json")):
        ids = [*ids, 0]
        total += len(ids)
        for piece, start in enumerate(range(0, len(ids), 256)):
            own = np.array(ids[start:start + 256], "<u4")
            pieces.add((i, piece, start, len(own), zlib.crc32(own.tobytes())))
    packed = pack_documents(docs, tokenizer("word_bpe_49k.json"), 256).collect()
    assert len(packed) == len(pieces) and {tuple(r)[:5] for r in packed} == pieces
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= 1.1 * total / 256 + 1


def test_plan_places_every_piece_once():
    random = np.random.default_rng(1)
    for _ in range(50):
        counts = {int(n): int(random.integers(1, 30)) for n in random.integers(1, 101, random.integers(1, 60))}
        room = defaultdict(list)
        for length, table in plan(counts, 100).items():
            for rank in range(counts[length]):
                first, sequence, each, offset = table[np.searchsorted(table[:, 0], rank, "right") - 1]
                room[sequence + (rank - first) // each].append((offset + (rank - first) % each * length, length))
        for places in room.values():
            ends = np.cumsum([0, *(length for _, length in sorted(places))])
            assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 100
            assert sum(3 * length > 100 for _, length in places) <= 2


def test_language_model_base_and_gain(docs, texts):
    tokens = [[*words((t or "").translate(LOWER)), None] for t in texts]
    count = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    total, kinds = sum(count.values()), len(count)
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(tokens):
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in t)
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(count[w] > 0 for w in t), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_gains_of_moving_one_unit():
    draw = np.random.default_rng(2)
    bigrams, own = draw.poisson(3.0, (12, 12)).astype(float), draw.integers(0, 4, 12)

    def likelihood(classes: np.ndarray) -> float:
        one = np.eye(4)[classes]
        pairs = one.T @ bigrams @ one
        return sum((x * np.log(np.maximum(x, 1))).sum() * sign for x, sign in ((pairs, 1), (pairs.sum(0), -1), (pairs.sum(1), -1)))

    one = np.eye(4)[own]
    found = gains(one.T @ bigrams @ one, own, bigrams @ one, bigrams.T @ one, np.diag(bigrams))
    for u in range(12):
        moved = [likelihood(np.where(np.arange(12) == u, c, own)) for c in range(4)]
        assert np.allclose(found[u] - found[u, 0], np.array(moved) - moved[0])


def test_words_beyond_the_most_frequent_have_classes(spark):
    # Made-up words of two kinds that always alternate; their endings don't tell the kinds apart.
    draw = random.Random(5)
    kinds = [[f"{kind}{i}zz" for i in range(3000)] for kind in "xy"]
    texts = [" ".join(draw.choice(kinds[i % 2]) for i in range(100)) for _ in range(1000)]
    split = texts[0].split()
    texts += [texts[0], " ".join(split[::2] + split[1::2])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 1000).where("doc_id >= 1000").collect()}
    assert score[1000] - score[1001] > 100


def test_rules_by_host(docs, texts):
    hosted = docs.withColumn("source", F.when(F.col("doc_id") % 2 == 0, "good"))
    rows = {r.doc_id: r for r in judge_by_host(hosted, F.col("n_words") < 3).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        w, seen, again = words(text), set(), 0
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {k for at, run in enumerate(zip(w, w[1:], w[2:])) if runs[run] > 1 for k in (at, at + 1, at + 2)}
        for line in text.split("\n"):
            if words(line):
                again += line in seen
                seen.add(line)
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated))
        assert r.kept == (len(w) >= 3)
    bad = hosted.where("source is null").withColumn("text", F.when(F.col("doc_id") > 20, "one").otherwise(F.col("text")))
    verdicts = judge_by_host(hosted.where("source = 'good'").unionByName(bad), F.col("n_words") < 3)
    assert verdicts.where("source is null and kept").count() == 0 and verdicts.where("source = 'good' and kept").count() > 50


def test_urls(spark):
    urls = ["http://a.net", "http://a.net/", "HTTP://X.Example.NET/en/1?q#f", "x://example.com/de/", "https://u@h:8/p", None, "none",
            "http://sub.pages.org/exact", "http://pages.org/exact/more", "http://pages.org/exact?x"]
    listed = spark.createDataFrame([("net/", "block", 1), ("example.net/en/", "allow", 1), ("pages.org/exact", "block", 0), (None, "block", 0)],
                                   "entry string, verdict string, priority int")
    got = [tuple(r)[1:] for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "id int, url string"), listed)
           .select("id", "host", "path", "entry", "verdict").orderBy("id").collect()]
    assert got == [("a.net", "", None, "allow"), ("a.net", "/", "net/", "block"), ("x.example.net", "/en/1", "example.net/en/", "allow"),
                   ("example.com", "/de/", None, "allow"), ("u@h:8", "/p", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
                   ("sub.pages.org", "/exact", "pages.org/exact", "block"), ("pages.org", "/exact/more", None, "allow"),
                   ("pages.org", "/exact", "pages.org/exact", "block")]
