"""Tables that try the operators: clashing names, odd keys, very long texts and no rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tutorlake.llm import segments
from tutorlake.llm.class_lm import score_texts
from tutorlake.llm.decontaminate import contamination, without_contaminated
from tutorlake.llm.host_rules import judge_by_host
from tutorlake.llm.packing import pack_documents
from tutorlake.llm.similar import one_of_each, similar_documents
from tutorlake.llm.toxicity import fit_toxicity, score_toxicity
from tutorlake.llm.url_filter import judge_urls

PASSAGE = " ".join(f"word{i}" for i in range(20))
#: Names that the operators might want for themselves.
CLASHING = ["host", "key", "bad", "row", "_", "text_hash", "_host", "_row", "_text_hash", "_text_key", "_words", "_found", "_score", "score", "label", "share"]


@pytest.fixture(scope="module")
def clashing(spark):
    rows = [(1, PASSAGE, "s"), (2, PASSAGE, "s"), (3, "other words", None), (4, None, "s"), (-1, "with a key", "t"), (None, "with a key", "t")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumns({c: F.lit(7) for c in CLASHING})


def test_columns_of_any_name_stay(spark, clashing):
    items = spark.createDataFrame([("a", PASSAGE), (None, PASSAGE + " more")], "item_id string, text string")
    kept = [one_of_each(clashing), without_contaminated(clashing, items)]
    assert [k.count() for k in kept] == [4, 4]
    assert all(k.columns == clashing.columns for k in kept)
    judged = judge_by_host(clashing, F.col("n_words") < 3)
    found = contamination(clashing, items)
    for frame in (judged, found, score_toxicity(clashing, fit_toxicity(clashing, clashing.select("doc_id", F.lit(0).alias("toxic"))), score="odd")):
        rows = frame.collect()
        assert len(rows) == 6 and all(r[c] == 7 for r in rows for c in CLASHING)
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found.collect()}[1] == (20, ["a"])


def test_a_key_of_minus_one_is_no_missing_key(clashing):
    got = score_texts(clashing, F.lit(True)).collect()
    assert sorted(str(r.doc_id) for r in got) == ["-1", "1", "2", "3", "4", "None"]


def test_no_rows(spark, clashing):
    none = clashing.limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    pages = spark.createDataFrame([], "url string")
    listed = spark.createDataFrame([], "entry string, verdict string, priority int")
    assert [f.count() for f in (one_of_each(none), similar_documents(none), without_contaminated(none, items), judge_by_host(none, F.lit(True)),
                                score_texts(none, F.lit(True)), judge_urls(pages, listed))] == [0] * 6


def test_remembered_segments_are_bounded_by_characters(monkeypatch):
    monkeypatch.setattr(segments, "REMEMBERED_CHARACTERS", 10_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, encoder = Tokenizer.from_file(path), segments.SegmentEncoder(path, len)
    for i in range(100):  # long texts without spaces, each a segment of its own
        text = chr(0x4e00 + i) * 400 + "\u3002" + chr(0x5e00 + i) * 300 + " end"
        assert sum(encoder.encode([text])[0]) == len(own.encode(text, add_special_tokens=False).ids)
        assert sum(map(len, encoder.known)) <= 10_000


def test_a_very_long_text_is_packed_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "many words " * 150_000), (2, "x" * 50_000)], "doc_id bigint, text string")
    pieces = pack_documents(docs, path, 2048).where("doc_id = 1").orderBy("piece").collect()
    assert len(pieces) == -(-(len(Tokenizer.from_file(path).encode("many words " * 150_000, add_special_tokens=False).ids) + 1) // 2048)
    assert all(a.start + a.length == b.start for a, b in zip(pieces, pieces[1:]))
