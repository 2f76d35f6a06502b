"""Classifiers on texts that they haven't learnt from, and on odd input."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tutorlake.llm.language import fit_languages, identify_languages
from tutorlake.llm.quality import fit_quality, score_quality
from tutorlake.llm.samples import fit_on_sample
from tutorlake.llm.textarrays import chunks
from tutorlake.llm.toxicity import fit, fit_toxicity, score_toxicity


def _accuracy(scored, label):
    row = scored.where("doc_id % 4 = 0").agg(F.avg(((F.col("score") >= 0.5) == (F.col(label) == 1)).cast("int"))).first()
    return row[0]


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    train = F.col("doc_id") % 4 != 0
    known = docs.join(labels, "doc_id")
    assert _accuracy(score_toxicity(known, fit_toxicity(docs, labels.where(train))), "toxic") > 0.97
    assert _accuracy(score_quality(known, fit_quality(docs, labels.where(train))), "quality") > 0.98
    found = identify_languages(docs, fit_languages(docs.select("doc_id", "text"), docs.where(train).select("doc_id", "lang")))
    assert found.where(~train).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_odd_texts_and_no_labels(docs):
    clashing = docs.withColumns({"Score": F.lit("old"), "row": F.lit(None).cast("int")})
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"), F.lit(None).cast("int").alias("quality"), F.lit(None).cast("string").alias("lang"))
    for scored in (score_toxicity(clashing, fit_toxicity(docs, labels)), score_quality(clashing, fit_quality(docs, labels)),
                   identify_languages(clashing, fit_languages(docs, labels))):
        assert scored.where("score between 0 and 1").count() == docs.count()
    names = docs.select("doc_id", F.lit("xx").alias("lang"))
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, fit_languages(docs, names)).collect()}
    assert [found[i] for i in range(5)] == ["und", "und", "und", "xx", "xx"]
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels.limit(0))).count() == 0


def test_oversized_texts_alone_leave_the_sample(spark):
    docs = spark.createDataFrame([(i, "x" * (500 if i < 10 else 5)) for i in range(20)], "doc_id bigint, text string")
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    size = lambda some: fit_on_sample(lambda texts, _: len(texts), some, labels, "toxic", size=100)
    assert size(docs) == 10
    assert size(docs.limit(0)) == 0
    with pytest.raises(ValueError, match="no labelled text"):
        size(docs.where("doc_id < 10"))


def test_toxic_expressions_within_unspaced_text():
    # Made-up text of random characters; the "toxic" expression is an invented one.
    draw = random.Random(4)
    some = lambda: "".join(chr(draw.randrange(0x4E00, 0x4E80)) for _ in range(30))
    toxic = np.arange(600) % 2 == 1
    texts = pa.array([some() + ("\u5000\u5001\u5002" if bad else "") + some() for bad in toxic])
    model = fit(texts[:400], toxic[:400])
    scores = np.concatenate([model.scores(chunk) for chunk in chunks(texts[400:])])
    assert ((scores >= 0.5) == toxic[400:]).mean() > 0.95
