"""Turn raw documents into packed training sequences.

Documents of poor quality and toxic ones go, one document of each group of near
duplicates stays, documents that hold benchmark passages go, and what is left is packed
into sequences.  Each stage gets what the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm.decontaminate import without_contaminated
from tutorlake.llm.packing import pack_documents
from tutorlake.llm.quality import fit_quality, score_quality
from tutorlake.llm.scoring import free_name
from tutorlake.llm.similar import one_of_each
from tutorlake.llm.storage import stored
from tutorlake.llm.toxicity import fit_toxicity, score_toxicity

SEQUENCE_TOKENS = 2048


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null and empty texts are judged like any other, and equal texts alike.
    """
    model = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    score = free_name(docs.columns, "score")
    return score_quality(docs, model, score=score).where(F.col(score) >= 0.5).drop(score)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are likelier toxic than not.

    Null and empty texts hold no evidence and stay; equal texts are judged alike.
    """
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    score = free_name(docs.columns, "score")
    return score_toxicity(docs, model, score=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Texts without words are nobody's duplicates; rows that repeat id and text stay once.
    """
    return one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of whose words a twentieth or more are benchmark passages.

    Null and empty texts stay, and equal texts share their fate.
    """
    return without_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training sequences, a row with token ids for each piece of a document.

    Null and empty texts take the one token that ends a document; repeated rows are packed again.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), SEQUENCE_TOKENS, with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``root``; each result is written and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
