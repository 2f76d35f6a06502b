"""The operators applied to the whole tables of a folder.

Each function takes the session and the folder that holds ``documents``, ``labels``,
``pages`` and ``benchmark`` (one Parquet table each) and returns a row for each document
or page.  Classifiers are tested on documents that they don't learn from: a checksum of
the document's id sets those aside.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorlake.llm.class_lm import score_texts
from tutorlake.llm.decontaminate import contamination, is_contaminated
from tutorlake.llm.host_rules import judge_by_host
from tutorlake.llm.language import fit_languages, identify_languages
from tutorlake.llm.mixing import mix_sources
from tutorlake.llm.packing import pack_documents
from tutorlake.llm.periodic import find_periodic_runs
from tutorlake.llm.quality import fit_quality, score_quality
from tutorlake.llm.similar import similar_documents
from tutorlake.llm.token_counts import count_tokens
from tutorlake.llm.toxicity import fit_toxicity, score_toxicity
from tutorlake.llm.url_filter import ALLOW, BLOCK, judge_urls, url_host, url_path

SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 1024


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _set_aside(folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is set aside."""
    docs, held_out = _table(spark, root, "documents"), _set_aside(5, 0)
    model = fit_toxicity(docs, _table(spark, root, "labels").where(~held_out))
    return (score_toxicity(docs, model, keep=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of the documents is set aside."""
    docs, held_out = _table(spark, root, "documents"), _set_aside(3, 1)
    model = fit_quality(docs, _table(spark, root, "labels").where(~held_out))
    return (score_quality(docs, model, keep=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of the documents is set aside."""
    docs, held_out = _table(spark, root, "documents"), _set_aside(3, 1)
    model = fit_languages(docs.select("doc_id", "text"), docs.select("doc_id", "lang").where(~held_out))
    return (identify_languages(docs, model, keep=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of 1024 tokens."""
    counts = count_tokens(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"), keep=["doc_id"])
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return pack_documents(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS)


def similar_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return similar_documents(_table(spark, root, "documents"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules of every document, and whether it stays given the record of its source."""
    too_short, repetitive = F.col("n_words") < 50, 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    return judge_by_host(_table(spark, root, "documents"), too_short | repetitive, keep=["doc_id"])


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under a class-based model; a fifth of the documents is set aside."""
    scores = score_texts(_table(spark, root, "documents"), ~_set_aside(5, 1))
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


#: Sites by domain and language section, of which the longest that fits a URL decides.
SITE_RULES = [("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW)]


def judge_pages(pages: DataFrame, reported: DataFrame) -> DataFrame:
    """Judge pages by the site rules and, where none fits, by whether their URL was reported.

    ``reported`` has a column ``url``.  ``rule`` is the site rule that decided, else null.
    """
    spark = pages.sparkSession
    rules = spark.createDataFrame([(*rule, 1) for rule in SITE_RULES], "entry string, verdict string, priority int")
    listed = reported.select(F.concat(url_host(F.col("url")), url_path(F.col("url"))).alias("entry"),
                             F.lit(BLOCK).alias("verdict"), F.lit(0).alias("priority")).where("entry != ''")
    return (judge_urls(pages.select("page_id", "url"), rules.unionByName(listed))
            .select("page_id", "host", "path", F.when(F.col("entry").isin([r for r, _ in SITE_RULES]), F.col("entry")).alias("rule"), "verdict"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items in every document; contaminated if they hit a twentieth of its words."""
    found = contamination(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def document_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in every document, its longest run, and digests of all runs and of the collapsed text."""
    found = find_periodic_runs(docs, keep=["doc_id"])
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.less")).alias("length"), "longest.period",
                    F.expr("1000 * -longest.less div longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


#: Output files of the mix, and the weights of its sources in code-point order, repeating.
MIX_SHARDS = 64
MIX_WEIGHTS = [3, 1, 2]


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = _table(spark, root, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = docs.select("source").distinct().withColumn(
        "weight", F.element_at(F.array(*map(F.lit, MIX_WEIGHTS)), place % len(MIX_WEIGHTS) + 1))
    mixed = mix_sources(docs, weights, shards=MIX_SHARDS, keep=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", F.aggregate("draws", F.lit(0).cast("long"), lambda n, d: n + d["words"]).alias("taken"))
