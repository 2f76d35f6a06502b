"""Find documents that hold passages of benchmark items.

An item is cut into windows of 13 consecutive words; a document is hit wherever all words
of a window occur in order.  That is a set containment join whose threshold is 1:

1. windows and documents are sets of five-word shingles with their positions.  One pass
   over the texts keeps the shingles that may belong to an item (a Bloom filter tells);
2. item shingles are ordered by rarity, counted over all documents.  A document that
   holds a window holds the window's rarest shingle, so this one alone is joined;
3. a match fixes where the window would start.  It must fit between the document's ends;
4. what is left is verified: every shingle of the window must stand in its place.

Shingles are compared by 64-bit hashes.  All steps are DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorlake.llm.bloom import possible_member
from tutorlake.llm.scoring import free_name
from tutorlake.llm.storage import stored

WINDOW = 13
SHINGLE = 5
#: Words are runs of digits, letters a-z and all characters beyond ASCII.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def item_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none for a null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, _BETWEEN), lambda w: w != "")


def _shingles(words: Column, size: int) -> Column:
    """Hashes of ``size`` consecutive words from each position on."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(1), F.size(words) - (size - 1)), lambda i: F.xxhash64(F.slice(words, i, F.lit(size))))
    ).otherwise(F.array().cast("array<bigint>"))


def find_passages(docs: DataFrame, items: DataFrame, *, text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Documents with their number of words, and the passages of items found in them.

    Returns ``docs`` without the text but with ``_text_key`` (a hash of the text) and
    ``_words``; and the passages: ``_text_key``, the item's key, ``first`` and ``last`` word
    hit, counted from 0.  Equal texts are searched once.  Passages of one item may overlap.
    Items of fewer words than a window are one window, items without words none; several
    texts of one item key belong together.
    """
    cut = stored(items.select(F.col(item_key).alias("item"), item_words(F.col(item_text)).alias("words"))
                 .where(F.size("words") > 0).distinct()
                 .withColumn("size", F.least(F.size("words"), F.lit(SHINGLE))), "items")
    sizes = sorted(row.shortest for row in cut.select(F.col("size").alias("shortest")).distinct().collect()) or [SHINGLE]
    shingles = F.lit(None).cast("array<bigint>")
    for size in sizes:
        shingles = F.when(F.col("size") == size, _shingles(F.col("words"), size)).otherwise(shingles)
    places = stored(cut.select("item", F.xxhash64("words").alias("version"), F.size("words").alias("n"), "size",
                               F.posexplode(shingles).alias("at", "shingle")), "item-shingles")
    of_items = possible_member(places, "shingle")

    # One pass over the texts: for each document the places of shingles that items may have.
    found = F.concat(*[F.filter(F.transform(_shingles(F.col("_found"), size), lambda h, i: F.struct(i.alias("at"), h.alias("shingle"))),
                                lambda s: of_items(s["shingle"])) for size in sizes])
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    scanned = stored(docs.select(*others, F.xxhash64(text).alias("_text_key"), item_words(F.col(text)).alias("_found"))
                     .withColumns({"_words": F.size("_found"), "_found": found}), "scanned")
    held = (scanned.where(F.size("_found") > 0).groupBy(F.col("_text_key").alias("text_key"), F.col("_words").alias("words"))
            .agg(F.first("_found").alias("found")).select("text_key", "words", F.explode("found").alias("s"))
            .select("text_key", "words", "s.at", "s.shingle"))

    # The rarest shingle of every window, by its occurrences in all texts.
    counts = held.groupBy("shingle").agg(F.count("*").alias("often"))
    span = F.least(F.col("n"), F.lit(window)) - F.col("size")  # shingles of a window after its first
    windows = (places.join(counts, "shingle", "left").withColumn("often", F.coalesce("often", F.lit(0)))
               .withColumn("start", F.explode(F.sequence(F.greatest(F.col("at") - span, F.lit(0)),
                                                         F.least(F.col("at"), F.col("n") - F.col("size") - span))))
               .groupBy("item", "version", "start", "n").agg(F.min(F.struct("often", "at", "shingle")).alias("r")))
    rarest = (windows.where("r.often > 0").groupBy("item", "version", "n", F.col("r.at").alias("at"), F.col("r.shingle").alias("shingle"))
              .agg(F.min("start").alias("from"), F.max("start").alias("to")))

    # Where an item would begin in a text; at least one of the windows must lie inside the text.
    begins = F.col("at") - F.col("item_at")
    lying = (held.join(rarest.withColumnRenamed("at", "item_at"), "shingle")
             .where((begins + F.col("to") >= 0) & (begins + F.col("from") + F.least(F.col("n"), F.lit(window)) <= F.col("words")))
             .select("text_key", F.col("item").alias("item_"), F.col("version").alias("version_"), begins.alias("begins")).distinct())

    # Verify: runs of shingles in their places that are long enough to hold a window.
    expected = (lying.join(places.withColumnRenamed("at", "place"), F.expr("item_ <=> item and version_ = version"))
                .select("text_key", "item", "version", "begins", "n", "size", "place", "shingle", F.expr("begins + place as at")))
    same = expected.join(held.select("text_key", "at", "shingle"), ["text_key", "at", "shingle"])
    order = Window.partitionBy("text_key", "item", "version", "begins").orderBy("place")
    runs = (same.withColumn("run", F.col("place") - F.row_number().over(order))
            .groupBy("text_key", "item", "version", "begins", "run", "n", "size").agg(F.min("at").alias("first"), F.max("at").alias("final")))
    passages = (runs.withColumn("last", F.col("final") + F.col("size") - 1)
                .where(F.col("last") - F.col("first") + 1 >= F.least(F.col("n"), F.lit(window)))
                .select(F.col("text_key").alias("_text_key"), F.col("item").alias(item_key), "first", "last"))
    return scanned.drop("_found"), passages


def contamination(docs: DataFrame, items: DataFrame, *, text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add to each document ``n_words``, ``n_hit`` (words hit by any item) and ``items`` found.

    The text isn't returned.  ``items`` holds the item keys as sorted strings without
    repeats, and is empty if none was found; an item without a key counts in ``n_hit`` but
    isn't listed.  Columns of these names are replaced.
    """
    own = [c for c in docs.columns if c != text and c.lower() not in ("n_words", "n_hit", "items")]
    texts = docs.select(F.struct(F.lit(0).alias(free_name(own, "_")), *[docs[f"`{c}`"] for c in own]).alias("row"), F.col(text).alias("text"))
    documents, passages = find_passages(texts, items, item_key=item_key, item_text=item_text, window=window)
    passages = stored(passages, "passages")
    found = passages.groupBy("_text_key").agg(F.sort_array(F.collect_set(F.col(item_key).cast("string"))).alias("items"))
    hit = (passages.select("_text_key", F.explode(F.sequence("first", "last")).alias("word")).distinct()
           .groupBy("_text_key").agg(F.count("*").alias("n_hit")))
    return (documents.join(found.join(hit, "_text_key"), "_text_key", "left")
            .select(*[F.col("row").getField(c).alias(c) for c in own], F.col("_words").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def without_contaminated(docs: DataFrame, items: DataFrame, *, percent: int = 5, text: str = "text", item_key: str = "item_id",
                         item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Leave out the documents of whose words at least ``percent`` in a hundred belong to items.

    Equal texts share their fate; null and empty texts stay.
    """
    marked = docs.select(F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    found = contamination(marked, items, item_key=item_key, item_text=item_text, window=window)
    own = free_name(docs.columns, "text_hash")
    bad = found.where(is_contaminated(percent)).select(F.col("text_hash").alias(own)).distinct()
    return (docs.withColumn(own, F.xxhash64(text)).join(bad, own, "left_anti")
            .select(*[f"`{c}`" for c in docs.columns]))


def is_contaminated(percent: int = 5) -> Column:
    """Whether a row of ``contamination`` counts as contaminated."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
