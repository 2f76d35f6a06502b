"""Mix sources of text to target weights and deal the mix to output shards.

1. Each source's target is its share of the mix by weight, but at most ``most`` times its
   own size; what a source can't give goes to the others by weight.
2. A source's documents form blocks, put in a random order.  A source gives all blocks once
   for each whole time that its size fits in the target, then blocks in order up to the
   target; the last block, and in it the last document, is cut to fit.
3. A splitting tree deals the blocks to shards.  Each node halves its shards and draws how
   many blocks of each source go left from the multivariate hypergeometric distribution, as
   if all its blocks were shuffled.  So every shard is a fair sample of the mix, quotas add
   up exactly, and no global shuffle of blocks takes place.
4. A shard takes the next blocks of each source, as many as its quota, and shuffles their
   documents locally.

Everything random is a hash of the data, so runs agree.  There are ``blocks`` blocks for each
shard however large the corpus is, so only step 1 and the result go over all documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tutorlake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"

#: A number in [0, 1) from a node of the tree, a source and a value ``x``.
_RANDOM = "shiftrightunsigned(xxhash64('split', first, shards, q.source, x), 11) / 9007199254740992D"

# How many of ``picked`` blocks, drawn from ``every``, are among the ``q.n`` of a source.  Chances of
# neighbouring numbers have a simple ratio; a number replaces the one before it with its share of the
# chances so far.  Numbers over ten standard deviations from the middle are too rare for a double.
_MIDDLE = "picked * q.n / every"
_REACH = f"10 + 10 * sqrt({_MIDDLE} * (1 - q.n / every) * (every - picked) / greatest(every - 1, 1))"
_HYPERGEOMETRIC = f"""
aggregate(
    sequence(greatest(0, picked + q.n - every, bigint({_MIDDLE} - ({_REACH}))), least(q.n, picked, bigint({_MIDDLE} + ({_REACH}) + 1))),
    named_struct('chance', 1D, 'total', 0D, 'x', 0L),
    (s, x) -> named_struct(
        'chance', s.chance * (q.n - x) * (picked - x) / ((x + 1D) * greatest(every - q.n - picked + x + 1, 1)),
        'total', s.total + s.chance,
        'x', if({_RANDOM} * (s.total + s.chance) < s.chance, x, s.x)),
    s -> s.x)"""

# Blocks of each source that go left: sources draw one after another from what is left to pick.
_LEFT = f"""
aggregate(
    quotas,
    named_struct('every', total, 'picked', bigint(round(total * (shards div 2) / shards)), 'left', cast(array() as array<bigint>)),
    (node, q) -> transform(
        transform(array(node), n -> {_HYPERGEOMETRIC.replace("picked", "n.picked").replace("every", "n.every")}),
        x -> named_struct('every', node.every - q.n, 'picked', node.picked - x, 'left', array_append(node.left, x)))[0],
    node -> node.left)"""

_CHILDREN = """
if(shards = 1, array(named_struct('first', first, 'shards', shards, 'quotas', quotas)), array(
    named_struct('first', first, 'shards', shards div 2, 'quotas',
                 filter(zip_with(quotas, left_, (q, x) -> named_struct('source', q.source, 'n', x)), q -> q.n > 0)),
    named_struct('first', first + shards div 2, 'shards', shards - shards div 2, 'quotas',
                 filter(zip_with(quotas, left_, (q, x) -> named_struct('source', q.source, 'n', q.n - x)), q -> q.n > 0))))"""


def split_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """Deal ``n`` blocks of each ``source`` (an int) to shards: ``shard``, ``source``, ``n``.

    Shards get equal numbers of blocks, give or take one for each level of the tree.
    """
    nodes = quotas.where("n > 0").agg(F.sort_array(F.collect_list(F.struct(F.col("source").cast("int").alias("source"), F.col("n").cast("long").alias("n")))).alias("quotas"))
    nodes = nodes.select(F.lit(0).alias("first"), F.lit(shards).alias("shards"), "quotas")
    for _ in range((shards - 1).bit_length()):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda total, q: total + q["n"])
        nodes = nodes.withColumn("total", total).withColumn("left_", F.expr(_LEFT)).select(F.inline(F.expr(_CHILDREN)))
    return nodes.select(F.col("first").alias("shard"), F.inline("quotas"))


def _targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``, given a ``weight`` and a ``source_size`` for each source.

    All sources fill up at the speed of their weight until they are full.  In the order in
    which they get full, the level of each step is what is left over for the weights that
    are left; it rises while sources get full and would fall after that.
    """
    full = most * F.col("source_size")
    order = Window.orderBy(full / F.col("weight"), "number")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = (share * F.sum("source_size").over(every) - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    weighted = sources.where("weight > 0").withColumn("level", level).withColumn("level", F.max("level").over(every))
    return (weighted.select("number", F.least(full, F.col("level") * F.col("weight")).alias("target"))
            .join(sources, "number", "right").withColumn("target", F.coalesce("target", F.lit(0.0))))


def mix_sources(docs: DataFrame, weights: DataFrame, *, shards: int, share: float = 1.5, most: float = 2.0, blocks: int = 32,
                key: str = "doc_id", text: str = "text", source: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``draws`` to every document.

    ``weights`` has a row with ``source`` and ``weight`` for each source; a null source is one
    of its own, and sources without a positive weight give nothing.  The mix has ``share``
    times the words of all documents.  ``size`` is a document's number of words, ``target``
    how many words its source gives, and ``draws`` a list of the places where the document
    goes: ``shard``, ``position`` (its order there) and ``words``, which is less than the size
    for the one document of a source that is cut.  ``most`` limits how often a document
    can be drawn.

    Null and empty texts have no words and are never drawn.  Rows that repeat key and text are
    drawn alike.  ``keep`` names the columns to return beside the new ones (all if None); one
    with the name of a new column is replaced.
    """
    new = ["size", "source_size", "target", "draws"]
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.struct(F.lit(0).alias("_"), *[docs[f"`{c}`"] for c in keep]).alias("row"), F.col(source).alias("source"), words.alias("size"),
                               F.xxhash64(F.col(key), F.col(text)).alias("draw")), "sized")

    # Sources are few: a row with a weight for each.
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    sources = (sizes.join(weight, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
               .withColumn("number", F.row_number().over(Window.orderBy("source"))))
    block_words = F.greatest(F.sum("source_size").over(Window.partitionBy()) / (shards * blocks), F.lit(1))
    sources = stored(_targets(sources, share, most)
                     .withColumn("blocks", F.greatest(F.round(F.col("source_size") / block_words), F.lit(1)).cast("long"))
                     .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0))
                     .withColumn("rest", (F.round("target") - F.col("whole") * F.col("source_size")).cast("long")), "sources")
    placed = (sized.join(sources.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
              .withColumn("block", F.pmod("draw", "blocks")))

    # Blocks in random order; those that begin before the rest of the target is reached come once more.
    order = Window.partitionBy("number").orderBy(F.xxhash64("number", "block"), "block")
    dealt = (placed.where("size > 0").groupBy("number", "block", "whole", "rest").agg(F.sum("size").alias("words"))
             .withColumn("place", F.row_number().over(order) - 1).withColumn("before", F.sum("words").over(order) - F.col("words"))
             .withColumn("in_source", F.count("*").over(Window.partitionBy("number")))
             .withColumn("times", F.col("whole") + (F.col("before") < F.col("rest")).cast("int"))
             .withColumn("cut", F.expr("if(before < rest and before + words > rest, rest - before, null)")))
    dealt = stored(dealt.where("times > 0"), "blocks")
    quotas = split_quotas(dealt.groupBy(F.col("number").alias("source")).agg(F.sum("times").alias("n")), shards)
    until = F.sum("n").over(Window.partitionBy("source").orderBy("shard"))
    owned = (quotas.withColumn("until", until).select(F.col("source").alias("number"), "shard", F.explode(F.expr("sequence(until - n, until - 1)")).alias("turn")))
    turns = dealt.select("number", "block", F.explode(F.expr("sequence(0, times - 1)")).alias("round"), "place", "in_source", "whole", "cut")
    turns = turns.withColumn("turn", F.col("round") * F.col("in_source") + F.col("place")).join(owned, ["number", "turn"])
    cut_here = F.col("cut").isNotNull() & (F.col("round") == F.col("whole"))
    plan = turns.groupBy("number", "block").agg(F.sort_array(F.collect_list(F.struct("round", "shard", cut_here.alias("cut")))).alias("turns"))

    # In a block that is cut, documents go in order of their hash, and one of them is cut.
    inside = (placed.where("size > 0").join(dealt.where("cut is not null").select("number", "block", "cut"), ["number", "block"])
              .groupBy("number", "block", "cut", "draw").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
              .withColumn("before", F.sum("words").over(Window.partitionBy("number", "block").orderBy("draw")) - F.col("words")))
    last = (inside.where("before < cut and before + words >= cut")
            .select("number", "block", F.col("draw").alias("last"), F.expr("(cut - before) div rows").alias("last_words")))
    plan = stored(plan.join(last, ["number", "block"], "left"), "mix-plan")

    taken = "if(not t.cut or draw < last, size, if(draw = last, last_words, 0L))"
    draws = F.expr(f"""filter(transform(coalesce(turns, array()), t -> named_struct(
        'shard', t.shard, 'position', xxhash64(draw, t.round), 'words', {taken})), d -> d.words > 0)""")
    return (placed.join(plan, ["number", "block"], "left")
            .select(*[F.col("row").getField(c).alias(c) for c in keep], "size", "source_size", "target", draws.alias("draws")))


def shard_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row for each draw, with ``shard``, ``position`` and ``words``, every shard in its order.

    Write it with ``partitionBy("shard")``.  Readers take the first ``words`` words of a text.
    """
    columns = [f"`{c}`" for c in mixed.columns if c.lower() not in ("draws", "shard", "position", "words")]
    return mixed.select(*columns, F.inline("draws")).repartition("shard").sortWithinPartitions("shard", "position")
