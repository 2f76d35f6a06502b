"""Connected components, in a task and over a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorlake.llm.storage import stored


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``n`` nodes' components, given links ``a[i]`` - ``b[i]``."""
    root = np.arange(n)
    while len(a):
        ra, rb = root[a], root[b]
        low = np.minimum(ra, rb)
        np.minimum.at(root, ra, low)
        np.minimum.at(root, rb, low)
        while (up := root[root]).tobytes() != root.tobytes():
            root = up
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def components(links: DataFrame) -> DataFrame:
    """For each node in ``links`` (long columns ``a``, ``b``) the smallest node it is connected with.

    Returns ``node`` and ``root``.  Links are rewired by turns to the smallest neighbour of
    their larger and smaller end until all are stars, which takes a number of rounds that
    grows with the logarithm of a component's size.  Minima are combined before any shuffle,
    so a node with many links is no hot spot.  Each round is written to shared storage.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("n", "m").alias("m"))
        large = (both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
        small = large.join(least, F.col("a") == F.col("n"))
        links = stored(small.select("a", F.col("m").alias("b"))
                       .unionByName(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(), "links")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
