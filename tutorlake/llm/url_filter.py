"""Judge URLs by lists of blocked and allowed ones.

An entry is a canonical URL without scheme, such as ``example.com/news/``.  One that ends
in ``/`` covers every path below it, another just its own page; either way on the host
named and its subdomains.  A URL thus matches if one of its own forms (its host or a parent
domain, with its path or a beginning of it that ends in ``/``) is listed.

A blocked Bloom filter of the list drops nearly all forms that aren't on it; the rest go
to an exact join, which removes the filter's false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorlake.llm.bloom import possible_members

BLOCK, ALLOW = "block", "allow"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The host with A-Z in lower case; empty without ``://`` or for a null."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """The path up to a query or fragment; empty without ``://`` or for a null."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _forms(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Every listed form that a URL could have, with at most so many labels and slashes as the list has."""
    parts, steps = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
                        lambda i: F.array_join(F.slice(parts, -i, i), "."))
    below = F.transform(F.sequence(F.lit(1), F.least(F.size(steps) - 1, F.lit(depth))),
                        lambda i: F.concat(F.array_join(F.slice(steps, F.lit(1), i), "/"), F.lit("/")))
    paths = F.array_distinct(F.concat(F.when(F.size(steps) > 1, below).otherwise(F.array()), F.array(path)))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, listed: DataFrame, *, url: str = "url", unlisted: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, the listed ``entry`` that decides and its ``verdict``.

    ``listed`` has columns ``entry``, ``verdict`` and ``priority``.  Of several entries that
    fit, the highest priority decides, then the longest entry, then the verdict that comes
    last by name (``block`` before ``allow``).  Without any, ``entry`` is null and the verdict
    ``unlisted``.  Columns of these names in ``pages`` are replaced.
    """
    listed = (listed.where("entry is not null").groupBy("entry")
              .agg(F.max(F.struct("priority", "verdict")).alias("_found")).withColumn("_key", F.xxhash64("entry")))
    size = listed.agg(F.max(F.size(F.split(F.substring_index("entry", "/", 1), r"\."))).alias("labels"),
                      F.max(F.size(F.split("entry", "/"))).alias("depth")).first()

    pages = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("entry", "verdict")
    forms = (pages.where("host != ''").select("host", "path").distinct()
             .withColumn("entry", F.explode(_forms(F.col("host"), F.col("path"), size.labels or 1, size.depth or 1))))
    forms = possible_members(forms, F.xxhash64("entry"), listed, "_key")
    decided = (forms.join(listed.drop("_key"), "entry").groupBy("host", "path")
               .agg(F.max(F.struct(F.col("_found.priority"), F.length("entry").alias("size"), F.col("_found.verdict"), "entry"))
                    .alias("_best")))
    return (pages.join(decided, ["host", "path"], "left")
            .withColumns({"entry": F.col("_best.entry"), "verdict": F.coalesce("_best.verdict", F.lit(unlisted))}).drop("_best"))
