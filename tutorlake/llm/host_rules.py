"""Quality rules judged by host.

Rules fail single texts.  A host (or any other origin) whose texts fail often is likely
to serve more of the same, so its share of failures is estimated and texts of a bad host
go as well.  Few texts say little about a host: its share is drawn towards the shares of
all hosts by a beta prior, whose two parameters are estimated from the hosts themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorlake.llm.scoring import free_name, with_text_columns
from tutorlake.llm.storage import stored
from tutorlake.llm.textarrays import Chunk, mix, ngram_hashes, words

SYMBOLS = b"#*$%&|<>"
REPEATED_WORDS = 3
#: A host is bad when more than this share of its texts is estimated to fail.
BAD_SHARE = 0.5

STATISTICS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long"}


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which occurred before."""
    _, first, which, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return count[which] > 1, again


def statistics(chunk: Chunk) -> dict[str, np.ndarray]:
    """Words, characters in words, symbols, repeated lines and words in repeated runs of each text."""
    found = words(chunk)
    rows = len(chunk.offsets) - 1
    count = np.diff(found.rows)
    row = np.repeat(np.arange(rows, dtype=np.uint64), count)
    salt = mix(row + np.uint64(1))
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True

    runs = ngram_hashes(found.hashes, REPEATED_WORDS)
    at = np.flatnonzero(row[:len(runs)] == row[len(row) - len(runs):])
    often, _ = _repeated(runs[at] + salt[at])
    inside = np.zeros(len(row), bool)
    for i in range(REPEATED_WORDS):
        inside[at[often] + i] = True

    # A line is its bytes between line feeds; lines without a word don't count.
    feeds = np.flatnonzero(chunk.data == 10)
    filled = chunk.offsets[:-1][chunk.offsets[:-1] < chunk.offsets[1:]]
    starts = np.unique(np.concatenate([filled, feeds + 1]))
    starts = starts[starts < len(chunk.data)]
    stops = np.minimum(np.searchsorted(feeds, starts), len(feeds))
    ends = np.concatenate([feeds, [len(chunk.data)]])[stops]
    owner = np.searchsorted(chunk.offsets, starts, "right") - 1
    ends = np.minimum(ends, chunk.offsets[owner + 1])
    worded = np.searchsorted(found.starts, starts) < np.searchsorted(found.starts, ends)
    starts, ends, owner = starts[worded], ends[worded], owner[worded]
    _, again = _repeated(found.spans(starts, ends) + mix(owner.astype(np.uint64) + np.uint64(1)))
    return {
        "n_words": count,
        "word_chars": _per_row(~space[chunk.data] & ((chunk.data & 0xC0) != 0x80), chunk.offsets),
        "n_symbols": _per_row(symbol[chunk.data], chunk.offsets),
        "n_dup_lines": np.bincount(owner[again], minlength=rows),
        "n_repeat_words": _per_row(inside, found.rows),
    }


def text_statistics(docs: DataFrame, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the statistics that rules look at.  Null texts have none of anything."""
    return with_text_columns(docs, STATISTICS, statistics, text=text, keep=keep)


def host_shares(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """Texts, failures and estimated share of failures of every host, null being a host.

    The prior's mean and weight follow from the mean and variance of the hosts' own
    shares (method of moments).  If the shares vary no more than chance alone explains,
    the prior outweighs any host and all share its mean.
    """
    hosts = judged.groupBy(host).agg(F.count("*").alias("texts"), F.sum(F.col(failed).cast("long")).alias("failures"))
    share = F.col("failures") / F.col("texts")
    all_hosts = hosts.agg(F.sum("failures").alias("f"), F.sum("texts").alias("n"), F.count("*").alias("k"),
                          F.sum(F.col("texts") * share * share).alias("s"),
                          F.sum(F.col("texts") * F.col("texts")).alias("q")).first()
    alpha, beta = beta_prior(all_hosts.f or 0, all_hosts.n or 0, all_hosts.k, all_hosts.s or 0.0, all_hosts.q or 0)
    return hosts.withColumn("share", (F.col("failures") + alpha) / (F.col("texts") + alpha + beta))


def beta_prior(failures: int, texts: int, hosts: int, squares: float, sizes: int) -> tuple[float, float]:
    """Parameters of the prior from sums over hosts; ``squares`` sums texts * share**2, ``sizes`` texts**2."""
    if not texts:
        return 1.0, 1.0
    mean = min(max(failures / texts, 1e-6), 1 - 1e-6)
    within = mean * (1 - mean)
    spread = squares - texts * mean * mean
    between = (spread - (hosts - 1) * within) / max(texts - sizes / texts - (hosts - 1), 1e-9)
    weight = min(max(within / between - 1, 1.0), 1e6) if between > 0 else 1e6
    return mean * weight, (1 - mean) * weight


def judge_by_host(docs: DataFrame, rule: Column, *, host: str = "source", text: str = "text",
                  failed: str = "base_failed", kept: str = "kept", bad_share: float = BAD_SHARE,
                  keep: list[str] | None = None) -> DataFrame:
    """Add the statistics, whether ``rule`` (over them) fails a text, and whether the text is kept.

    A text is kept if it passes the rule and its host is not bad.  Texts without a host
    are judged as one host.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c.lower() not in (failed.lower(), kept.lower())]
    own = free_name([*docs.columns, *STATISTICS], "host")
    judged = stored(text_statistics(docs.withColumn(own, F.col(host)), text=text, keep=[*names, own]).withColumn(failed, rule), "host-rules")
    key, bad = free_name(judged.columns, "key"), free_name(judged.columns, "bad")
    shares = host_shares(judged, own, failed).select(F.col(own).alias(key), (F.col("share") > bad_share).alias(bad))
    return (judged.join(shares, F.col(own).eqNullSafe(F.col(key)), "left")
            .withColumn(kept, ~F.col(failed) & ~F.coalesce(bad, F.lit(False))).drop(own, key, bad))
