"""Toxicity by class-conditional Kneser-Ney models of expressions.

Two models, one of toxic and one of ordinary texts, give each word a probability.
A word is reached through its beginnings (its first 2, 3, ... bytes): at each step a
class uses its own discounted counts and hands the discounted mass to a distribution that
both classes share: how many different words continue a beginning, however often they
occur.  An expression that is rare in a class thus gets the shared probability and speaks
for neither, while inflected or joined forms of one stem support each other.  A run of letters longer than the longest beginning, as in scripts
without spaces, is read from each of its characters on.

A text's score compares the two log-likelihoods, divided by its number of words.
Only words count that are clearly likelier in toxic texts, since ordinary words do
not make a text less toxic.  A logistic curve, fitted on texts that the counts have
not seen, turns the difference into a score between 0 and 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tutorlake.llm.samples import fit_on_sample
from tutorlake.llm.scoring import with_text_columns
from tutorlake.llm.textarrays import LETTERS, Chunk, Words, chunks, words

#: Sizes in bytes of the beginnings through which a word is reached.
PREFIXES = (2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 16)
DISCOUNT = 2.0
#: A word counts from this difference of log-probabilities on.
CLEAR = 2.0


@dataclass
class ToxicityModel:
    """Difference of log-probability by beginning, one sorted table for each size, and the curve."""

    tables: list[tuple[np.ndarray, np.ndarray]]
    slope: float = 1.0
    shift: float = 0.0

    def differences(self, found: Words, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Toxic less ordinary log-probability of words, from their longest known beginning."""
        out = np.zeros(len(found.starts[at]))
        for size, (keys, values) in zip(PREFIXES, self.tables, strict=True):
            if len(keys):
                hashes = found.prefixes(size, at)
                place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                out = np.where(keys[place] == hashes, values[place], out)
        return out

    def evidence(self, chunk: Chunk) -> np.ndarray:
        """Mean over a text's words of the clear differences; 0 without words."""
        found = _expressions(chunk)
        _, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        values = self.differences(found, first)
        total = np.concatenate([[0.0], np.cumsum(np.where(values > CLEAR, values, 0.0)[which])])
        count = np.diff(found.rows)
        return (total[found.rows[1:]] - total[found.rows[:-1]]) / np.maximum(count, 1)

    def scores(self, chunk: Chunk) -> np.ndarray:
        return _logistic(self.slope * self.evidence(chunk) + self.shift)


def _expressions(chunk: Chunk) -> Words:
    """Words of a chunk; long runs of letters give an overlapping piece from each character on."""
    found = words(chunk, lower=True, kind=LETTERS)
    sizes = found.ends - found.starts
    long = sizes > PREFIXES[-1]
    if not long.any():
        return found
    sizes = sizes[long]
    inner = np.arange(sizes.sum()) + np.repeat(found.starts[long] - np.cumsum(sizes) + sizes, sizes)
    inner = inner[chunk.data[inner] & 0xC0 != 0x80]  # not within a character
    starts = np.union1d(found.starts, inner)
    ends = found.ends[np.searchsorted(found.starts, starts, "right") - 1]
    ends = np.minimum(starts + PREFIXES[-1], ends)
    return Words(found.spans(starts, ends), starts, ends, np.searchsorted(starts, chunk.offsets), found.sums)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _counts(texts: pa.Array, toxic: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Beginnings (an array for each size) of the distinct words, and their count in either class."""
    none = np.zeros(0, np.uint64)
    keys, counts, heads, known = [none], [np.zeros((0, 2))], [[none] for _ in PREFIXES], none
    for chunk in chunks(texts):
        found = _expressions(chunk)
        label = np.repeat(toxic[chunk.first:chunk.first + len(chunk.offsets) - 1], np.diff(found.rows))
        distinct, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        keys.append(distinct)
        counts.append(np.stack([np.bincount(which, ~label, len(distinct)), np.bincount(which, label, len(distinct))], 1))
        new = first[~np.isin(distinct, known, assume_unique=True)]
        known = np.concatenate([known, found.hashes[new]])
        for size, own in zip(PREFIXES, heads, strict=True):
            own.append(found.prefixes(size, new))
    order = np.argsort(known)
    at = order[np.searchsorted(known[order], np.concatenate(keys))] if len(known) else np.zeros(0, np.int64)
    every = np.concatenate(counts)
    return [np.concatenate(own) for own in heads], np.stack([np.bincount(at, every[:, c], len(known)) for c in (0, 1)], 1)


def _tables(heads: list[np.ndarray], counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Differences of log-probability for every beginning that occurs twice or more."""
    tables = []
    parent, above, difference = np.zeros(len(counts), np.int64), counts.sum(0, keepdims=True), np.zeros(1)
    above_forms = np.array([len(counts)])
    for head in heads:
        keys, first, which = np.unique(head, return_index=True, return_inverse=True)
        up = parent[first]
        own = np.stack([np.bincount(which, counts[:, c], len(keys)) for c in (0, 1)], 1)
        forms = np.bincount(which, minlength=len(keys))
        shared = forms / np.maximum(above_forms[up], 1)
        chance = []
        for c in (0, 1):
            total = above[up, c]
            handed = np.bincount(up, np.minimum(own[:, c], DISCOUNT), len(above))[up]
            seen = np.maximum(own[:, c] - DISCOUNT, 0) + handed * shared
            chance.append(np.where(total > 0, seen / np.maximum(total, 1), shared))
        difference = difference[up] + np.log(np.maximum(chance[1], 1e-12) / np.maximum(chance[0], 1e-12))
        often = own.sum(1) >= 2
        tables.append((keys[often], difference[often].astype(np.float32)))
        parent, above, above_forms = which, own, forms
    return tables


def _curve(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a lightly regularised logistic curve (Newton's method)."""
    scale = max(float(x.std()), 1e-6)
    design, weights = np.stack([x / scale, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = _logistic(design @ weights)
        gradient = design.T @ (toxic - p) - 0.01 * weights
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        weights += np.clip(np.linalg.solve(hessian, gradient), -4, 4)
    return float(weights[0] / scale), float(weights[1])


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Fit the models on labelled texts: every fifth text is kept for the curve.

    Without texts of both classes no expression speaks for either, and every text gets
    the share of toxic texts as its score (0 without any text).
    """
    toxic = toxic.astype(bool)
    aside = np.arange(len(toxic)) % 5 == 4
    trial = ToxicityModel(_tables(*_counts(texts.filter(pa.array(~aside)), toxic[~aside])))
    if not len(toxic):
        return ToxicityModel(trial.tables, 0.0, -30.0)
    seen = [trial.evidence(chunk) for chunk in chunks(texts.filter(pa.array(aside)))]
    slope, shift = _curve(np.concatenate([np.zeros(1), *seen]), np.concatenate([[toxic.mean()], toxic[aside]]))
    return ToxicityModel(_tables(*_counts(texts, toxic)), slope, shift)


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", **bounds: int) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents (see ``samples``)."""
    return fit_on_sample(fit, docs, labels, label, key=key, text=text, **bounds)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", score: str = "score",
                   keep: list[str] | None = None) -> DataFrame:
    """Add each text's score, 0 to 1.  Null and wordless texts get the score of no evidence."""
    return with_text_columns(docs, {score: "double"}, lambda chunk: {score: model.scores(chunk)}, text=text, keep=keep)
