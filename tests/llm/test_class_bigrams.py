"""Bigrams from which the class language model learns its classes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tutorlake.llm.class_lm import CLASSES, END, ENDINGS, Units, _class_bigrams, _from_planes, _planes, _unit_bigrams, tokens
from tutorlake.llm.textarrays import chunks


def test_bigrams_are_added_up_over_all_texts(docs):
    """Copies of the texts in other tasks raise counts, not the number of stored bigrams."""
    chunk = next(chunks(docs.select("text").toArrow().column(0).combine_chunks()))
    word, ending, bounds = tokens(chunk)
    units = Units(np.unique(word)[::2])
    own = (np.arange(ENDINGS + len(units.words)) * 7 % CLASSES).astype(np.uint8)
    unit = units.of(word, ending)
    expected = np.zeros((CLASSES, CLASSES))
    np.add.at(expected, (own[units.previous(unit, bounds)], own[unit]), 1)

    pairs = F.sum(F.octet_length("after") + F.octet_length("before"))
    once = _unit_bigrams(docs.select("text"), units, 8)
    copied = _unit_bigrams(docs.select("text").union(docs.select("text")).union(docs.select("text")), units, 8)
    assert END in word and once.count() == copied.count() == 8
    assert once.select(pairs).first() == copied.select(pairs).first()
    assert np.array_equal(_class_bigrams(once, own, 8), expected)
    assert np.array_equal(_class_bigrams(copied, own, 8), 3 * expected)


def test_planes_keep_counts_of_any_size():
    for values in ([], [0], [0, 255], [1, 256, 0], [1 << 40, 3]):
        assert _from_planes(_planes(np.array(values, np.int64))).tolist() == values
