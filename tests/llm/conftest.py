"""Texts that the tests build; the session fixture is the one of the parent folder."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [None, "", " \n\t ", "a", "A b", "x" * 5000, "<|endoftext|> b\u00a0 c", "tab\tand\u2003wide  spaces\n\nend ", "\0 nul",
             "ÀÉ ñ 'S don't 12,5", "same words here five six", "same words here five six"]


@pytest.fixture(scope="session")
def texts() -> list:
    """Random prose with copies, near copies, a shared passage and odd texts."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randint(1, 7)))
    base = [[word() for _ in range(draw.randint(3, 400))] for _ in range(60)]
    passage = [word() for _ in range(60)]
    near = [[w if draw.random() > 0.02 else word() for w in base[i % 5]] for i in range(40)]
    sharing = [passage + [word() for _ in range(draw.randint(5, 80))] for _ in range(40)]
    return ODD_TEXTS + [" ".join(words) for words in [*base, *base[:10], *near, *sharing]]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3).cache()
