"""Spelling variants compared with every pair of words tried in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from tutorlake.llm.spelling import spelling_variants


def lower(text: str) -> str:
    return text.encode().lower().decode()  # bytes: A-Z only


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def expected(texts: list) -> set:
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t or "")) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w: str) -> str:
        while form[w]:
            w = form[w]
        return w

    return {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


def test_against_all_pairs(spark):
    # Made-up words over few letters, so that most have several near words, some by repeated letters.
    draw = random.Random(5)
    texts = [None, "", "1234567 中文中文中文中", "short words only", "LÉGÈRETÉ légèreté lÉgÈretÉ ×÷×÷×÷× ×÷×÷×÷×",
             ("a" * 3000 + " ") * 2 + ("a" * 3001 + " ") * 30, "x" * 100 + "b" + "x" * 100, ("x" * 201 + "-") * 5]
    words = ["".join(draw.choices("abé", k=draw.randint(7, 9))) for _ in range(500)]
    words += ["".join(draw.choices("abcdefgh", k=draw.randint(10, 24))) for _ in range(60)]
    for word in words[-60:]:
        at = draw.randrange(len(word))
        words += [word[:at] + word[at + 1:], word[:at] + "z" + word[at:], word[:at] + "z" + word[at + 1:]]
    for word in words:
        texts.append(draw.choice([" ", ", ", "1"]).join([word, word.upper() if word.isascii() else word] * draw.choice([1, 1, 1, 12, 150])))
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word int").repartition(5)
    got = [tuple(r) for r in spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(texts)
    assert any(form and form != root for _, _, _, form, _, root in got)


def test_no_words(spark):
    docs = spark.createDataFrame([("a b",), (None,)], "text string")
    assert spelling_variants(docs).collect() == []
    assert spelling_variants(docs.limit(0)).collect() == []
