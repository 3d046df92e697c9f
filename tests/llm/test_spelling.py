"""Spelling variants: near words equal a comparison of all pairs, and forms lead to the right roots."""

import random
from collections import Counter

import pytest

from shelfwise.llm import spelling
from shelfwise.llm.spelling import spelling_variants, word_occurrences

from tests.llm.conftest import SCHEMA, document


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_version(words):
    n = {w: k for w, k in Counter(words).items() if len(w) >= 5 and k >= 3}
    found = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w, others in found.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(found[w]), n.get(form[w])))
    return sorted(rows)


@pytest.mark.parametrize("shard", [150, 300_000])
def test_equals_comparing_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(spelling, "SHARD_CHARACTERS", shard)
    rng = random.Random(shard)
    words = ["".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(250)]
    words = [w for w in words for _ in range(rng.choice((2, 3, 3, 5, 9, 20, 50)))]
    words += ["x" * 5000] * 4 + ["x" * 4999] * 9 + ["Éabcd"] * 3 + ["éabcd"] * 6
    out = spelling_variants(spark.createDataFrame([(w, 1) for w in [*words, None]], "word string, n int").repartition(3))
    assert sorted(map(tuple, out.collect())) == plain_version(words)


def test_words_of_odd_documents(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([document(1, "Don't ÀB-ÿ×÷ zÖ_4 漢x"), document(2, None), document(3, "12")], SCHEMA)
    # The signs for times and divided by lie between the accented letters.
    assert [r.word for r in word_occurrences(docs).collect()] == ["don", "t", "Àb", "ÿ×÷", "zÖ", "x"]
    assert spelling_variants(word_occurrences(odd_docs)).count() > 0
    assert spelling_variants(word_occurrences(no_docs)).count() == 0
