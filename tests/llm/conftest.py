"""Small made-up documents with odd rows."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, score string, n int"


def document(doc_id, text, lang="en"):
    # The last three columns clash with names that the operators use themselves.
    return (doc_id, text, lang, "made up", len(text or ""), "x", "y", 7)


def invented(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """NULLs in every column, blank, repeated, very long and tied texts."""
    rng = random.Random(1)
    base = invented(rng, 60)
    long_text = invented(rng, 30_000)
    return [document(1, base), document(1, base), document(2, base.replace(" ", "\n")), document(3, base + " "),
            document(4, None), document(5, ""), document(6, " \t\n"), (None, base, None, None, None, None, None, None),
            (None, None, None, None, None, None, None, None), document(7, long_text, "de"), document(8, long_text + " end", "de"),
            document(9, "é漢😀 " * 40), document(10, "a"), document(11, base.upper()), document(12, "x" * 100_000)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
