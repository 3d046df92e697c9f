"""Near-duplicate groups against a comparison of all pairs."""

import random
import re
from collections import Counter

from shelfwise.llm.ngram_join import near_duplicates, without_near_duplicates

from tests.llm.conftest import SCHEMA, document, invented


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected_groups(rows):
    sets, parent = [shingle_set(r[1]) for r in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root(i) != root(j):
                parent[root(i)] = root(j)
    least = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            least[root(i)] = min(least.get(root(i), r[0]), r[0])
    return Counter((r[0], len(s), least.get(root(i)) if s else r[0]) for i, (r, s) in enumerate(zip(rows, sets)))


def found_groups(docs):
    return Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs).collect())


def test_odd_rows(odd_docs, odd_rows, no_docs):
    assert found_groups(odd_docs) == expected_groups(odd_rows)
    assert near_duplicates(no_docs).count() == 0


def test_shared_passages_and_chains_of_edits(spark):
    """Similarities lie close to the limit, and a passage is common to half of the documents."""
    rng, rows = random.Random(7), []
    passages = [invented(rng, n) for n in (40, 90, 25)]
    for _ in range(25):
        words = invented(rng, rng.randint(3, 120)).split()
        for _ in range(rng.randint(1, 12)):
            rows.append(document(len(rows) + 1, " ".join(words)))
            for _ in range(rng.randint(1, 3)):
                words[rng.randrange(len(words))] = invented(rng, 1)
    for passage in passages:
        for k in range(70):
            own = invented(rng, rng.randint(0, len(passage.split()) // 2))
            rows.append(document(len(rows) + 1, f"{passage} {own}" if k % 2 else f"{own} {passage}"))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    expected = expected_groups(rows)
    assert found_groups(docs) == expected
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {component for _, _, component in expected}


def test_rows_without_an_id_join_others(spark):
    """Two documents are similar only to a third one, which has no id; two more without ids have only each other."""
    rng = random.Random(8)
    words, alone = invented(rng, 60).split(), invented(rng, 50)
    changed = [[*words[:k], invented(rng, 1), *words[k + 1:]] for k in (3, 55)]
    rows = [document(1, " ".join(changed[0])), document(None, " ".join(words)), document(2, " ".join(changed[1])),
            document(None, alone), document(None, alone + " end"), document(None, alone)]
    assert found_groups(spark.createDataFrame(rows, SCHEMA).repartition(3)) == expected_groups(rows)


def test_short_texts_link_with_their_extensions(spark):
    """Three shingles of four are just enough, whether they are rare in the corpus or frequent."""
    rng, rows = random.Random(3), []
    for copies in (1, 1, 60):
        text = invented(rng, 7)
        for found in [text] * copies + [f"{text} {invented(rng, 1)}", f"{invented(rng, 1)} {text}"]:
            rows.append(document(len(rows) + 1, found))
    for words in (5, 6):  # one more word is too much for these
        text = invented(rng, words)
        rows += [document(len(rows) + 1, text), document(len(rows) + 2, f"{text} {invented(rng, 1)}")]
    expected = expected_groups(rows)
    assert len({component for _, _, component in expected}) == 7
    assert found_groups(spark.createDataFrame(rows, SCHEMA).repartition(4)) == expected
