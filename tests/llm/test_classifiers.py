"""Quality, toxicity and language on held-out documents that the tests invent."""

import random
import re

from shelfwise.llm.language_id import phrases, predicted_languages, suffix_automaton
from shelfwise.llm.text_quality import quality_scores
from shelfwise.llm.toxicity import toxicity_scores, without_toxic

from tests.llm.conftest import SCHEMA, document, invented

LABELS = "doc_id long, quality int, toxic int"


def corpus(spark, spoil, count=600):
    """Documents of which every third is changed by ``spoil`` and labelled so, and their labels."""
    rng = random.Random(5)
    rows = [document(k, invented(rng, rng.randint(30, 90), "abcdefghijkl")) for k in range(count)]
    rows = [document(r[0], spoil(r[1], rng)) if r[0] % 3 == 0 else r for r in rows]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(k, int(k % 3 != 0), int(k % 3 == 0)) for k in range(count)], LABELS)


def accuracy(rows, truth):
    held_out = [r for r in rows if r.held_out]
    assert len(held_out) > 50
    return sum(truth(r) for r in held_out) / len(held_out)


def test_quality_of_held_out_documents(spark, odd_docs, no_docs):
    docs, labels = corpus(spark, lambda text, rng: text[:8] + " buy now!!!" * 20)
    assert accuracy(quality_scores(docs, labels).collect(), lambda r: r.predicted == int(r.doc_id % 3 != 0)) > 0.95
    rows = quality_scores(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in quality_scores(odd_docs, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(no_docs, labels).count() == 0


def test_toxicity_of_held_out_documents(spark, odd_docs, no_docs):
    def insult(text, rng):  # made-up insults with many endings
        words = text.split()
        for _ in range(6):
            words.insert(rng.randrange(len(words)), "zorkel" + invented(rng, 1))
        return " ".join(words)

    docs, labels = corpus(spark, insult)
    assert accuracy(toxicity_scores(docs, labels).collect(), lambda r: r.predicted == int(r.doc_id % 3 == 0)) > 0.95
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns and abs(kept.count() - 400) < 10
    rows = toxicity_scores(odd_docs.select("doc_id", "text"), labels).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert without_toxic(odd_docs, labels.limit(0)).count() == odd_docs.count()
    assert without_toxic(no_docs, labels).count() == 0


def test_language_of_held_out_documents(spark, odd_docs, no_docs):
    rng = random.Random(9)
    letters = {"aa": "abcdefg", "bb": "efghijk", "cc": "ijklmnoé"}
    rows = [document(k, invented(rng, rng.randint(8, 60), letters[lang]), lang)
            for k, lang in enumerate(rng.choices(list(letters), k=400))]
    truth = {r[0]: r[2] for r in rows}
    assert accuracy(predicted_languages(spark.createDataFrame(rows, SCHEMA)).collect(),
                    lambda r: r.lang_pred == truth[r.doc_id]) > 0.97
    odd = predicted_languages(odd_docs).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert {r.lang_pred for r in odd if r.doc_id in (4, 5, 6)} == {"und"}
    assert predicted_languages(no_docs).count() == 0


def test_a_language_with_hardly_any_text_is_no_cheap_answer(spark):
    rng = random.Random(10)
    letters = {"aa": "abcdefg", "bb": "efghijk"}
    rows = [document(k, invented(rng, rng.randint(20, 60), letters[lang]), lang) for k, lang in enumerate(rng.choices(list(letters), k=120))]
    rows += [document(1000 + k, "xyzw", "cc") for k in range(4)]
    # This language has only documents that are longer than an excerpt.
    rows += [document(2000 + k, invented(rng, 4000, "pqrstu"), "dd") for k in range(8)]
    truth = {r[0]: r[2] for r in rows}
    found = predicted_languages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r for r in found if r.lang_pred != truth[r.doc_id]] == []


def test_toxic_words_are_read_to_their_ends_and_without_spaces(spark):
    rng = random.Random(11)
    for sign in ("abcdefghabcdefgh{}zorkel", "漢字仮名交{}文章続"):  # both are made up for the test
        rows, marks = [], ("xy", "yx") if "zorkel" in sign else ("悪罵", "良好")
        for k in range(400):
            words = invented(rng, 40).split()
            words.insert(rng.randrange(40), sign.format(marks[k % 2]))
            rows.append(document(k, " ".join(words)))
        labels = spark.createDataFrame([(k, 1, int(k % 2 == 0)) for k in range(400)], LABELS)
        scored = toxicity_scores(spark.createDataFrame(rows, SCHEMA), labels).collect()
        assert accuracy(scored, lambda r: r.predicted == int(r.doc_id % 2 == 0)) > 0.95


def test_phrases_are_counted_like_longest_substrings():
    rng = random.Random(12)
    sample = " " + invented(rng, 30, "abc") + " "
    moves = suffix_automaton(sample)
    for word in invented(rng, 200, "abcd").split():
        count, at, text = 0, 0, f" {word} "
        while at < len(text):
            end = at + 1
            while end < len(text) and text[at:end + 1] in sample:
                end += 1
            count, at = count + 1, end
        unknown = re.findall("d(?=.)", text)
        assert count <= phrases(text, moves) <= count + len(unknown)
        if not unknown:
            assert phrases(text, moves) == count
