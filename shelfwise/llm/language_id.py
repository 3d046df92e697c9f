"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a sample of its text.  A
document is parsed into phrases, each the longest match that the automaton has from there
on.  Text of the same language has long matches and needs few phrases.  The counts are
normalised by the text's length, which estimates the cross-entropy per character; the language
with the lowest one wins.  A phrase costs the same in every language, and so does a letter that a
language does not have, so one with hardly any sample is no cheap answer.

Only letters are parsed.  Phrases end at word ends, so a word always costs the same and its
counts are remembered.  The memory of known words is bounded and only saves time.

The samples hold at most SAMPLE_DOCUMENTS documents and SAMPLE_CHARACTERS characters of each
language; of a document longer than EXCERPT characters, those in its middle.  The answer is ``und`` with score 0 for NULL texts, texts without a letter, and
if no language could be learnt.  The score is the lead over the second language, from 0 to
1; with a single known language it is 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.labelled import fold
from shelfwise.llm.tables import read_table

SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS, EXCERPT = 100, 40_000, 10_000
KNOWN_WORDS = 1 << 19
FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that reads every substring of ``text``; it starts at 0."""
    moves, link, longest, last = [{}], [-1], [0], 0
    for character in text:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and character not in moves[state]:
            moves[state][character] = new
            state = link[state]
        if state >= 0:
            target = moves[state][character]
            if longest[target] == longest[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(moves[target].copy())
                longest.append(longest[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and moves[state].get(character) == target:
                    moves[state][character] = copy
                    state = link[state]
        last = new
    return moves


def phrases(word: str, moves: list[dict[str, int]]) -> int:
    """Longest matches needed to spell ``word``; an unknown character ends one and counts as another."""
    count, state, start = 1, 0, moves[0]
    for character in word:
        following = moves[state].get(character)
        if following is None:
            following = start.get(character, 0)
            count += 1 if following else 2
        state = following
    return count


class PhraseCounts(dict):
    """Row in ``table`` of each word seen; the columns are the phrases it needs by language."""

    def __init__(self, automata: list[list[dict[str, int]]]):
        self.automata = automata
        self.table = np.zeros((1 << 12, len(automata)), np.int32)

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.table):
            self.table = np.concatenate((self.table, np.zeros_like(self.table)))
        parts = _LETTERS.findall(word)
        self.table[row] = [sum(phrases(f" {part} ", moves) for part in parts) for moves in self.automata]
        return row


def language_samples(docs: DataFrame, held_out) -> list[tuple[str, str]]:
    """``(lang, text)`` with whole documents of each language, shorter ones first within the hash-picked ones."""
    known = docs.filter(F.col("lang").isNotNull() & ~F.coalesce(held_out, F.lit(True))
                        & (F.length("text") > 0))
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - EXCERPT) / 2).cast("int") + 1)
    known = known.select("doc_id", "lang", F.substring("text", middle, F.lit(EXCERPT)).alias("text"))
    # Ids are picked first, so texts of other documents are never sorted; partial results are as small as the sample.
    picked = (known.groupBy("lang", F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_DOCUMENTS)).alias("slot"))
              .agg(F.min(F.struct(F.xxhash64("doc_id", F.lit(1)), "doc_id")).alias("least"))
              .select("lang", F.col("least.doc_id").alias("doc_id")))
    texts = known.join(F.broadcast(picked), ["lang", "doc_id"])
    so_far = F.sum(F.length("text")).over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "text"))
    rows = texts.withColumn("so_far", so_far).filter(F.col("so_far") <= SAMPLE_CHARACTERS).orderBy("lang", "so_far").collect()
    return [(lang, " " + " ".join(" ".join(_LETTERS.findall(r["text"].lower())) for r in rows if r["lang"] == lang) + " ")
            for lang in sorted({r["lang"] for r in rows})]


def predicted_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs``, learnt from its own ``lang``."""
    held_out = fold(FOLDS) == HELD_OUT
    samples = language_samples(docs, held_out)
    names = [name for name, _ in samples]
    automata = docs.sparkSession.sparkContext.broadcast([suffix_automaton(text) for _, text in samples])

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = PhraseCounts(automata.value)
        for batch in batches:
            answers = []
            for text in batch["text"]:
                if len(known) > KNOWN_WORDS:
                    known = PhraseCounts(automata.value)
                if not names or not text or not _LETTERS.search(text):
                    answers.append((UNKNOWN, 0.0))
                    continue
                rows = [known[word] for word in text.lower().split()]
                entropy = known.table[rows].sum(0) / len(text)
                order = np.argsort(entropy, kind="stable")
                lead = 1 - entropy[order[0]] / entropy[order[1]] if len(names) > 1 else 1.0
                answers.append((names[order[0]], float(lead)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [a[0] for a in answers], "score": [a[1] for a in answers]})

    return (docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return predicted_languages(read_table(spark, data_dir, "documents"))
