"""Grouping spelling variants: words that differ by one character, led by the most frequent.

Two words are near if one inserted, deleted or replaced code point turns one into the other.
A word's form is its most frequent near word, if that is clearly more frequent than the word
itself; following forms to the last gives the root of a group.

Near words are found in an FM-index over the delimited vocabulary.  A single error lies in
one half of a word, so the other half matches exactly: the search narrows an interval of
suffix ranks by that half, goes on through the other half with one error allowed, and ends
at the delimiter.  The index has two directions.  One holds the words, and matches their
right halves and then what stands before; the other holds the reversed words, and does the
same for left halves.

No index holds the whole vocabulary.  Each direction is sorted and cut into shards of at most
``SHARD_CHARACTERS`` characters (or one longer word), and a word is looked for only in the
shards that have words with its exact half.

NULL words are left out.  Words are compared by code points, case included.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_table, stored
from shelfwise.operators.ordering import global_running

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_CHARACTERS, LEAST_COUNT = 5, 3
#: How many times as frequent as a word its form has to be.
LEAST_RATIO = 2
SHARD_CHARACTERS = 300_000
#: Words looked for at the same time; bounds the memory of a search.
SEARCHED_AT_ONCE = 5_000


def word_occurrences(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of letters, with A to Z in lower case."""
    words = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.withColumn("word", F.translate("word", UPPER, UPPER.lower()))


class SuffixIndex:
    """FM-index over words, each followed by a delimiter; matches grow towards the start of a word."""

    def __init__(self, words: list[str]):
        self.words = len(words)
        # The delimiter is 0 and also opens the text, so that every word has one on both sides.
        code_points = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), "<u4")
        self.alphabet, text = np.unique(code_points, return_inverse=True)
        n = self.size = len(text)
        rank, width = text.astype(np.int64), 1
        while True:  # sort by twice as many characters each time, until all suffixes differ
            following = np.zeros(n, np.int64)
            following[:n - width] = rank[width:] + 1
            key = rank * (n + 1) + following
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            if rank[order[-1]] == n - 1:
                break
            width *= 2
        self.before = text[order - 1]
        # The first ranks are the delimiters, in order; each is the one before some word.
        self.word_before = np.searchsorted(np.flatnonzero(text == 0), order[:self.words + 1])
        self.first = np.searchsorted(np.sort(text), np.arange(len(self.alphabet) + 1))
        by_character = np.argsort(self.before, kind="stable")
        self.places = self.before[by_character].astype(np.int64) * n + by_character
        self.step = np.empty(n, np.int64)
        self.step[by_character] = np.arange(n)
        self.last_same = np.full(n, -1)
        same = np.diff(self.before[by_character]) == 0
        self.last_same[by_character[1:][same]] = by_character[:-1][same]

    def codes(self, characters: np.ndarray) -> np.ndarray:
        """Own numbers of code points; -1 for those that no word has."""
        found = np.minimum(np.searchsorted(self.alphabet, characters), len(self.alphabet) - 1)
        return np.where(self.alphabet[found] == characters, found, -1)

    def extended(self, low: np.ndarray, high: np.ndarray, character: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank intervals after putting ``character`` in front; empty ones where no word has it there."""
        known = np.maximum(character, 0).astype(np.int64) * self.size
        low, high = np.searchsorted(self.places, known + low), np.searchsorted(self.places, known + high)
        return low, np.where(character < 0, low, high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """All characters in front of each interval: its row, the character, and the new interval."""
        letters = len(self.alphabet) - 1
        wide = high - low > letters
        row = np.repeat(np.flatnonzero(wide), letters)
        character = np.tile(np.arange(1, letters + 1), int(wide.sum()))
        start, end = self.extended(low[row], high[row], character)
        near, width = np.flatnonzero(~wide), (high - low)[~wide]
        few = np.repeat(near, width)
        at = low[few] + np.arange(len(few)) - np.repeat(np.cumsum(width) - width, width)
        once = (self.last_same[at] < low[few]) & (self.before[at] > 0)
        few, at = few[once], at[once]
        few_end = np.searchsorted(self.places, self.before[at].astype(np.int64) * self.size + high[few])
        row, character = np.concatenate([row, few]), np.concatenate([character, self.before[at]])
        start, end = np.concatenate([start, self.step[at]]), np.concatenate([end, few_end])
        found = end > start
        return row[found], character[found], start[found], end[found]


def near_words(index: SuffixIndex, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a position in ``words`` and a position in the index that are one error apart.

    The last ``exact`` characters of each word have to match; the error lies before them.
    """
    length = np.array([len(w) for w in words])
    text = index.codes(np.frombuffer("".join(words).encode("utf-32-le"), "<u4"))
    last = np.cumsum(length) - 1  # the k-th character from the end of word i is text[last[i] - k]
    word = np.arange(len(words))
    low, high = np.zeros(len(words), np.int64), np.full(len(words), index.first[1])
    # Words without an error so far, and those with one: word, characters used, interval.
    changed = [np.zeros(0, np.int64)] * 4
    found = []
    used = 0
    while len(word) or len(changed[0]):
        searching = used >= exact[word]
        if searching.any():
            w, lo, hi = word[searching], low[searching], high[searching]
            left = used < length[w]
            row, character, start, end = index.branches(lo, hi)
            replaced = left[row] & (character != text[last[w[row]] - np.minimum(used, length[w[row]] - 1)])
            # Each list holds words that have used the same number of characters.
            after = [np.concatenate(x) for x in zip((w[left], lo[left], hi[left]),
                                                    (w[row][replaced], start[replaced], end[replaced]))]
            changed = [np.concatenate([x, y]) for x, y in zip(changed, (w[row], np.full(len(row), used), start, end))]
            changed = [np.concatenate([x, y]) for x, y in
                       zip(changed, (after[0], np.full(len(after[0]), used + 1), after[1], after[2]))]
        # Changed words go on without another error; complete ones have to begin with a delimiter.
        w, at, lo, hi = changed
        complete = at == length[w]
        start, end = index.extended(lo[complete], hi[complete], np.zeros(int(complete.sum()), np.int64))
        hit = end > start
        found.append((w[complete][hit], index.word_before[start[hit]]))
        w, at, lo, hi = (x[~complete] for x in changed)
        lo, hi = index.extended(lo, hi, text[last[w] - at])
        alive = hi > lo
        changed = [w[alive], at[alive] + 1, lo[alive], hi[alive]]
        # The others go on with their next character.
        going = used < length[word]
        word, low, high = word[going], low[going], high[going]
        low, high = index.extended(low, high, text[last[word] - used])
        alive = high > low
        word, low, high = word[alive], low[alive], high[alive]
        used += 1
    pairs = np.unique(np.concatenate([w * index.words + v for w, v in found]))
    return pairs // index.words, pairs % index.words




def _exact(length: int, reversed_words: bool) -> int:
    """Length of the half that has to match: the right one in words, the left one in reversed words."""
    return length // 2 if reversed_words else length - length // 2


def _best_near(vocabulary: pd.DataFrame, searched: pd.DataFrame, reversed_words: bool) -> pd.DataFrame:
    """For each searched word with near ones in this shard: how many, and the most frequent of them."""
    columns = ["word", "n_near", "form", "form_n"]
    if vocabulary.empty or searched.empty:
        return pd.DataFrame(columns=columns)
    vocabulary = vocabulary.sort_values("word", ignore_index=True)
    known, counts = vocabulary["word"].to_numpy(), vocabulary["n"].to_numpy()
    turn = slice(None, None, -1 if reversed_words else 1)
    index = SuffixIndex([word[turn] for word in known])
    searched, parts = searched["word"].sort_values().to_numpy(), []
    for first in range(0, len(searched), SEARCHED_AT_ONCE):
        words = searched[first:first + SEARCHED_AT_ONCE]
        exact = np.array([_exact(len(word), reversed_words) for word in words])
        row, near = near_words(index, [word[turn] for word in words], exact)
        if not reversed_words:  # those with the same left half are found in the other direction
            new = np.array([not known[v].startswith(words[w][:len(words[w]) // 2]) for w, v in zip(row, near)], bool)
            row, near = row[new], near[new]
        best = np.lexsort((near, -counts[near], row))
        row, near = row[best], near[best]
        row, at, times = np.unique(row, return_index=True, return_counts=True)
        parts.append(pd.DataFrame({"word": words[row], "n_near": times, "form": known[near[at]], "form_n": counts[near[at]]}))
    return pd.concat(parts)


def _near(words: DataFrame, reversed_words: bool) -> DataFrame:
    """``word, n_near, form, form_n`` of each word and shard with near words, by one direction of the index."""
    # Words with the same exact half follow each other in the order of this key.
    keyed = words.withColumn("key", F.col("word") if reversed_words else F.reverse("word"))
    running = global_running(keyed.withColumn("size", F.length("word").cast("long") + 1), [F.col("key")], "size",
                             running_col="end")
    shards = stored(running.select("word", "n", "key", F.floor(F.col("end") / SHARD_CHARACTERS).alias("shard")), "spelling-shards")
    # One word per shard.
    firsts = shards.groupBy("shard").agg(F.min("key").alias("key")).orderBy("shard").collect()
    starts, numbers = [r["key"] for r in firsts], [r["shard"] for r in firsts]

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each word once for every shard where keys may begin with its exact half."""
        for batch in batches:
            rows = []
            for word, key in zip(batch["word"], batch["key"]):
                half = key[:_exact(len(key), reversed_words)]
                rows += [(word, numbers[k]) for k in range(max(bisect_right(starts, half) - 1, 0),
                                                           bisect_right(starts, half + "\U0010ffff"))]
            yield pd.DataFrame(rows, columns=["word", "shard"])

    searched = shards.select("word", "key").mapInPandas(routed, "word string, shard long")
    return (shards.select("word", "n", "shard").groupBy("shard").cogroup(searched.groupBy("shard"))
            .applyInPandas(lambda vocabulary, searched: _best_near(vocabulary, searched, reversed_words),
                           "word string, n_near long, form string, form_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for the words of ``forms`` (``word, form``); each round doubles the steps followed."""
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(links.join(further, "root", "left"), "spelling-roots")
        if longer.filter(F.col("next").isNotNull()).isEmpty():
            return links
        links = longer.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(occurrences: DataFrame, least_characters: int = LEAST_CHARACTERS,
                      least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each word in ``occurrences`` that is long and frequent enough.

    ``n`` counts the word's occurrences, ``n_near`` its near words, ``form_n`` the occurrences of
    its form.  ``form`` and ``form_n`` are NULL for a word that has none, which is its own root.
    Among equally frequent near words the first in code-point order counts.
    """
    words = stored(occurrences.filter(F.length("word") >= least_characters).groupBy("word")
                   .agg(F.count("*").alias("n")).filter(F.col("n") >= least_count), "spelling-words")
    near = _near(words, False).union(_near(words, True)).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
    led = F.col("best.n") <= -LEAST_RATIO * F.col("n")
    forms = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, F.col("best.form")).alias("form"),
        F.when(led, -F.col("best.n")).alias("form_n")), "spelling-forms")
    return (forms.join(_roots(forms.filter(F.col("form").isNotNull())), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(word_occurrences(read_table(spark, data_dir, "documents")))
