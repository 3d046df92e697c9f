"""Document quality: histogram gradient-boosted trees over statistics of the text.

Each document is reduced to a few statistics: length, kinds of characters, repetition of
words and lines, shape of lines.  The trees are fitted on a sample of at most TRAINING_ROWS
labelled documents, with statistics in BINS quantile bins.  All trees are complete and lie
in three arrays, so a batch is scored by walking all its rows down a tree at once.

NULL and empty texts have statistics of zero and get a score like any other.  Without any
usable label every score is 0.5.  The label, language, source and id never enter a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.labelled import fold, training_rows
from shelfwise.llm.ngram_join import word_hashes
from shelfwise.llm.tables import read_table, stored

TRAINING_ROWS = 40_000
TREES, DEPTH, RATE, BINS, L2 = 120, 4, 0.1, 64, 1.0
FOLDS, HELD_OUT = 3, 1

_KINDS = ("lower", "upper", "digit", "blank", "line_end", "sentence", "comma", "exclamation", "other", "beyond_ascii")
_KIND = np.full(256, _KINDS.index("other"), np.uint8)
for _kind, _characters in (("lower", "abcdefghijklmnopqrstuvwxyz"), ("upper", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                           ("digit", "0123456789"), ("blank", " \t\r\f\v"), ("line_end", "\n"), ("sentence", ".?"),
                           ("comma", ",;:"), ("exclamation", "!")):
    _KIND[[ord(c) for c in _characters]] = _KINDS.index(_kind)
_KIND[128:] = _KINDS.index("beyond_ascii")


def statistics(text: str | None) -> list[float]:
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) == 0:
        return [0.0] * (len(_KINDS) + 9)
    shares = np.bincount(data, minlength=256) / len(data)
    words, lines = word_hashes(text), [line for line in text.split("\n") if line]
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    present = shares[shares > 0]
    return [*np.bincount(_KIND, shares, len(_KINDS)), np.log1p(len(data)), np.log1p(len(words)), len(data) / n_words,
            len(np.unique(words)) / n_words, len(np.unique(words[1:] * np.uint64(3) + words[:-1])) / n_words,
            len(set(lines)) / n_lines, len(data) / n_lines, sum(line[-1] in ".?!" for line in lines) / n_lines,
            float(-(present * np.log2(present)).sum())]


def _binned(rows: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, rows[:, k]) for k, e in enumerate(edges)], 1)


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> dict:
    """Boosted trees for the logistic loss; node i has children 2i + 1 and 2i + 2."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    bins, width = _binned(rows, edges), rows.shape[1]
    columns = bins + np.arange(width) * BINS
    feature = np.zeros((TREES, 2 ** DEPTH - 1), np.int64)
    least = np.full((TREES, 2 ** DEPTH - 1), BINS)  # a bin from which rows go right; BINS: none do
    value = np.zeros((TREES, 2 ** DEPTH))
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    margin = np.full(len(labels), base)
    for t in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = chance - labels, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(DEPTH):
            cells = (node[:, None] * (width * BINS) + columns).ravel()
            left_g, left_h = (np.bincount(cells, np.repeat(w, width), 2 ** level * width * BINS)
                              .reshape(-1, width, BINS).cumsum(2) for w in (slope, curve))
            all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
            gain = (left_g ** 2 / (left_h + L2) + (all_g - left_g) ** 2 / (all_h - left_h + L2)
                    - all_g ** 2 / (all_h + L2))
            gain[(left_h < 1) | (all_h - left_h < 1)] = 0
            best = gain.reshape(len(gain), -1).argmax(1)
            useful = gain.reshape(len(gain), -1).max(1) > 1e-6
            at = slice(2 ** level - 1, 2 ** (level + 1) - 1)
            feature[t, at], least[t, at] = best // BINS, np.where(useful, best % BINS + 1, BINS)
            own = 2 ** level - 1 + node
            node = 2 * node + (bins[np.arange(len(bins)), feature[t, own]] >= least[t, own])
        g, h = (np.bincount(node, w, 2 ** DEPTH) for w in (slope, curve))
        value[t] = -RATE * g / (h + L2)
        margin += value[t, node]
    return {"edges": edges, "feature": feature, "least": least, "value": value, "base": base}


def tree_scores(model: dict, rows: np.ndarray) -> np.ndarray:
    """Chance of label 1 for each row."""
    bins, at = _binned(rows, model["edges"]), np.arange(len(rows))
    margin = np.full(len(rows), model["base"])
    for feature, least, value in zip(model["feature"], model["least"], model["value"]):
        node = np.zeros(len(rows), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (bins[at, feature[node]] >= least[node])
        margin += value[node - len(feature)]
    return 1 / (1 + np.exp(-margin))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "statistics": [statistics(t) for t in batch["text"]]})

    measured = stored(docs.select("doc_id", "text").mapInPandas(measure, "doc_id long, statistics array<double>"),
                      "text-statistics")
    held_out = fold(FOLDS) == HELD_OUT
    sample = measured.join(F.broadcast(training_rows(labels, "quality", held_out, TRAINING_ROWS)), "doc_id")
    rows = sample.dropDuplicates(["doc_id"]).select("statistics", "label").toPandas()
    model = fit_trees(np.stack(rows["statistics"]), rows["label"].to_numpy(float)) if len(rows) else None

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["score"] = tree_scores(model, np.stack(batch["statistics"])) if model and len(batch) else 0.5
            yield batch[["doc_id", "score"]]

    return (measured.mapInPandas(score, "doc_id long, score double")
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from ``labels.quality``."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
