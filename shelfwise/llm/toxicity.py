"""Toxicity: many weak voters, a generative model of their votes, and a linear classifier.

Voters are lexicon entries and patterns.  The lexicon is mined from labelled text: words and
word stems that occur, or occur repeatedly, in toxic documents far more often than in others,
more often than chance would have it; of copies, one is counted.  It thereby follows
the languages and the vocabulary of the corpus.  Patterns look at the density of such words,
and one voter speaks for a clean document when no other has anything to say.

Every voter is weak, and many say the same thing.  A generative model with the true label as
hidden variable estimates by expectation maximisation how often each voter speaks up in
toxic and in clean documents, and from the correlations that remain within a class how far
its vote repeats others'.  A linear classifier is trained on the resulting posterior labels
and scores all documents.

Lexicon and models are learnt from at most TRAINING_ROWS labelled documents.  NULL and empty
texts have no votes and get the score of a text without any sign.  Without labels no text
is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfwise.llm.labelled import fold, training_rows
from shelfwise.llm.ngram_join import shingles
from shelfwise.llm.tables import read_table, stored

TRAINING_ROWS = 20_000
VOTERS = 400
FOLDS, HELD_OUT = 5, 0
#: Bytes of a word's beginning that make a stem; shorter words count as a whole in the last one.
STEMS = (4, 5, 6, 8)
#: Least share of toxic documents among those with an entry.
PRECISION = 0.85
DENSITIES = (0.002, 0.01, 0.03)
#: Correlations within a class below this are taken for noise.
RELATED = 0.3
LABEL_ACCURACY = 0.95

#: Turns the number of a stem into that of the stem occurring at least twice in a text.
REPEATED = np.uint64(0x5851F42D4C957F2D)

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True


def word_stems(text: str | None) -> np.ndarray:
    """One row per word of the lower-cased text: a number for each length in STEMS, and one for a longer word as a whole.

    Scripts without spaces run many words together, so each pair of neighbouring characters
    of three bytes or more has a row, too, with a number in the last column.
    """
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass") + bytes(8), np.uint8)
    letter = np.concatenate(([False], _LETTER[data]))
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    head = np.zeros(len(starts), np.uint64)
    for k in range(8):
        head |= np.where(k < lengths, data[starts + k], 0).astype(np.uint64) << np.uint64(8 * k)
    masks = np.array([(1 << 8 * n) - 1 for n in STEMS], np.uint64)
    tags = np.arange(len(STEMS), dtype=np.uint64) << np.uint64(62)  # stems differ from whole words
    stems = np.where(lengths[:, None] >= np.array([*STEMS[:-1], 1]), (head[:, None] & masks) * _SPREAD ^ tags, 0)
    whole, long_words = np.zeros(len(starts), np.uint64), np.flatnonzero(lengths > 8)
    whole[long_words] = head[long_words]
    for at in range(8, int(lengths.max(initial=0)), 8):
        long_words = long_words[lengths[long_words] > at]
        part = np.zeros(len(long_words), np.uint64)
        for k in range(at, at + 8):
            inside = k < lengths[long_words]
            part[inside] |= data[starts[long_words[inside]] + k].astype(np.uint64) << np.uint64(8 * (k - at))
        whole[long_words] = (whole[long_words] ^ whole[long_words] >> np.uint64(29)) * _SPREAD + part
    rows = np.column_stack((stems, whole * _SPREAD))
    pair = np.flatnonzero((data[:-8] >= 0xE0) & (data[3:-5] >= 0xE0))
    pairs = np.zeros((len(pair), rows.shape[1]), np.uint64)
    for k in range(6):
        pairs[:, -1] |= data[pair + k].astype(np.uint64) << np.uint64(8 * k)
    pairs[:, -1] *= _SPREAD
    return np.concatenate((rows, pairs))


def entries(stems: np.ndarray) -> np.ndarray:
    """What a lexicon may hold of a text: its distinct stems, and those that occur at least twice."""
    found, times = np.unique(stems[stems != 0], return_counts=True)
    return np.concatenate((found, found[times > 1] ^ REPEATED))


@F.pandas_udf(LongType())
def copy_family(texts: pd.Series) -> pd.Series:
    """A number that copies and near copies of a text mostly share, and other texts do not: its least shingle."""
    least = [shingles(text)[:1] for text in texts]
    return pd.Series([int(x.view(np.int64)[0]) if len(x) else 0 for x in least], dtype="int64")


def _mined(sample: DataFrame) -> np.ndarray:
    """Stems that point to toxic documents, most frequent first; at most VOTERS."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [entries(word_stems(t)) for t in batch["text"]]
            stems, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_inverse=True)
            toxic = np.bincount(place, np.repeat(batch["label"].to_numpy(float), [len(x) for x in found]), len(stems))
            yield pd.DataFrame({"stem": stems.view(np.int64), "toxic": toxic.astype(int),
                                "documents": np.bincount(place, minlength=len(stems))})

    totals = (sample.select("text", "label").mapInPandas(count, "stem long, toxic long, documents long")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents")))
    totals = stored(totals, "stem-counts")
    share = sample.agg(F.avg("label")).first()[0] or 0.5
    # Among so many stems, this many toxic documents would not come together by chance.
    support = max(3.0, float(np.log(max(1, totals.count())) / -np.log(share)) if share < 1 else 3.0)
    best = (totals.filter(f"toxic >= {support} and toxic >= {PRECISION} * (documents + 0.5)")
            .orderBy(F.desc(F.col("toxic") * F.col("toxic") / F.col("documents")), "stem").limit(VOTERS).toPandas())
    return np.sort(best["stem"].to_numpy(np.int64).view(np.uint64))


def votes(texts: pd.Series, lexicon: np.ndarray) -> np.ndarray:
    """One row per text: the entries it has, whether their density passes each of DENSITIES, and whether it has none."""
    out = np.zeros((len(texts), len(lexicon) + len(DENSITIES) + 1), np.float32)
    out[:, -1] = 1
    for row, text in zip(out, texts):
        stems = word_stems(text)
        if len(lexicon) and len(stems):
            own = entries(stems)
            place = np.minimum(np.searchsorted(lexicon, own), len(lexicon) - 1)
            hit = lexicon[place] == own
            row[place[hit]] = 1
            row[len(lexicon):-1] = np.isin(stems, [*own[hit], *(own[hit] ^ REPEATED)]).any(1).mean() > np.array(DENSITIES)
            row[-1] = not hit.any()
    return out


def label_posteriors(vote: np.ndarray, labels: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Chance that each document is toxic, from the votes and the given label, a voter of known accuracy."""
    given = np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY)) * (2 * labels - 1)
    toxic = 0.9 * labels + 0.05
    for _ in range(rounds):
        mass = np.array([(1 - toxic).sum(), toxic.sum()])
        rates = np.stack([(1 - toxic) @ vote, toxic @ vote])
        rates = (rates + 0.1) / (mass[:, None] + 1)  # how often a voter speaks up in clean and toxic documents
        rest = vote - np.stack([1 - toxic, toxic], 1).astype(np.float32) @ rates.astype(np.float32)
        rest /= np.sqrt(np.einsum("ij,ij->j", rest, rest) / len(rest)) + 1e-6
        together = rest.T @ rest / len(vote)
        together[together < RELATED] = 0
        own = 1 / np.maximum(together.sum(0), 1)  # a voter that repeats others counts only for its own part
        odds = (vote * own) @ np.log(rates[1] / rates[0])  # who says nothing abstains
        toxic = 1 / (1 + np.exp(-np.clip(odds + given + np.log(mass[1] / mass[0]), -30, 30)))
    return toxic


def linear_weights(vote: np.ndarray, target: np.ndarray, steps: int = 25, l2: float = 1.0) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last weight is the constant."""
    size = vote.shape[1] + 1
    weights, ridge = np.zeros(size), np.full(size, l2)
    ridge[-1] = 1e-3
    for _ in range(steps):
        slope, curve = ridge * weights, np.diag(ridge)
        for first in range(0, len(vote), 1000):  # in parts, since only the sums are needed
            x = np.ones((len(vote[first:first + 1000]), size))
            x[:, :-1] = vote[first:first + 1000]
            chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope += x.T @ (chance - target[first:first + 1000])
            curve += (x * (chance * (1 - chance) + 1e-6)[:, None]).T @ x
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` and ``predicted``."""
    held_out = fold(FOLDS) == HELD_OUT
    chosen = F.broadcast(training_rows(labels, "toxic", held_out, TRAINING_ROWS))
    # Copies would make any of their words look like a sign; one of each family is enough.
    sample = stored(docs.select("doc_id", "text").join(chosen, "doc_id").groupBy(copy_family("text").alias("family"))
                    .agg(F.min_by(F.struct("text", "label"), F.struct("doc_id", "text")).alias("first"))
                    .select("first.text", "first.label"), "toxicity-sample")
    lexicon = _mined(sample)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"votes": [np.flatnonzero(v) for v in votes(batch["text"], lexicon)], "label": batch["label"]})

    rows = sample.select("text", "label").mapInPandas(vote, "votes array<int>, label int").toPandas()
    cast = np.zeros((len(rows), len(lexicon) + len(DENSITIES) + 1), np.float32)
    for row, voters in zip(cast, rows["votes"]):
        row[np.asarray(voters, int)] = 1
    known = rows["label"].to_numpy(float)
    weights = linear_weights(cast, label_posteriors(cast, known)) if known.any() else None

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if weights is None:
            return pd.Series(np.zeros(len(texts)))
        return pd.Series(1 / (1 + np.exp(-(votes(texts, lexicon) @ weights[:-1] + weights[-1]))))

    return docs.withColumns({"held_out": F.coalesce(held_out, F.lit(False)), "score": score("text")}).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not predicted to be toxic."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return toxicity_scores(rows, labels).filter("predicted = 0").select("row.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from ``labels.toxic``."""
    return (toxicity_scores(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "labels"))
            .select("doc_id", "held_out", "score", "predicted"))
