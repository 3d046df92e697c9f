"""Near-duplicate documents: an exact join on the Jaccard similarity of word n-grams.

A document is the set of its distinct runs of WORDS words, as 64-bit fingerprints.  Two
documents link when their sets' Jaccard similarity is at least SIMILARITY.

Candidates come from token-combination prefixes.  Tokens have one global order, rare ones
first, by their frequency in the whole corpus.  Of a set of n tokens, a similar document can
lack at most d, so it is enough to index a prefix of the order from which d deletions
cannot remove every signature.  Rare tokens are signatures by themselves; frequent ones,
which would bring unrelated documents together, count only in pairs.  Pairs are formed
within small hash classes, so the prefix grows a little and their number stays in
proportion to n.

The smaller of two similar sets has nearly all its tokens in common with the larger one.  So
it needs a much shorter prefix, and two sets meet only where the smaller one's short prefix
has the signature.  The tokens that come after a signature limit what two sets can have in
common; sets that only share a passage with many others fail there.  Every pair that is
reported has been verified on the full sets.

Equal sets are one class from the start, and copies are never paired with each other.  Only
the components are asked for.  So each class is first compared with a few neighbours, then with
elected members of the largest component around it, then with the few sets that share most
signatures with it.  Signature lists that still join several components are searched in full,
but only between components.  That finds every component without all pairs of a large group.

NULL, empty and blank texts have no tokens and link with nothing.  Repeated rows are equal
sets like any other.  Rows without a ``doc_id`` link like others, and get their component's least
id, or NULL if no row there has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.tables import broadcast_if_small, read_table, slices, stored

WORDS = 5
SIMILARITY = 75  # per cent
#: Frequencies are counted in this many hash buckets, a table of fixed size.
BUCKETS, SLICE = 1 << 20, 1 << 12
#: A token is frequent when its bucket holds this many times the mean, and FEW more.
FREQUENT, FEW = 2, 30
NEIGHBOURS = 3
#: Sets that are compared with one other in the same task.
PARTNERS = 500
POSTING = "signature long, set_id long, n int, left int, small boolean"

_RANDOM = np.random.default_rng(5)
_BYTE = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ODD = _RANDOM.integers(0, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_STEP = 1 << 16
_POWERS = np.cumprod(np.full(_STEP + 1, _ODD[0]), dtype=np.uint64)
_INVERSES = np.cumprod(np.full(_STEP + 1, np.uint64(pow(int(_ODD[0]), -1, 1 << 64))), dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[1]
    x = (x ^ (x >> np.uint64(29))) * _ODD[2]
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A fingerprint per word, A-Z in lower case; words end at white space only."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    blank = np.concatenate(([True], _BLANK[data], [True]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):  # in blocks of whole words, so that memory stays small for any text
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _STEP, "right")))
        base, size = starts[first], ends[last - 1] - starts[first]
        block = _BYTE[_LOWER[data[base:base + size]]]
        if size > _STEP:  # one very long word
            value = np.uint64(size)
            for at in range(0, int(size), _STEP):
                part = block[at:at + _STEP]
                value = _mixed(np.array([value + (part * _POWERS[:len(part)]).sum(dtype=np.uint64)]))[0]
            out[first] = value
        else:
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(block * _POWERS[:size], dtype=np.uint64)))
            a, b = starts[first:last] - base, ends[first:last] - base
            out[first:last] = _mixed((sums[b] - sums[a]) * _INVERSES[a])
        first = last
    return out


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct fingerprints of the runs of WORDS words; a shorter text is one run."""
    words = word_hashes(text or "")
    if len(words) == 0:
        return words
    width = min(WORDS, len(words))
    runs = np.full(len(words) - width + 1, np.uint64(width))
    for k in range(width):
        runs += words[k:len(words) - width + 1 + k] * _ODD[3 + k]
    return np.unique(_mixed(runs))


def least_overlap(n: int) -> int:
    """Fewest tokens that a set of ``n`` shares with any set similar to it."""
    return -(-SIMILARITY * n // 100)


def _bucket(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def signatures(tokens: np.ndarray, frequency: np.ndarray, frequent_from: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of a set such that similar sets, unless equal, share at least one.

    With each, how many tokens a set that shares it but no rarer one can have in common with
    this set, and whether this set has to be found by it when it is the smaller one.
    """
    n = len(tokens)
    as_larger = n - least_overlap(n) + 1  # deletions that must not be enough
    as_smaller = n - -(-2 * SIMILARITY * n // (100 + SIMILARITY)) + 1
    if 100 * n < SIMILARITY * (n + 1):  # one more token is too many, so only an equal set is similar
        return tokens[:0], np.zeros(0, np.int64), np.zeros(0, bool)
    count = frequency[_bucket(tokens)]
    order = np.lexsort((tokens, count))
    tokens, common = tokens[order], count[order] >= frequent_from
    singles = tokens[~common][:as_larger]
    place = np.arange(len(singles))
    found, left, small = [singles], [n - place], [place < as_smaller]
    rare, common_tokens = len(singles), tokens[common]
    if rare == as_larger:
        return singles, left[0], small[0]
    # The pair's smaller set decides the number of hash classes, so a set also covers smaller partners.
    for level in range(least_overlap(n).bit_length(), n.bit_length() + 1):
        classes = np.uint64(max(1, (1 << level >> 1) // 4))
        kind = _mixed(common_tokens) % classes
        _, first = np.unique(kind, return_index=True)
        repeat = np.ones(len(kind), bool)
        repeat[first] = False  # deleting all but one of a class removes its pairs
        repeats = np.flatnonzero(repeat)
        end = repeats[as_larger - rare - 1] + 1
        own_end = repeats[as_smaller - rare - 1] + 1 if level == n.bit_length() and as_smaller > rare else 0
        by_kind = np.lexsort((common_tokens[:end], kind[:end]))
        kinds, members, own = kind[by_kind], common_tokens[by_kind], by_kind < own_end
        for gap in range(1, len(members)):
            same = kinds[gap:] == kinds[:-gap]
            if not same.any():
                break
            found.append(_mixed(members[:-gap][same] * _ODD[3] + members[gap:][same] * _ODD[4] + np.uint64(level)))
            left.append(np.full(len(found[-1]), n - rare))
            small.append((own[:-gap] & own[gap:])[same])
    return np.concatenate(found), np.concatenate(left), np.concatenate(small)


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per row its set's size and fingerprint; at the end, the task's token frequencies in slices."""
    frequency = np.zeros(BUCKETS, np.uint32)
    for batch in slices(batches):
        sets = [shingles(text) for text in batch["text"]]
        if len(sets):
            frequency += np.bincount(_bucket(np.concatenate(sets)), minlength=BUCKETS).astype(np.uint32)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"], "n": [len(s) for s in sets], "set_id": [set_id(s) for s in sets],
                            "slice": -1, "frequency": None})
    used = [k for k in range(BUCKETS // SLICE) if frequency[k * SLICE:(k + 1) * SLICE].any()]
    yield pd.DataFrame({"doc_id": None, "text_key": 0, "n": None, "set_id": None, "slice": used,
                        "frequency": [frequency[k * SLICE:(k + 1) * SLICE].tobytes() for k in used]})


def set_id(tokens: np.ndarray) -> int:
    """A 64-bit fingerprint of a set."""
    return int(_mixed(np.array([_mixed(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))])).view(np.int64)[0])


def _added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of the slices that a task gets."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, data in zip(batch["slice"], batch["frequency"]):
            part = np.frombuffer(data, np.uint32)
            total[k] = total[k] + part if k in total else part.astype(np.int64)
    yield pd.DataFrame({"slice": list(total), "frequency": [x.astype(np.int64).tobytes() for x in total.values()]})


def _text_key() -> Column:
    """What tells rows without an id apart: their text.  It is 0 for all others."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.lit(0).cast("long")).alias("text_key")


def _texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, text``; of equal texts without an id only one is left."""
    rows = docs.select("doc_id", _text_key(), "text")
    return rows.filter("doc_id is not null").union(rows.filter("doc_id is null").dropDuplicates(["text_key"]))


def _postings(docs: DataFrame, shared: Broadcast, frequent_from: float) -> DataFrame:
    """``signature, set_id, n, left, small``; a task emits a set once, however many copies it reads."""
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: set[int] = set()
        for batch in slices(batches):
            found, owners, sizes = [], [], []
            for text in batch["text"]:
                tokens = shingles(text)
                if len(tokens) and (own := set_id(tokens)) not in done:
                    done.add(own)
                    found.append(signatures(tokens, shared.value, frequent_from))
                    owners.append(own)
                    sizes.append(len(tokens))
            lengths = [len(x) for x, _, _ in found]
            yield pd.DataFrame({"signature": np.concatenate([np.zeros(0, np.uint64), *(x for x, _, _ in found)]).view(np.int64),
                                "set_id": np.repeat(np.array(owners, np.int64), lengths),
                                "n": np.repeat(np.array(sizes, np.int32), lengths),
                                "left": np.concatenate([np.zeros(0, np.int64), *(x for _, x, _ in found)]),
                                "small": np.concatenate([np.zeros(0, bool), *(x for _, _, x in found)])})

    return docs.select("text").mapInPandas(emit, POSTING)


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``(a, b)`` of ``pairs`` whose sets are similar; each set is built from one document that has it.

    The text of ``a`` goes once to every PARTNERS of its partners, each of which goes there too.
    """
    counts = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS).alias("parts"))
    meetings = pairs.join(counts, "a").select("a", F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"), "b")
    needs = meetings.select("a", "part", "b").union(meetings.select("a", "part", "a").distinct()).toDF("a", "part", "set_id")
    needs = stored(needs.join(sets, "set_id").withColumnsRenamed({"doc_id": "of_doc", "text_key": "of_text"}), "meetings")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leader, first = None, np.zeros(0, np.uint64)
        for batch in batches:
            similar = []
            for a, set_, text in zip(batch["a"], batch["set_id"], batch["text"]):
                tokens = shingles(text)
                if set_id(tokens) != set_:  # another text under the same doc_id
                    similar.append(False)
                elif a == set_:
                    leader, first = a, tokens
                    similar.append(False)
                else:
                    common = len(np.intersect1d(first, tokens, assume_unique=True))
                    similar.append(a == leader and 100 * common >= SIMILARITY * (len(first) + len(tokens) - common))
            yield batch.loc[similar, ["a", "set_id"]].set_axis(["a", "b"], axis=1)

    own = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text"))
    texts = _texts(docs).join(broadcast_if_small(needs), own)
    return (texts.select("a", "part", (F.col("a") != F.col("set_id")).alias("partner"), "set_id", "text")
            .repartition("a", "part").sortWithinPartitions("a", "part", "partner")
            .select("a", "set_id", "text").mapInPandas(compare, "a long, b long"))


def _possible(smaller: str, larger: str) -> Column:
    """Whether two sets can be similar by their sizes and by what is left from their shared signature on."""
    return F.expr(f"{100 + SIMILARITY} * least({smaller}.left, {larger}.left) >= {SIMILARITY} * ({smaller}.n + {larger}.n)")


def _likeliest(shared: DataFrame) -> DataFrame:
    """Of the pairs ``a, b, count``, those of each ``b`` with the NEIGHBOURS highest counts."""
    best = shared.groupBy("b").agg(F.sort_array(F.collect_list(F.struct("count", "a")), False).alias("found"))
    return best.select(F.explode(F.slice("found", 1, NEIGHBOURS)).alias("f"), "b").select("f.a", "b", "f.count")


def _neighbour_pairs(lists: DataFrame) -> DataFrame:
    """Each set with the next smaller one of each list, and the number of lists in which they are neighbours."""
    return (lists.withColumn("own", F.struct("n", "left")).filter(F.col("before.set_id") != F.col("set_id"))
            .filter(_possible("before", "own")).groupBy(F.col("set_id").alias("b"), F.col("before.set_id").alias("a")).count())


def _split_lists(lists: DataFrame, links: DataFrame) -> DataFrame:
    """The signature lists whose sets ``links`` do not join yet, with each set's component and the list's largest one.

    Sets for which no other one in the list is possible leave it.
    """
    degrees = links.select("a").union(links.select("b")).groupBy(F.col("a").alias("set_id")).agg(F.count("*").alias("links"))
    components = stored(connected_components(links).toDF("set_id", "component").join(degrees, "set_id"), "components")
    placed = (lists.select("signature", "set_id", "n", "left", "small").join(broadcast_if_small(components), "set_id", "left")
              .withColumns({"component": F.coalesce("component", "set_id"), "links": F.coalesce("links", F.lit(0))}))
    some = placed.groupBy("signature").agg(F.min(F.when(F.col("small"), F.col("n"))).alias("n"),
                                           F.max(F.when(F.col("small"), F.col("left"))).alias("left"),
                                           F.min("component").alias("low"), F.max("component").alias("high"))
    some = stored(some.filter("low != high and n is not null").select("signature", F.struct("n", "left").alias("best")), "split-lists")
    placed = (placed.withColumn("own", F.struct("n", "left")).join(broadcast_if_small(some), "signature")
              .filter(F.col("small") | _possible("best", "own")).drop("own", "best").distinct())
    placed = stored(placed, "split-lists")
    sizes = placed.groupBy("signature", "component").agg(F.count("*").alias("members"))
    largest = (sizes.groupBy("signature").agg(F.max_by("component", F.struct("members", "component")).alias("largest"),
                                              F.count("*").alias("components")).filter("components > 1").drop("components"))
    return stored(placed.join(largest, "signature"), "split-lists")


def _elected_pairs(split: DataFrame, rank: Column) -> DataFrame:
    """Each set outside the largest component of a list with the first one inside, by the lists in which it is first."""
    elected = (split.filter("small and component = largest").groupBy("signature")
               .agg(F.min_by(F.struct("set_id", "n", "left"), rank).alias("e")))
    return (split.filter("component != largest").withColumn("own", F.struct("n", "left")).join(elected, "signature")
            .filter(_possible("e", "own")).groupBy(F.col("set_id").alias("b"), F.col("e.set_id").alias("a")).count()
            .groupBy("b").agg(F.max_by("a", "count").alias("a"), F.max("count").alias("count")))


def _remaining_pairs(split: DataFrame) -> DataFrame:
    """All possible pairs of a list in different components, and the number of such lists."""
    apart = F.expr("l.signature = r.signature and l.component != r.component and (l.n < r.n or l.n = r.n and l.set_id < r.set_id)")
    return (split.filter("small").alias("l").join(split.alias("r"), apart & _possible("l", "r"))
            .groupBy(F.col("l.set_id").alias("a"), F.col("r.set_id").alias("b")).count())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id``."""
    summary = stored(docs.select("doc_id", _text_key(), "text").mapInPandas(
        _summaries, "doc_id long, text_key long, n long, set_id long, slice int, frequency binary"), "shingle-summaries")
    rows = summary.filter("slice < 0").select("doc_id", "text_key", "n", "set_id")
    slices = (summary.filter("slice >= 0").select("slice", "frequency").repartition("slice")
              .mapInPandas(_added, "slice int, frequency binary").collect())  # BUCKETS numbers in all
    frequency = np.zeros(BUCKETS, np.int64)
    for k, data in slices:
        frequency[k * SLICE:(k + 1) * SLICE] = np.frombuffer(data, np.int64)

    sets = stored(rows.filter("n > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.when(F.col("doc_id").isNull(), F.col("text_key"))).alias("text_key"))
        .withColumn("text_key", F.when(F.col("doc_id").isNull(), F.col("text_key")).otherwise(0)), "shingle-sets")
    smaller = Window.partitionBy("signature").orderBy("n", "set_id").rowsBetween(Window.unboundedPreceding, -1)
    larger = Window.partitionBy("signature").orderBy("n", "set_id")
    before = F.last(F.when(F.col("small"), F.struct("set_id", "n", "left")), ignorenulls=True).over(smaller)
    shared = docs.sparkSession.sparkContext.broadcast(frequency)  # BUCKETS numbers
    frequent_from = FREQUENT * float(frequency.mean()) + FEW
    lists = stored(_postings(docs, shared, frequent_from).withColumns({"before": before, "after": F.lead("set_id").over(larger)})
                   .filter("before is not null or small and after is not null").drop("after"), "signature-lists")
    shared.destroy()
    links, split = None, lists
    for candidates in (
            lambda lists: _likeliest(_neighbour_pairs(lists)),
            lambda split: _elected_pairs(split, F.struct("n", "set_id")),  # with the smallest one most others are possible
            lambda split: _elected_pairs(split, F.struct(-F.col("links"), "set_id")),  # many copies may come from it
            lambda split: _likeliest(_remaining_pairs(split)),
            _remaining_pairs):
        if links is not None:
            split = _split_lists(split, links)
            if split.isEmpty():
                break
        found = stored(_verified(stored(candidates(split).select("a", "b"), "pairs"), docs, sets), "links")
        links = found if links is None else links.union(found)

    members = (sets.join(connected_components(links).toDF("set_id", "component"), "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    least = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (rows.join(members.join(least, "component").select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, the one with the least id; rows without an id stay."""
    stays = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays")
    dropped = near_duplicates(docs).filter("doc_id is not null").groupBy("doc_id").agg(stays).filter("not stays")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
