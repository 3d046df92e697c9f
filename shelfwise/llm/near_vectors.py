"""Near-duplicate vectors by NN-descent.

The neighbour graph starts from sorted random projections: vectors that fall on the same side
of random planes lie together, and each is compared with a block around it.  More vectors need
more planes, which part more pairs, so the number of projections grows with the planes.  Rounds
of NN-descent follow: the neighbours of a vector, and those that have it as neighbour, are
compared with each other, and everyone keeps the nearest found.  They end when hardly any new
edge of at least SIMILARITY turns up.

Edges of at least SIMILARITY join vectors into components.  A short neighbour list that is
full of such edges may hide more of them.  Lists are therefore enlarged to the whole component,
whose members are compared block by block; only the number of links leaves a block, not
the pairs.

At the end, the recall is audited in two ways.  For AUDITED vectors all links are found by brute
force; each vector counts the same, however many links it has.  Where links are rare, such a
sample holds next to none.  So the search also runs over PROBES invented vectors, each just
similar enough to one given vector, and it is known which of them it should find.  They never
join components.  While either recall is less than RECALL, new projections and further rounds
are added to the graph.

Cosines are in double precision.  Vectors that are NULL, empty, zero or have NULL or non-finite
components link with nothing, nor do vectors of different lengths.  Equal vectors are compared
once and count as often as they occur.  Of rows that repeat a ``vec_id`` one vector is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import acos, ceil, log, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.tables import read_table, stored

SIMILARITY = 0.9
NEIGHBOURS, BLOCK = 8, 256
#: Least number of projections; the neighbour lists start from these.
PROJECTIONS = 6
#: Rounds go on while more than this share of the edges of at least SIMILARITY is new.
CHANGED = 0.01
AUDITED, PROBES, RECALL = 200, 1000, 0.98
EDGES = "u long, v long, cosine double"


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # keeps squares of very large or small values in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct usable vectors: ``vec_id`` (the least), ``copies``, ``embedding``."""
    fine = "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    one = vectors.filter(F.col("vec_id").isNotNull()).filter(fine).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return one.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))


def _nearest(ids: np.ndarray, rows: np.ndarray, most: int) -> pd.DataFrame:
    """The ``most`` nearest others of each row."""
    cosine = rows @ rows.T
    np.fill_diagonal(cosine, -2)
    most = min(most, len(ids) - 1)
    near = np.argpartition(-cosine, most - 1, 1)[:, :most] if most else np.zeros((len(ids), 0), int)
    return pd.DataFrame({"u": np.repeat(ids, most), "v": ids[near].ravel(), "cosine": np.take_along_axis(cosine, near, 1).ravel()})


def _same_length(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    lengths = batch["embedding"].map(len)
    return (part for _, part in batch.groupby(lengths, sort=True)) if lengths.nunique() > 1 else iter([batch])


def _projected(vectors: DataFrame, planes: int, seed: int) -> DataFrame:
    """Neighbours within blocks of the order that random planes and a random direction give."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _same_length(batch) if len(batch) else ():
                rows = _unit(part["embedding"])
                sides = rows @ np.random.default_rng([seed, rows.shape[1]]).standard_normal((rows.shape[1], planes + 1))
                part = part.assign(side=(sides[:, 1:] > 0) @ (1 << np.arange(planes, dtype=np.int64)), at=sides[:, 0])
                yield part[["vec_id", "embedding", "side", "at"]]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"vec_id": np.zeros(0, np.int64), "embedding": []})  # other types would round large ids
        for batch in batches:
            held = pd.concat([held, batch[["vec_id", "embedding"]]], ignore_index=True)
            while len(held) >= BLOCK:
                yield from block(held[:BLOCK])
                held = held[BLOCK // 2:]  # half of a block is in the next one too
        yield from block(held)

    def block(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for part in _same_length(rows) if len(rows) > 1 else ():
            yield _nearest(part["vec_id"].to_numpy(np.int64), _unit(part["embedding"]), NEIGHBOURS)

    placed = vectors.select("vec_id", "embedding").mapInPandas(
        place, "vec_id long, embedding array<double>, side long, at double")
    return (placed.repartitionByRange(F.size("embedding").alias("length"), "side", "at")
            .sortWithinPartitions(F.size("embedding"), "side", "at", "vec_id").mapInPandas(compare, EDGES))


def _best(edges: DataFrame) -> DataFrame:
    """The nearest NEIGHBOURS of each vector."""
    lists = edges.filter("u != v").distinct().groupBy("u").agg(F.collect_list(F.struct("cosine", "v")).alias("found"))
    return (lists.select("u", F.explode(F.slice(F.sort_array("found", False), 1, NEIGHBOURS)).alias("near"))
            .select("u", "near.v", "near.cosine"))


def _descended(graph: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compares everyone's neighbours, in both directions, with each other."""
    around = graph.select(F.col("u").alias("centre"), F.col("v").alias("vec_id")).union(graph.select("v", "u")).distinct()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        found, size = [], 0
        for _, group in groupby(rows, key=lambda row: row[0]):
            members = []
            for member in group:
                members.append(member)
                if len(members) == BLOCK:  # a vector that very many have as neighbour
                    found.append(nearest(members))
                    members = members[BLOCK // 2:]
            found.append(nearest(members))
            size += len(found[-1])
            if size > 20_000:
                yield pd.concat(found)
                found, size = [], 0
        if found:
            yield pd.concat(found)

    def nearest(members: list[tuple]) -> pd.DataFrame:
        return _nearest(np.array([m[1] for m in members]), _unit([m[2] for m in members]), 2)

    return (around.join(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")), "vec_id")
            .select("centre", "vec_id", "embedding").repartition("centre").sortWithinPartitions("centre", "vec_id")
            .mapInPandas(compare, EDGES))


def projections_needed(planes: int) -> int:
    """Projections after which a pair at SIMILARITY has been on the same side of all planes with chance RECALL."""
    together = (1 - acos(SIMILARITY) / pi) ** planes
    return max(PROJECTIONS, ceil(log(1 - RECALL) / log(1 - together)))


def _probes(vectors: DataFrame, count: int) -> DataFrame:
    """``vec_id, embedding, origin``: invented vectors, each just similar enough to the vector ``origin``."""
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(min(PROBES, count // 10)).select("vec_id", "embedding").toPandas()
    rng, rows = np.random.default_rng(0), []
    cosine = SIMILARITY + 1e-4  # stays similar when rounded to single precision
    for origin, unit in ((k, _unit(pd.Series([v]))[0]) for k, v in zip(sample["vec_id"], sample["embedding"])):
        aside = rng.standard_normal(len(unit))
        aside -= aside @ unit * unit
        if len(unit) > 1:  # numbers have no direction aside
            aside /= np.linalg.norm(aside)
        probe = cosine * unit + (1 - cosine ** 2) ** 0.5 * aside
        rows.append((int(rng.integers(-1 << 63, (1 << 63) - 1)), probe.tolist(), int(origin)))
    probes = vectors.sparkSession.createDataFrame(rows, "vec_id long, embedding array<double>, origin long")
    probes = probes.withColumn("embedding", F.col("embedding").cast(vectors.schema["embedding"].dataType))
    return stored(probes.join(vectors.select("vec_id"), "vec_id", "left_anti"), "probes")


def _missed_probes(probes: DataFrame, links: DataFrame, components: DataFrame) -> float:
    """Share of ``probes`` without a link into the component of their origin."""
    place = components.toDF("v", "component")
    origins = (F.broadcast(probes.select("vec_id", F.col("origin").alias("v"))).join(place, "v", "left")
               .select("vec_id", F.coalesce("component", "v").alias("own")))
    ends = links.select("u", "v").union(links.select("v", "u")).toDF("vec_id", "v").join(F.broadcast(probes.select("vec_id")), "vec_id")
    found = (ends.join(place, "v", "left").select("vec_id", F.coalesce("component", "v").alias("other"))
             .join(origins, "vec_id").filter("own = other").select("vec_id").distinct().count())
    return 1 - found / total if (total := probes.count()) else 0.0


def _missed_share(vectors: DataFrame, components: DataFrame) -> float:
    """Share of a vector's true links that lie between components, on average over those of AUDITED vectors that have any."""
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(AUDITED).select("vec_id", "embedding").toPandas()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _same_length(batch) if len(batch) else ():
                same = sample[sample["embedding"].map(len) == len(part["embedding"].iloc[0])]
                if len(same):
                    hits = np.nonzero(_unit(part["embedding"]) @ _unit(same["embedding"]).T >= SIMILARITY)
                    yield pd.DataFrame({"u": part["vec_id"].to_numpy()[hits[0]], "v": same["vec_id"].to_numpy()[hits[1]]})

    place = vectors.select("vec_id").join(components.toDF("vec_id", "component"), "vec_id", "left").select(
        "vec_id", F.coalesce("component", "vec_id").alias("component"))
    true = vectors.select("vec_id", "embedding").mapInPandas(search, "u long, v long").filter("u != v")
    share = (true.join(place.toDF("u", "one"), "u").join(place.toDF("v", "other"), "v")
             .groupBy("v").agg(F.avg(F.expr("double(one != other)")).alias("missed")).agg(F.avg("missed")).first()[0])
    return share or 0.0


def _link_counts(vectors: DataFrame, components: DataFrame) -> DataFrame:
    """``vec_id, linked``: copies of other vectors within reach, all members of a component compared in blocks."""
    members = stored(components.toDF("vec_id", "component").join(vectors, "vec_id"), "component-members")
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    met = own.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "vec_id", "copies", "embedding")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for (_, low, high), group in groupby(rows, key=lambda row: row[:3]):
            group = list(group)
            side, copies = np.array([r[3] for r in group]), np.array([r[5] for r in group])
            unit = _unit([r[6] for r in group])
            near = (unit @ unit.T >= SIMILARITY) & ((side[:, None] != side) | (low == high))
            np.fill_diagonal(near, False)
            yield pd.DataFrame({"vec_id": [r[4] for r in group], "linked": near @ copies})

    return (met.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
            .mapInPandas(count, "vec_id long, linked long").groupBy("vec_id").agg(F.sum("linked").alias("linked")))


def near_duplicate_vectors(rows: DataFrame) -> DataFrame:
    """One row per row of ``rows`` (``vec_id, embedding``): ``vec_id, n_links, component_id, kept``."""
    vectors = stored(usable(rows), "vectors")
    count = vectors.count()
    planes = max(1, (count // BLOCK).bit_length())
    probes = _probes(vectors, count)
    searched = stored(vectors.select("vec_id", "embedding").union(probes.select("vec_id", "embedding")), "vectors")
    is_near = F.col("cosine") >= SIMILARITY
    graph, links, seed = None, None, 0
    while True:
        for k in range(projections_needed(planes)):
            found = _projected(searched, planes, seed)
            found = found if k < PROJECTIONS else found.filter(is_near)  # the first ones fill the lists
            graph, seed = (found if graph is None else graph.union(found)), seed + 1
        graph = stored(graph, "neighbours")
        near = graph.filter(is_near).select("u", "v")
        links = near if links is None else links.union(near)
        graph = stored(_best(graph), "neighbours")
        while True:
            found = stored(_descended(graph, searched), "neighbours")
            links = links.union(found.filter(is_near).select("u", "v"))
            before, graph = graph, stored(_best(graph.union(found)), "neighbours")
            near = graph.filter(is_near)
            if near.join(before.select("u", "v"), ["u", "v"], "left_anti").count() <= CHANGED * near.count():
                break
        invented = F.broadcast(probes.select("vec_id"))
        given = links.join(invented, F.col("u") == F.col("vec_id"), "left_anti").join(invented, F.col("v") == F.col("vec_id"), "left_anti")
        components = stored(connected_components(given), "components")
        if max(_missed_share(vectors, components), _missed_probes(probes, links, components)) <= 1 - RECALL:
            break
    counts = _link_counts(vectors, components)
    result = (vectors.select(F.col("vec_id").alias("first"), "copies", "embedding")
              .join(components.toDF("first", "component"), "first", "left").join(counts.withColumnRenamed("vec_id", "first"), "first", "left")
              .select("embedding", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "first").alias("component_id")))
    one = rows.filter(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    placed = one.join(result, "embedding").select("vec_id", "n_links", "component_id")
    return (rows.select("vec_id").join(placed, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal vectors."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
