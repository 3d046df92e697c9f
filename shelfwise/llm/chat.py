"""Formatting conversations for training, with repair of illegal turn orders at least cost.

A legal conversation may begin with a system turn; then user and assistant alternate,
starting with the user.  A turn that does not fit is merged into the turn before it, gets
another role, or has an empty turn put before it.  Each repair has a cost, and dynamic
programming over the automaton of legal turns picks the cheapest repairs for the whole
conversation.

A conversation of any length is spread over tasks.  Its rows are numbered in order and cut into
blocks of BLOCK_TURNS rows, so turn numbers may be missing or repeat at will.
A block is first reduced to its least cost from each role before it to each role at its end.
The blocks' roles are then decided from these small tables, and each block is repaired by
itself between the roles decided for it.

There is one row per row of the input, in order of turn, role and text.  ``rendered`` holds
the turn's part of the training text: parts in order and joined with nothing give the
conversation, closed by its last part.  NULL roles and unknown ones count as missing and
are filled in; NULL texts are empty.  Rows without a ``turn`` come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_table, stored

ROLES = ("system", "user", "assistant")
BEGIN, SYSTEM, USER, ASSISTANT = range(4)  # role before a turn
MERGE, FILL, RELABEL, INSERT, NEVER = 1, 1, 3, 2, 1 << 40
BLOCK_TURNS = 512

#: Cost of a turn with the role of the column after the role of the row, and the empty turn that it needs.
STEP = np.array([[NEVER, 0, 0, INSERT], [NEVER, MERGE, 0, INSERT], [NEVER, NEVER, MERGE, 0], [NEVER, NEVER, 0, MERGE]])


def _costs(role: str | None) -> np.ndarray:
    """Least cost of a turn from each role before it to each role that it may get."""
    change = [0, *(FILL if role not in ROLES else 0 if role == name else RELABEL for name in ROLES)]
    return STEP + change


_BY_ROLE = {role: _costs(role) for role in (*ROLES, None)}


def block_costs(roles: list[str | None]) -> np.ndarray:
    """Least cost of the turns from each role before them to each role at the end."""
    total = np.where(np.eye(4, dtype=bool), 0, NEVER)
    for role in roles:
        step = _BY_ROLE.get(role, _BY_ROLE[None])
        total = np.minimum((total[:, :, None] + step[None]).min(1), NEVER)
    return total


def cheapest_path(steps: list[np.ndarray], first: int, last: int | None = None) -> list[int]:
    """States after each step on the cheapest way from ``first``, to ``last`` if given."""
    cost = np.full(4, NEVER)
    cost[first] = 0
    back = np.zeros((len(steps), 4), np.int8)
    for k, step in enumerate(steps):
        ways = cost[:, None] + step
        back[k], cost = ways.argmin(0), np.minimum(ways.min(0), NEVER)
    state = int(cost.argmin()) if last is None else last
    path = []
    for pointers in back[::-1]:
        path.append(state)
        state = int(pointers[state])
    return path[::-1]


def _groups(batches: Iterator[pd.DataFrame], keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Consecutive rows with the same first ``keys`` columns, across batches."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    return groupby(rows, key=lambda row: row[:keys])


def _tabled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for (conv, block), rows in _groups(batches, 2):
        yield pd.DataFrame({"conv_id": [conv], "block": [block], "costs": [block_costs([r[2] for r in rows]).ravel()]})


def _decided(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for (conv,), rows in _groups(batches, 1):
        rows = list(rows)  # one small row per BLOCK_TURNS turns
        ends = cheapest_path([np.asarray(r[2]).reshape(4, 4) for r in rows], BEGIN)
        yield pd.DataFrame({"conv_id": conv, "block": [r[1] for r in rows], "first": [BEGIN, *ends[:-1]], "last": ends,
                            "final": [False] * (len(rows) - 1) + [True]})


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for (conv, _, first, last, final), rows in _groups(batches, 5):
        rows = list(rows)
        roles = [role for *_, role, _ in rows]
        states = cheapest_path([_BY_ROLE.get(role, _BY_ROLE[None]) for role in roles], first, last)
        before = [first, *states[:-1]]
        yield pd.DataFrame({"conv_id": conv, "turn": [r[5] for r in rows], "given_role": roles,
                            "before": before, "state": states, "text": [r[7] for r in rows],
                            "closing": [False] * (len(rows) - 1) + [final]}).astype({"turn": "Int64"})


def _batched(frames: Iterator[pd.DataFrame], rows: int = 5_000) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += len(frame)
        if size >= rows:
            yield pd.concat(held)
            held, size = [], 0
    if held:
        yield pd.concat(held)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each row's number within its conversation, from 0 in every slice."""
    last, count = None, 0
    for batch in batches:
        if batch.num_rows:
            ids = batch.column("conv_id").to_pandas()
            number = ids.groupby(ids, sort=False).cumcount().to_numpy(np.int64, copy=True)
            number[(ids == last).to_numpy()] += count
            last, count = ids.iloc[-1], int(number[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number)], names=[*batch.schema.names, "number"])


def in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` (``conv_id, turn, role, text``) with their ``number`` in the conversation and their ``block``.

    Slices of the global order are numbered by themselves; then the rows that a conversation has
    in earlier slices are added.
    """
    order = ["conv_id", "turn", "role", "text", "tie"]  # the last one lets equal rows spread over slices
    sliced = stored(rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("conv_id", "turn", "role", "text", F.spark_partition_id().alias("slice"))
                    .mapInArrow(_numbered, "conv_id string, turn long, role string, text string, slice int, number long"),
                    "conversation-rows")
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (sliced.groupBy("conv_id", "slice").agg(F.count("*").alias("rows")).withColumn("before", F.sum("rows").over(earlier))
              .filter("before is not null").drop("rows"))  # at most one conversation of each slice began earlier
    return (sliced.join(F.broadcast(before), ["conv_id", "slice"], "left")
            .withColumn("number", F.col("number") + F.coalesce("before", F.lit(0)))
            .select("conv_id", F.floor(F.col("number") / BLOCK_TURNS).alias("block"), "number", "turn", "role", "text"))


def formatted(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, action, rendered`` for the rows of ``turns`` (``conv_id, turn, role, text``)."""
    # NULL ids form one conversation; -1 only stands in for them while rows are grouped.
    rows = turns.select(F.struct(F.col("conv_id").isNull().alias("none"), F.coalesce("conv_id", F.lit(-1)).alias("id")).alias("key"),
                        F.col("turn").cast("long").alias("turn"), F.lower(F.trim("role")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = in_blocks(rows.select(F.to_json("key").alias("conv_id"), "turn", "role", "text"))
    tables = (rows.select("conv_id", "block", "role", "number").repartition("conv_id", "block")
              .sortWithinPartitions("conv_id", "block", "number").select("conv_id", "block", "role")
              .mapInPandas(lambda b: _batched(_tabled(b)), "conv_id string, block long, costs array<long>"))
    decided = stored(tables.repartition("conv_id").sortWithinPartitions("conv_id", "block")
                     .mapInPandas(lambda b: _batched(_decided(b)), "conv_id string, block long, first int, last int, final boolean"),
                     "conversation-blocks")
    repaired = (rows.join(decided, ["conv_id", "block"]).repartition("conv_id", "block")
                .sortWithinPartitions("conv_id", "block", "number")
                .select("conv_id", "block", "first", "last", "final", "turn", "role", "text")
                .mapInPandas(lambda b: _batched(_repaired(b)), "conv_id string, turn long, given_role string, before int,"
                                                               " state int, text string, closing boolean"))
    name = F.element_at(F.array(*map(F.lit, ROLES)), F.col("state"))
    merged = F.col("before") == F.col("state")
    inserted = (F.col("state") == ASSISTANT) & F.col("before").isin(BEGIN, SYSTEM)
    opening = F.when(merged, "\n").otherwise(F.concat(
        F.when(F.col("before") == BEGIN, "").otherwise("<|end|>\n"),
        F.when(inserted, "<|user|>\n<|end|>\n").otherwise(""), F.lit("<|"), name, F.lit("|>\n")))
    relabelled = ~F.coalesce(F.col("given_role") == name, F.lit(False))
    action = F.concat_ws("+", F.when(relabelled, "relabel"), F.when(merged, "merge"), F.when(inserted, "insert"))
    return repaired.select(F.get_json_object("conv_id", "$.id").cast("long").alias("id"),
                           (F.get_json_object("conv_id", "$.none") == "true").alias("none"), "turn", name.alias("role"),
                           F.when(action == "", "keep").otherwise(action).alias("action"),
                           F.concat(opening, "text", F.when(F.col("closing"), "<|end|>\n").otherwise("")).alias("rendered")).select(
        F.when(~F.col("none"), F.col("id")).alias("conv_id"), "turn", "role", "action", "rendered")


def conversation_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of every conversation, repaired and rendered for training."""
    return formatted(read_table(spark, data_dir, "conversations"))
