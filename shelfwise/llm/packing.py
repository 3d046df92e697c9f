"""Packing tokenised documents into sequences of a fixed length.

Every document becomes byte-level BPE ids followed by an end id.  One longer than a sequence
is cut into full pieces, the first of which may be shorter; nothing else is cut.

Which pieces share a sequence is decided on the number of pieces of each length, a table of
at most ``SEQUENCE_LENGTH`` rows however large the corpus is.  From the longest length down,
the gap that it leaves is looked up among single lengths, sums of two and sums of three, and
exact combinations are consumed as often as all their members are available.  What finds no
exact complement is filled with the longest piece that still fits, again and again.  The
resulting patterns are then dealt out to the pieces with joins: each piece gets a number
among those of its length, and that number a place in one sequence.  Lengths that very many
pieces share are numbered in independent salted parts.

NULL and empty texts are one piece that holds only the end id.  Repeated rows are packed as
often as they occur.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_table, slices, stored

SEQUENCE_LENGTH = 2048
END_ID = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How this vocabulary splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MARKER, MARKER_ID = "<|endoftext|>", 50256
LONG_BLANK = re.compile(r"\s{50000}")

PIECES = "doc_id long, piece int, start long, length long, ids binary"


class Encoder:
    """Byte-level BPE ids of a text, by a rank file and, beside it, the same vocabulary as ``.json``.

    The fast library reads the ranks, but fails on white space that goes on for very long;
    such texts take the other one, which gives the same ids.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={MARKER: MARKER_ID})
        self.path, self.steady = path, None

    def ids(self, text: str) -> list[int]:
        if LONG_BLANK.search(text):
            if self.steady is None:
                from tokenizers import Tokenizer

                self.steady = Tokenizer.from_file(os.path.splitext(self.path)[0] + ".json")
            return self.steady.encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all") if MARKER in text else self.fast.encode_ordinary(text)


def load_encoder(vocabulary: str | None = None) -> Encoder:
    """The encoder of ``vocabulary``; by default the file in the folder that TOKENIZER_DIR names on this machine."""
    return Encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def tokenised_pieces(docs: DataFrame, vocabulary: str | None = None, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``doc_id, piece, start, length, ids``: ids are little-endian unsigned 32-bit integers.

    ``vocabulary`` is a rank file that every executor can open; by default the one in the
    folder that TOKENIZER_DIR names on the executor.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(vocabulary)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = [*encoder.ids(text or ""), END_ID]
                data, n = np.array(ids, "<u4").tobytes(), len(ids)
                cuts = [0, *range(n % length or length, n + 1, length)] if n > length else [0, n]
                rows += [(doc_id, k, a, b - a, data[4 * a:4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def _complement(free: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """Up to three available lengths whose sum is ``gap``; larger ones first."""
    if gap == 0:
        return ()
    if free[gap]:
        return (gap,)

    def pair(total: int) -> tuple[int, int] | None:
        low = np.arange(1, total // 2 + 1)
        fits = low[(free[low] > 0) & (free[total - low] > 0) & ((low * 2 != total) | (free[low] > 1))]
        return (total - int(fits[0]), int(fits[0])) if len(fits) else None

    if two := pair(gap):
        return two
    for first in np.flatnonzero(free[:gap - 1])[::-1]:
        free[first] -= 1
        two = pair(gap - int(first))
        free[first] += 1
        if two:
            return (int(first), *two)
    return None


def packing_patterns(counts: dict[int, int], length: int = SEQUENCE_LENGTH) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how often each is used; together they use up ``counts`` exactly."""
    free = np.zeros(length + 1, np.int64)
    for size, n in counts.items():
        free[size] = n
    patterns = []
    for size in range(length, 0, -1):
        while free[size]:
            free[size] -= 1
            members, gap = [size], length - size
            if (exact := _complement(free, gap)) is not None:
                members += exact
            else:
                while len(fitting := np.flatnonzero(free[:gap + 1])):
                    members.append(int(fitting[-1]))
                    free[members[-1]] -= 1
                    gap -= members[-1]
                for member in members[1:]:
                    free[member] += 1
            free[size] += 1
            used = np.bincount(members, minlength=length + 1)
            times = int((free[used > 0] // used[used > 0]).min())
            free -= used * times
            patterns.append((tuple(members), times))
    return patterns


def _places(spark: SparkSession, patterns: list[tuple[tuple[int, ...], int]]) -> DataFrame:
    """For each length, ranges of piece numbers with the sequence and offset that they get."""
    rows, taken, sequence = [], {}, 0
    for members, times in patterns:
        offset = 0
        for size in members:
            first = taken.get(size, 0)
            rows.append((size, first, first + times, sequence - first, offset))
            taken[size] = first + times
            offset += size
        sequence += times
    return spark.createDataFrame(rows, "length long, low long, high long, shift long, offset long")


def packed(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` (``doc_id, piece, length`` and any others) with ``sequence_id`` and ``offset``.

    ``pieces`` is read several times and has to be a stored table.
    """
    spark = pieces.sparkSession
    parts = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = stored(salted.groupBy("length", "salt").agg(F.count("*").alias("n")), "piece-lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    numbered = (salted.withColumn("place", F.row_number().over(within) - 1).join(firsts, ["length", "salt"])
                .withColumn("place", F.col("place") + F.col("first")).drop("salt", "first"))
    # One row per pattern member: bounded by the sequence length, not by the corpus.
    places = F.broadcast(_places(spark, packing_patterns(counts, length)).withColumnRenamed("length", "size"))
    return (numbered.join(places, (F.col("length") == F.col("size")) & (F.col("place") >= F.col("low"))
                          & (F.col("place") < F.col("high")))
            .withColumn("sequence_id", F.col("place") + F.col("shift"))
            .drop("size", "low", "high", "shift", "place"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids instead of the ids."""
    pieces = tokenised_pieces(docs).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packed(stored(pieces, "pieces")).select("doc_id", "piece", "start", "length", "ids_crc32",
                                                   "sequence_id", "offset")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of SEQUENCE_LENGTH tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents"))
