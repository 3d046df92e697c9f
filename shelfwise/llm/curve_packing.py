"""Packing documents with similar ones, along a space-filling curve.

Every document becomes byte-level BPE ids followed by an end id.  The counts of its ids,
hashed into a few thousand places and scaled to length one, are projected to a few
dimensions, and the point found is turned into its position on a Hilbert curve.  Documents
that are close on the curve use similar words.

The ids are then sorted along the curve into ranges, and each range is written out as one
stream of full sequences, so that neighbours share a sequence.  A document is cut where a
sequence ends.  What is left at the end of a range fills sequences whose lengths are powers
of two, which need no padding.

Long documents travel in blocks of ``BLOCK_IDS`` ids, so no row grows with a text, and many
copies of one document are spread over ranges by their ids.  NULL and empty texts consist of
the end id alone.  Rows with a NULL ``doc_id`` are packed like others, and repeated rows as
often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.packing import END_ID, load_encoder
from shelfwise.llm.tables import read_table, slices, stored

SEQUENCE_LENGTH = 1024
BLOCK_IDS = 65536
HASHED_PLACES = 4096
DIMENSIONS, BITS = 4, 15

BLOCKS = "doc_id string, curve long, start long, doc_tokens long, size long, ids binary"
PLACED = "doc_id string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``points``, integers of ``bits`` bits per column.

    From the highest bit down, each column's bit says whether the lower bits of the first
    column are inverted or change places with its own: the turns of the curve inside that cell.
    """
    x = points.astype(np.int64).T.copy()
    for low in ((1 << k) - 1 for k in range(bits - 1, 0, -1)):
        for axis in x:
            inverted = (axis & (low + 1)) > 0
            swapped = np.where(inverted, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(inverted, low, swapped)
            axis ^= swapped
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turns = np.zeros_like(x[0])
    for k in range(bits - 1, 0, -1):
        turns ^= np.where(x[-1] & (1 << k), (1 << k) - 1, 0)
    x ^= turns
    key = np.zeros_like(x[0])
    for k in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> k & 1
    return key


def projection() -> np.ndarray:
    """Orthonormal directions, the same in every task, onto which hashed counts are projected."""
    directions = np.random.default_rng(7).standard_normal((HASHED_PLACES, DIMENSIONS))
    return np.linalg.qr(directions)[0]


def curve_position(ids: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Point of a document, in integers of BITS bits, from its ids."""
    counts = np.bincount(ids % HASHED_PLACES, minlength=HASHED_PLACES)
    # Roots keep a few very common ids from deciding alone.
    point = np.sqrt(counts / counts.sum()) @ directions
    return ((point + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)


def _short(ids: np.ndarray) -> tuple[int, bytes]:
    """How many ids there are, and their bytes: two for each if that is enough, which halves what is stored and sorted."""
    return len(ids), ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes()


def curve_blocks(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Ids of the documents in blocks, with the document's position on the curve.

    ``vocabulary`` is a rank file that every executor can open; by default the one in the
    folder that TOKENIZER_DIR names on the executor.
    """
    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, directions = load_encoder(vocabulary), projection()
        for batch in slices(batches):
            ids = [np.array([*encoder.ids(text or ""), END_ID], "<u4") for text in batch["text"]]
            keys = hilbert_key(np.stack([curve_position(x, directions) for x in ids]))
            yield pd.DataFrame([(doc_id, key, first, len(x), *_short(x[first:first + BLOCK_IDS]))
                                for doc_id, key, x in zip(batch["doc_id"], keys, ids)
                                for first in range(0, len(x), BLOCK_IDS)],
                               columns=["doc_id", "curve", "start", "doc_tokens", "size", "ids"])

    # Ids travel as text: pandas would turn a column of integers and NULLs into floats.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(tokenise, BLOCKS)


def _sequence_lengths(tokens: int, length: int) -> list[int]:
    """Powers of two that add up to a rest shorter than a sequence."""
    return [1 << k for k in reversed(range(length.bit_length())) if tokens >> k & 1]


def _packed_range(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Cuts one range of blocks, in order, into sequences; holds back no more than the open sequence."""
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    sequence = TaskContext.get().partitionId() << 40
    waiting, filled = [], 0

    def close(pieces: list[tuple]) -> list[tuple]:
        return [(doc_id, start, len(ids) // 4, ids, total, sequence, offset) for doc_id, start, ids, total, offset in pieces]

    for batch in slices(batches, 50):
        rows = []
        for doc_id, start, total, n, ids in zip(*(batch[c] for c in ("doc_id", "start", "doc_tokens", "size", "ids"))):
            at, ids = 0, np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4").tobytes()
            while at < n:
                taken = min(n - at, length - filled)
                waiting.append((doc_id, start + at, ids[4 * at:4 * (at + taken)], total, filled))
                at, filled = at + taken, filled + taken
                if filled == length:
                    rows += close(waiting)
                    waiting, filled, sequence = [], 0, sequence + 1
        if rows:
            yield pd.DataFrame(rows, columns=columns)
    rows, rest = [], waiting
    for size in _sequence_lengths(filled, length):
        pieces, filled = [], 0
        while filled < size:
            doc_id, start, ids, total, _ = rest.pop(0)
            taken = min(len(ids) // 4, size - filled)
            pieces.append((doc_id, start, ids[:4 * taken], total, filled))
            if 4 * taken < len(ids):
                rest.insert(0, (doc_id, start + taken, ids[4 * taken:], total, 0))
            filled += taken
        rows += close(pieces)
        sequence += 1
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def packed_along_curve(docs: DataFrame, vocabulary: str | None = None, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens, sequence_id, offset`` of each piece.

    ``start`` counts the document's ids before the piece, ``offset`` the sequence's; ``ids``
    are little-endian unsigned 32-bit integers.
    """
    blocks = stored(curve_blocks(docs, vocabulary), "curve-blocks")
    ranges = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["curve", "doc_id", "start"]
    placed = (blocks.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
              .mapInPandas(lambda batches: _packed_range(batches, length), PLACED))
    return placed.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_curve_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed with their neighbours, with a checksum of each piece's ids instead of the ids."""
    placed = packed_along_curve(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
