"""Documents rearranged for fill-in-the-middle training.

A text is cut at two unit boundaries into a prefix, a middle and a suffix, and written with
marks in one of two orders, so that a model learns to write the middle last:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle

Texts that are empty or contain a mark stay ``plain``, and so does a share of the others.
Order and cuts follow from a hash of the seed and ``doc_id`` alone, so a rerun or a lost
executor gives the same rows.  Units are characters (code points), words with the blanks
after them, or lines; all units together make up the whole text.

Cuts are found in the UTF-8 bytes of the text.  Fixed blocks of bytes are counted once, and
a Fenwick tree over the blocks holds how many units and code points begin in them.  A binary
descent finds the block where a cut falls; only that block is searched for the byte.

NULL texts count as empty.  Rows with a NULL ``doc_id`` are cut by the hash of the seed alone.
Repeated rows are rearranged alike.  The result keeps no other columns of the input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_table, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 4096
#: Of 100 texts: how many stay plain, and how many of the others put the suffix first.
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20

REARRANGED = "doc_id string, n long, form string, prefix_chars long, middle_chars long, output string"


def _begins(data: np.ndarray, unit: str) -> np.ndarray:
    """Marks the bytes at which a unit begins."""
    if unit == "character":
        return (data & 0xC0) != 0x80
    if unit == "word":
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        begins = ~blank & np.concatenate([[True], blank[:-1]])
        if len(data) and blank[0]:  # blanks at the very start belong to the first word
            begins[np.flatnonzero(begins)[:1]] = False
    elif unit == "line":
        begins = np.concatenate([[True], data[:-1] == 10])
    else:
        raise ValueError(f"no such unit: {unit}")
    begins[:1] = True
    return begins


class BlockCounts:
    """Where the units of one text begin, counted by block in a Fenwick tree."""

    def __init__(self, data: np.ndarray, unit: str):
        self.data, self.unit_begins = data, _begins(data, unit)
        characters = self.unit_begins if unit == "character" else _begins(data, "character")
        starts = np.arange(0, len(data), BLOCK_BYTES)
        counts = np.stack([np.add.reduceat(x, starts, dtype=np.int64) for x in (self.unit_begins, characters)], 1) \
            if len(data) else np.zeros((0, 2), np.int64)
        self.units = int(counts[:, 0].sum())
        # Node i holds the sum of the last (i & -i) blocks up to i.
        running = np.concatenate([np.zeros((1, 2), np.int64), counts.cumsum(0)])
        node = np.arange(len(running))
        self.tree = running - running[node - (node & -node)]

    def cut(self, units: int) -> tuple[int, int]:
        """Byte offset and number of code points before the cut that leaves ``units`` units on its left."""
        at, before, characters = 0, 0, 0
        for step in (1 << k for k in reversed(range(len(self.tree).bit_length()))):
            if at + step < len(self.tree) and before + self.tree[at + step, 0] <= units:
                at += step
                before, characters = before + int(self.tree[at, 0]), characters + int(self.tree[at, 1])
        first = at * BLOCK_BYTES
        if units == self.units:
            end = len(self.data)
        else:
            end = first + int(np.flatnonzero(self.unit_begins[first:first + BLOCK_BYTES])[units - before])
        return end, characters + int(np.count_nonzero((self.data[first:end] & 0xC0) != 0x80))


def rearranged_text(doc_id: str | None, text: str, unit: str = "character", seed: int = 1) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of one text."""
    digest = hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    raw = text.encode()
    blocks = BlockCounts(np.frombuffer(raw, np.uint8), unit)
    n = blocks.units
    if not text or h3 % 100 >= 100 - PLAIN_SHARE or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    (a, before), (b, within) = (blocks.cut(k) for k in sorted((h1 % (n + 1), h2 % (n + 1))))
    prefix, middle, suffix = (part.decode() for part in (raw[:a], raw[a:b], raw[b:]))
    if h4 % 100 < SUFFIX_FIRST_SHARE:
        return n, "spm", before, within - before, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", before, within - before, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def rearranged(docs: DataFrame, unit: str = "character", seed: int = 1) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for each row of ``docs``; ``n`` counts units.

    The lengths are in code points and NULL where the form is plain.
    """
    def rearrange(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            rows = [(doc_id, *rearranged_text(doc_id, text or "", unit, seed))
                    for doc_id, text in zip(batch["doc_id"], batch["text"])]
            out = pd.DataFrame(rows, columns=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
            yield out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    # Ids travel as text: pandas would turn a column of integers and NULLs into floats.
    out = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(rearrange, REARRANGED)
    return out.withColumn("doc_id", F.col("doc_id").cast("long"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearranged`` started from."""
    def before(text: Column, mark: str) -> Column:
        return F.substring_index(text, mark, 1)

    def after(text: Column, mark: str) -> Column:
        return F.substring_index(text, mark, -1)

    head, middle = before(output, MIDDLE), after(output, MIDDLE)
    return (F.when(form == "psm", F.concat(after(before(head, SUFFIX), PREFIX), middle, after(head, SUFFIX)))
            .when(form == "spm", F.concat(after(head, PREFIX), middle, after(before(head, PREFIX), SUFFIX)))
            .otherwise(output))


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged, with digests of the output and of the text rebuilt from it."""
    out = rearranged(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
