"""Fill-in-the-middle: the cuts equal plain slicing, and every text can be rebuilt."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.infilling import BLOCK_BYTES, BlockCounts, rearranged, restored

from tests.llm.conftest import SCHEMA, document

#: Units of a text by plain patterns; blanks at its start belong to the first unit.
UNITS = {"character": r"(?s).", "word": r"^[\x20\x09-\x0D]*[^\x20\x09-\x0D]*[\x20\x09-\x0D]*|[^\x20\x09-\x0D]+[\x20\x09-\x0D]*",
         "line": r"[^\n]*\n|[^\n]+"}


def plain_version(doc_id, text, unit):
    """The same result by slicing a list of units."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    units = [u for u in re.findall(UNITS[unit], text) if u]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", UNITS)
def test_equals_slicing_and_rebuilds_every_text(spark, odd_rows, unit):
    texts = [r[1] for r in odd_rows] + ["has <M> inside", "<P", "< S> <", "\n\n", "  a b", "a\n", "é" * 5000 + " <"]
    rows = [document(None if k == 3 else k, text) for k, text in enumerate(texts * 4)]
    out = rearranged(spark.createDataFrame(rows, SCHEMA).repartition(3), unit)
    found = out.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    wanted = [(r[0], *plain_version(r[0], r[1] or "", unit), r[1] or "") for r in rows]
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_cuts_at_block_borders():
    data = np.frombuffer(("é" * BLOCK_BYTES + "ab" * BLOCK_BYTES).encode(), np.uint8)
    blocks = BlockCounts(data, "character")
    for k in (0, 1, BLOCK_BYTES // 2, BLOCK_BYTES - 1, BLOCK_BYTES, BLOCK_BYTES + 1, 3 * BLOCK_BYTES - 1, 3 * BLOCK_BYTES):
        assert blocks.cut(k) == (2 * min(k, BLOCK_BYTES) + max(0, k - BLOCK_BYTES), k)


def test_no_documents(no_docs):
    assert rearranged(no_docs).count() == 0
