"""Order-independent content fingerprint of a DataFrame, in one distributed pass."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def content_fingerprint(df: DataFrame) -> str:
    """A short hex digest of the row multiset and the schema.

    Each row is hashed on the executors (``xxhash64`` over all columns) and
    the hashes are summed as decimals together with the row count, so the
    result does not depend on row order or partitioning and only one small
    row reaches the driver.  Equal tables give equal digests; a changed,
    added or removed row changes the sum.
    """
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(row_hash), F.lit(0)).alias("h")).first()
    text = f"{df.schema.simpleString()}|{agg.n}|{agg.h}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]
