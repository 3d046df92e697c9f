"""Reading the corpus tables and storing intermediate results in the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared checkpoint storage and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    several consumers share one evaluation.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in smaller batches, so that what a task derives from texts stays small in memory."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch[first:first + rows]


#: Most rows of a few numbers each that a join may send to every executor; some tens of MB.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, a stored table of a few numbers per row, marked for broadcast if it has few rows.

    Beyond BROADCAST_ROWS the join shuffles both sides; its result is the same.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
