"""Global order operators that never funnel all rows through one task.

A window with ``ORDER BY`` and no ``PARTITION BY`` (a global running total, a
global row number) makes Spark move every row into one partition.  These
helpers get the same exact result in two phases:

1. range-partition the rows on the ordering key, so each partition holds one
   contiguous slice of the global order, and store them once with their slice
   number (Spark samples the slice borders, so a second partitioning could
   draw them elsewhere and counts would no longer belong to the rows);
2. aggregate each slice (row count, sum) into a table with one row per
   partition, take the prefix over slices (that table is bounded by the
   number of partitions, so it is broadcast safely), and finish with a window
   inside each slice.

The ordering must be total (make the last key unique) for the result to be
deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import stored_once

_SLICE = "__slice"


def _slices(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    return stored_once(df.repartitionByRange(max(int(n), 1), *order).withColumn(_SLICE, F.spark_partition_id()), "ordered")


def global_running(df: DataFrame, order: list[Column], value: str | None = None,
                   index_col: str | None = None, running_col: str | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Add a 1-based global row index and/or a running sum of ``value``.

    ``order`` is a list of sort expressions (``F.col('x').desc()`` etc.).
    ``running_col`` holds the running sum of ``value`` up to and including
    the row, computed exactly in the value's own type (decimals stay exact).
    """
    sliced = _slices(df, order, partitions)
    aggs = [F.count(F.lit(1)).alias("__n")]
    if value is not None and running_col is not None:
        aggs.append(F.sum(value).alias("__s"))
    per_slice = sliced.groupBy(_SLICE).agg(*aggs)
    before = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        _SLICE,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__n_before"),
        *([F.sum("__s").over(before).alias("__s_before")]
          if value is not None and running_col is not None else []))
    # One row per slice: the table is bounded by the partition count.
    joined = sliced.join(F.broadcast(offsets), _SLICE, "left")
    inside = Window.partitionBy(_SLICE).orderBy(*order)
    out = joined
    if index_col is not None:
        out = out.withColumn(index_col, (F.col("__n_before") + F.row_number().over(inside)).cast("bigint"))
    if value is not None and running_col is not None:
        running_inside = F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0))
        out = out.withColumn(
            running_col,
            F.when(F.col("__s_before").isNull(), running_inside)
            .otherwise(F.col("__s_before") + running_inside))
    return out.drop(_SLICE, "__n_before", "__s_before")


def dense_keys(df: DataFrame, order: list[str], key_col: str,
               partitions: int | None = None) -> DataFrame:
    """Surrogate key 1..n following the order of the (unique) ``order`` columns."""
    return global_running(df, [F.col(c).asc_nulls_first() for c in order],
                          index_col=key_col, partitions=partitions)
