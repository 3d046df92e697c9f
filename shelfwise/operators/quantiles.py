"""Exact quantiles with linear interpolation, computed without gathering a column.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one task's memory.  Here the values are first counted per distinct value
(a partial aggregate), the counts get a running total in global value order
(two-phase, :func:`shelfwise.operators.ordering.global_running`), and only
the handful of rows that hold the wanted ranks are picked out.  The result is
the same as pandas/NumPy ``quantile`` (position (n−1)·p, linear
interpolation between order statistics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordering import global_running


def exact_quantiles(long: DataFrame, probs: list[float], key: str = "column_name",
                    value: str = "value") -> DataFrame:
    """Quantiles of ``value`` per ``key`` for each of ``probs``.

    ``long`` holds one row per observation (key, value); NULL values are
    ignored.  Returns one row per (key, p) with the interpolated quantile as
    double, columns ``key``, ``p``, ``q``.
    """
    spark = long.sparkSession
    vals = long.where(F.col(value).isNotNull()).select(key, F.col(value).cast("double").alias("v"))
    counts = vals.groupBy(key, "v").agg(F.count(F.lit(1)).alias("c"))
    ranked = global_running(counts, [F.col(key).asc(), F.col("v").asc()], value="c", running_col="cum")
    # Offsets: observations before each key's first value in the global order.
    per_key = counts.groupBy(key).agg(F.sum("c").alias("n"))
    starts = ranked.groupBy(key).agg(F.min(F.col("cum") - F.col("c")).alias("start"))
    ranked = ranked.join(F.broadcast(starts), key).select(
        key, "v", (F.col("cum") - F.col("c") - F.col("start")).alias("r0"),
        (F.col("cum") - F.col("start")).alias("r1"))   # value v holds ranks [r0, r1)
    plist = spark.createDataFrame([(float(p),) for p in probs], "p double")
    targets = per_key.crossJoin(F.broadcast(plist)).select(
        key, "p", "n", ((F.col("n") - 1).cast("double") * F.col("p")).alias("pos"))
    targets = targets.select(key, "p", "pos", F.floor("pos").cast("bigint").alias("lo"),
                             F.ceil("pos").cast("bigint").alias("hi"))
    # One row per key and p: bounded by (#keys × #probs), so broadcast is safe.
    t = F.broadcast(targets.withColumnRenamed(key, "__tk"))

    def in_range(rank_col):
        return (F.col(key) == F.col("__tk")) & (F.col("r0") <= F.col(rank_col)) & (F.col(rank_col) < F.col("r1"))

    lo = ranked.join(t, in_range("lo")).select(F.col("__tk").alias(key), "p", "pos", "lo", F.col("v").alias("v_lo"))
    hi = ranked.join(t, in_range("hi")).select(F.col("__tk").alias("__hk"), F.col("p").alias("__hp"),
                                                F.col("v").alias("v_hi"))
    both = lo.join(hi, (F.col(key) == F.col("__hk")) & (F.col("p") == F.col("__hp")))
    q = F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * (F.col("pos") - F.col("lo"))
    return both.select(key, "p", F.when(F.col("v_hi") == F.col("v_lo"), F.col("v_lo")).otherwise(q).alias("q"))
