"""Time-series operators over per-(store, product) daily series.

Every per-pair window here uses the same partitioning (store, product) and
ordering (date), so Spark evaluates lags, rolling statistics and targets
after a single exchange and sort.  A pair's series has at most one row per
calendar day, so no window partition grows with the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Units with all their decimals; sums of them do not depend on the order of the rows.
EXACT = "decimal(38,4)"
#: Days of dense series that one task sorts at a time (about 1 kB of memory each).
TASK_DAYS = 500_000


def pair_window(keys=("store_id", "product_no"), order="sales_date"):
    return Window.partitionBy(*keys).orderBy(order)


def densify(daily: DataFrame, keys: list[str], date_col: str, measures: list[str], tasks: int | None = None) -> DataFrame:
    """One row per calendar day per key between its first and last date; missing days get 0.

    Every observed day brings the empty days up to the next one along, so the observed days are
    all that is shuffled.  Rows of the same key and day are added up first.  ``tasks`` is how many
    tasks share the series (:func:`tasks_for_series`), by default as many as the session shuffles to.
    """
    by_key = daily.select(*keys, date_col, *measures).repartition(*([tasks] if tasks else []), *keys)
    observed = by_key.groupBy(*keys, date_col).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
    following = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    until = observed.withColumn("__until", F.coalesce(F.date_sub(following, 1), F.col(date_col)))
    days = until.withColumn("__day", F.explode_outer(F.sequence(date_col, "__until", F.expr("INTERVAL 1 DAY"))))
    sold = F.col("__day").eqNullSafe(F.col(date_col))
    return days.select(*keys, F.col("__day").alias(date_col), *[F.when(sold, F.col(m)).otherwise(F.lit(0)).alias(m) for m in measures])


def tasks_for_series(daily: DataFrame, keys: list[str], date_col: str, longest: int | None = None) -> int | None:
    """Number of tasks that keeps each one's share of the dense series small, or None if the session's own number does.

    ``longest`` is the most days that are made of a series.
    """
    days = F.datediff(F.max(date_col), F.min(date_col)) + 1
    total = daily.groupBy(*keys).agg((F.least(days, F.lit(longest)) if longest else days).alias("days")).agg(F.sum("days")).first()[0]
    tasks = -(-(total or 0) // TASK_DAYS)
    return tasks if tasks > int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def lag_col(value: str, n: int, w: Window) -> Column:
    return F.lag(value, n).over(w)


def trailing_stats(value: str, width: int, w: Window) -> tuple[Column, Column]:
    """Mean and sample std of the ``width`` rows strictly before the current one.

    NULL unless all ``width`` rows exist (a full window is required).
    """
    frame = w.rowsBetween(-width, -1)
    full = F.count(value).over(frame) == width
    mean = F.when(full, F.avg(value).over(frame))
    std = F.when(full, F.stddev_samp(value).over(frame))
    return mean, std


def forward_sum(value: str, width: int, w: Window) -> Column:
    """Sum of the ``width`` rows after the current one; NULL unless all exist."""
    frame = w.rowsBetween(1, width)
    return F.when(F.count(value).over(frame) == width, F.sum(value).over(frame))


def expanding_prior_mean(df: DataFrame, group: str, inner: str, order: str, value: str,
                         out: str) -> DataFrame:
    """Mean of ``value`` over all earlier rows of ``group`` ordered by (``inner``, ``order``); see below."""
    return expanding_prior_means(df, [inner, group], order, value, {group: out})


def series_totals(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Sum of ``value`` and number of rows per series."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast(EXACT)).alias("total"), F.count(F.lit(1)).alias("rows"))


def expanding_prior_means(df: DataFrame, keys: list[str], order: str, value: str, outs: dict[str, str],
                          totals: DataFrame | None = None) -> DataFrame:
    """Means of ``value`` over all earlier rows with the same first or second of the two ``keys``.

    ``outs`` names the column of each key that is wanted.  Rows with the same key are ordered by
    the other key, then by ``order``; the first one gets 0.  Computed without sorting all of them
    in one task: (1) totals per series, that is per pair of keys; (2) prefix of those totals over
    the other key (one row per series); (3) running sums inside each series; the mean combines
    the two.  Sums are exact decimals, divided once at the end.  ``totals``, as from
    :func:`series_totals`, saves reading ``df`` twice where they can be had for less.
    """
    prefix = series_totals(df, keys, value) if totals is None else totals
    for group in outs:
        before = Window.partitionBy(group).orderBy(*(k for k in keys if k != group)).rowsBetween(Window.unboundedPreceding, -1)
        prefix = prefix.select("*", F.coalesce(F.sum("total").over(before), F.lit(0)).alias(f"__total_{group}"),
                               F.coalesce(F.sum("rows").over(before), F.lit(0)).alias(f"__rows_{group}"))
    inside = Window.partitionBy(*keys).orderBy(order)
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    running = df.select("*", F.coalesce(F.sum(F.col(value).cast(EXACT)).over(earlier), F.lit(0)).alias("__total"),
                        (F.row_number().over(inside) - 1).alias("__rows"))
    means = []
    for group, out in outs.items():
        rows, total = F.col(f"__rows_{group}") + F.col("__rows"), F.col(f"__total_{group}") + F.col("__total")
        means.append(F.when(rows > 0, total.cast("double") / rows.cast("double")).otherwise(F.lit(0.0)).alias(out))
    return running.join(prefix.drop("total", "rows"), keys, "left").select(*df.columns, *means)
