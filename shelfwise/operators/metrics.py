"""Regression accuracy as one aggregation: MAE, RMSE, R², WAPE per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, actual: str, predicted: str, group_cols: list[str] | None = None) -> DataFrame:
    """Accuracy of ``predicted`` against ``actual``, one row per group.

    rows; mae = mean |error|; rmse = sqrt(mean error²); r2 = 1 − SSE/SST with
    SST = n × population variance of the actuals (NULL when 0); wape =
    100 × Σ|error| / Σ|actual| (NULL when Σ|actual| is 0).  All metrics are
    NULL for an empty group.
    """
    err = F.col(predicted) - F.col(actual)
    g = df.groupBy(*(group_cols or [])).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("_mse"),
        F.sum(err * err).alias("_sse"), F.sum(F.abs(err)).alias("_sae"), F.sum(F.abs(F.col(actual))).alias("_say"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("_sst"))
    return g.select(*(group_cols or []), "rows", "mae", F.sqrt("_mse").alias("rmse"),
                    F.when(F.col("_sst") != 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
                    F.when(F.col("_say") != 0, F.lit(100.0) * F.col("_sae") / F.col("_say")).alias("wape"))
