"""Drift of the forecast's inputs: how far each feature has moved between the training and the test period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.ordering import global_running
from shelfwise.plans.features import FEATURE_SQL_PREFIX, TARGET, load_model_rows
from shelfwise.plans.forecast import CTE_SPLIT, split_dates, with_part

DRIFT_FEATURES = ["return_rate", "revenue_return_rate", "lag_1", "lag_7", "lag_14", "lag_30", "rolling_mean_7", "rolling_mean_14",
                  "rolling_mean_30", "rolling_std_7", "rolling_std_14", "rolling_std_30", "demand_cv_7", "demand_cv_30",
                  "product_avg_demand", "store_avg_demand", TARGET]
# Decimals to which values are rounded before distributions are compared.
PLACES = 6


def feature_drift_from(parts: DataFrame, features: list[str] = DRIFT_FEATURES) -> DataFrame:
    """``feature, train_mean, test_mean, drift`` over rows with a ``part``; drift is the largest distance of the two distributions.

    All features are compared in one running total.  Every value counts the other period's
    number of rows, up for a training row and down for a test row, so the total is the
    distance of the two distributions so far, in whole numbers, and comes back to 0 at the end
    of each feature.  No feature has to be sorted in a task of its own.
    """
    spark = parts.sparkSession
    long = parts.where(F.col("part").isin("train", "test")).select("part", F.explode(F.array(*(
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features))).alias("f")).select("part", "f.*")
    train, test = F.col("part") == "train", F.col("part") == "test"
    counts = long.where("value is not null").groupBy("feature", F.round("value", PLACES).alias("value")).agg(
        F.count_if(train).alias("train"), F.count_if(test).alias("test"))
    totals = long.groupBy("feature").agg(F.count(F.when(train, F.col("value"))).alias("all_train"),
                                         F.count(F.when(test, F.col("value"))).alias("all_test"),
                                         F.avg(F.when(train, F.col("value"))).alias("train_mean"),
                                         F.avg(F.when(test, F.col("value"))).alias("test_mean"))
    totals = F.broadcast(totals)  # one row per feature
    wide = "decimal(38,0)"
    step = (F.col("train").cast("decimal(18,0)") * F.col("all_test").cast("decimal(18,0)")
            - F.col("test").cast("decimal(18,0)") * F.col("all_train").cast("decimal(18,0)")).cast(wide)
    running = global_running(counts.join(totals, "feature").select("feature", "value", step.alias("step")),
                             [F.col("feature"), F.col("value")], value="step", running_col="apart")
    apart = running.groupBy("feature").agg(F.max(F.abs("apart")).cast("double").alias("apart"))
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    both = F.col("all_train").cast("double") * F.col("all_test")
    return (names.join(totals, "feature", "left").join(apart, "feature", "left")
            .select("feature", "train_mean", "test_mean", F.when(both > 0, F.col("apart") / both).alias("drift")))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means and drift of the demand features and the target between training and test rows."""
    rows = load_model_rows(spark, data_dir)
    return feature_drift_from(with_part(rows, *split_dates(rows)))


SQL_FEATURE_DRIFT_REPORT = FEATURE_SQL_PREFIX.rstrip() + ",\n" + CTE_SPLIT + f""",
v AS (UNPIVOT (SELECT part, {", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in DRIFT_FEATURES)} FROM parts WHERE part <> 'validation')
      ON {", ".join(DRIFT_FEATURES)} INTO NAME feature VALUE value),
s AS (SELECT feature, count(*) FILTER (WHERE part = 'train') OVER w AS a, count(*) FILTER (WHERE part = 'test') OVER w AS b,
             count(*) FILTER (WHERE part = 'train') OVER (PARTITION BY feature) AS all_a,
             count(*) FILTER (WHERE part = 'test') OVER (PARTITION BY feature) AS all_b
      FROM v WINDOW w AS (PARTITION BY feature ORDER BY round(value, 6))),
d AS (SELECT feature, max(abs(a / all_a - b / all_b)) AS drift FROM s WHERE all_a > 0 AND all_b > 0 GROUP BY feature)
SELECT n.feature, avg(value) FILTER (WHERE part = 'train') AS train_mean, avg(value) FILTER (WHERE part = 'test') AS test_mean,
       any_value(drift) AS drift
FROM (SELECT unnest({DRIFT_FEATURES}) AS feature) n LEFT JOIN v USING (feature) LEFT JOIN d USING (feature) GROUP BY n.feature
"""
