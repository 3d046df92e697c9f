"""Daily demand features and 7-day targets for forecasting.

The series is dense: one row per calendar day per Store×Product from its
first to its last sale, zero-filled.  Calendar, return-rate, lag, rolling,
variability and target columns are window expressions over one per-pair
window (one exchange, one sort); the two expanding means that cross pairs
use the two-phase prefix of :func:`shelfwise.operators.series.expanding_prior_means`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import ratio_or_zero
from shelfwise.operators.series import (EXACT, densify, expanding_prior_means, forward_sum, pair_window,
                                        tasks_for_series, trailing_stats)
from shelfwise.plans.star import CTE_STAR
from shelfwise.plans.views import CTE_DEMAND_DAILY_NET, Views, demand_daily_net_from, pair_day_sales, views_for
from shelfwise.session import parquet_exists, workspace

KEYS = ["store_id", "product_no", "sales_date"]
DENSE_MEASURES = ["gross_units", "returned_units", "net_units", "gross_revenue", "returned_revenue",
                  "net_revenue", "transactions"]
LAGS = [1, 7, 14, 30]
ROLLING_WIDTHS = [7, 14, 30]

# Model inputs, in the order the forecasting models receive them.
FEATURES = ["store_type", "year", "month", "quarter", "day_of_week", "day_of_month", "week_of_year",
            "is_weekend", "return_rate", "revenue_return_rate", "lag_1", "lag_7", "lag_14", "lag_30",
            "rolling_mean_7", "rolling_std_7", "rolling_mean_14", "rolling_std_14", "rolling_mean_30",
            "rolling_std_30", "demand_cv_7", "demand_cv_30", "product_avg_demand", "store_avg_demand"]
TARGET = "target_demand_7d"
TARGET_DAYS = 7
REQUIRED_FOR_MODEL = ["lag_1", "lag_7", "lag_14", "lag_30", "rolling_mean_7", "rolling_std_7",
                      "rolling_mean_14", "rolling_std_14", "rolling_mean_30", "rolling_std_30", TARGET]
MODEL_ROW_COLUMNS = ["store_id", "product_no", "sales_date", TARGET, "rolling_mean_7", "lag_30"] + \
    [f for f in FEATURES if f not in ("rolling_mean_7", "lag_30")]

CALENDAR_COLUMNS = ["year", "month", "quarter", "day_of_week", "day_of_month", "week_of_year",
                    "is_weekend", "return_rate", "revenue_return_rate"]
ROLLING_COLUMNS = ["rolling_mean_7", "rolling_std_7", "rolling_mean_14", "rolling_std_14",
                   "rolling_mean_30", "rolling_std_30", "demand_cv_7", "demand_cv_30"]


def _with_store_type(daily: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Daily rows with the store type attached and the measures as double.

    Stores are few and broadcast: joined by a shuffle, all days of the largest store would meet in one task.
    """
    daily = daily.join(F.broadcast(dim_store.select("store_id", "store_type")), "store_id", "left")
    return daily.select("store_id", "product_no", "sales_date", "store_type",
                        *[F.col(m).cast("double").alias(m) for m in DENSE_MEASURES])


def dense_daily_demand_from(demand_daily_net: DataFrame, dim_store: DataFrame, tasks: int | None = None) -> DataFrame:
    """Zero-filled daily series per Store×Product with the store type; measures as double."""
    dense = densify(demand_daily_net, ["store_id", "product_no"], "sales_date", DENSE_MEASURES, tasks)
    return _with_store_type(dense, dim_store)


def dense_totals(demand_daily_net: DataFrame) -> DataFrame:
    """Gross units and number of days of each dense series, from the days with sales alone."""
    days = F.datediff(F.max("sales_date"), F.min("sales_date")) + 1
    return demand_daily_net.groupBy("store_id", "product_no").agg(
        F.sum("gross_units").cast(EXACT).alias("total"), days.cast("bigint").alias("rows"))


def feature_table_from(dense: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """All feature and target columns over the dense series (one row per pair-day).

    ``totals`` are those of the series (:func:`dense_totals`), read from ``dense`` if not given.
    """
    return expanding_prior_means(series_features_from(dense), ["store_id", "product_no"], "sales_date", "gross_units",
                                 {"product_no": "product_avg_demand", "store_id": "store_avg_demand"}, totals)


def series_features_from(dense: DataFrame) -> DataFrame:
    """The feature and target columns that depend on nothing but the pair's own series."""
    w = pair_window()
    d = F.col("sales_date")
    cols = [
        F.year(d).alias("year"), F.month(d).alias("month"), F.quarter(d).alias("quarter"),
        F.weekday(d).alias("day_of_week"), F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("week_of_year"), (F.weekday(d) >= 5).cast("int").alias("is_weekend"),
        ratio_or_zero("returned_units", "gross_units").alias("return_rate"),
        ratio_or_zero("returned_revenue", "gross_revenue").alias("revenue_return_rate"),
    ]
    cols += [F.lag("gross_units", n).over(w).alias(f"lag_{n}") for n in LAGS]
    for width in ROLLING_WIDTHS:
        mean, std = trailing_stats("gross_units", width, w)
        cols += [mean.alias(f"rolling_mean_{width}"), std.alias(f"rolling_std_{width}")]
    cols.append(forward_sum("gross_units", TARGET_DAYS, w).alias(TARGET))
    feats = dense.select("*", *cols)
    for width in (7, 30):
        mean, std = F.col(f"rolling_mean_{width}"), F.col(f"rolling_std_{width}")
        feats = feats.withColumn(f"demand_cv_{width}", F.when(
            mean.isNull() | std.isNull() | (mean == 0), F.lit(0.0)).otherwise(std / mean))
    return feats


def complete_rows(features: DataFrame) -> DataFrame:
    """Feature rows with every lag, rolling statistic and the target."""
    cond = None
    for c in REQUIRED_FOR_MODEL:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return features.where(cond)


def model_rows_from(features: DataFrame) -> DataFrame:
    """Feature rows usable for training: every lag, rolling statistic and the target present."""
    return complete_rows(features).select(*MODEL_ROW_COLUMNS)


def latest_series_features(v: Views) -> DataFrame:
    """The latest complete row of each pair with the features of its own series.

    That row lies as many days before the pair's last sale as the target looks ahead, and its
    features reach back as far as the longest lag.  So no more than these last days of a
    series are made; pairs whose series is shorter have no complete row.
    """
    keys = ["store_id", "product_no"]
    sales = v.star.fact_sales
    spans = sales.groupBy(*keys).agg(F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last")) \
        .select(*keys, "first", F.date_sub("last", max(LAGS) + TARGET_DAYS).alias("start")).where("first <= start")
    recent = demand_daily_net_from(pair_day_sales(
        sales.join(spans, keys).where(F.col("transaction_date") >= F.col("start")).select(*sales.columns)))
    # A day without sales where the stretch begins, in case nothing was sold then.
    begins = spans.select(*keys, F.col("start").alias("sales_date"), *(F.lit(0).cast(recent.schema[m].dataType).alias(m) for m in DENSE_MEASURES))
    tasks = tasks_for_series(sales, keys, "transaction_date", max(LAGS) + TARGET_DAYS + 1)
    dense = dense_daily_demand_from(recent.select(*begins.columns).unionByName(begins), v.star.store_attributes, tasks)
    return complete_rows(series_features_from(dense))


def legacy_target_from(demand_daily_net: DataFrame) -> DataFrame:
    """Earlier target: gross units over rows t−5…t+1 of the observed sale days.

    NULL for each pair's first six rows and its last row, and whenever the
    frame holds fewer than seven rows.
    """
    return demand_daily_net.select("store_id", "product_no", "sales_date",
                                   legacy_target_column("gross_units").alias("legacy_target"))


def legacy_target_column(value: str) -> Column:
    """Sum of ``value`` over rows t−5…t+1 of each pair's rows in date order (see above)."""
    w = pair_window()
    frame = w.rowsBetween(-5, 1)
    g = F.col(value).cast("double")
    has_next = F.lead("sales_date", 1).over(w).isNotNull()
    return F.when((F.row_number().over(w) >= 7) & has_next & (F.count(g).over(frame) == 7),
                  F.sum(g).over(frame))


def observed_model_rows_from(demand_daily_net: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Model rows of the earlier forecasting job: observed sale days only, legacy target.

    The same row-based features as the dense table (lags, trailing windows and
    expanding means count rows, so over sale days they skip the days without
    sales), with the target replaced by the legacy t−5…t+1 sum.
    """
    feats = feature_table_from(_with_store_type(demand_daily_net, dim_store))
    return model_rows_from(feats.withColumn(TARGET, legacy_target_column("gross_units")))


class FeatureSet:
    """Dense series, feature table and model rows for one set of views (lazy)."""

    def __init__(self, v: Views):
        self.views = v
        self._dense = self._features = None

    @property
    def dense(self) -> DataFrame:
        if self._dense is None:
            tasks = tasks_for_series(self.views.star.fact_sales, ["store_id", "product_no"], "transaction_date")
            self._dense = dense_daily_demand_from(self.views.demand_daily_net, self.views.star.store_attributes, tasks)
        return self._dense

    @property
    def features(self) -> DataFrame:
        if self._features is None:
            self._features = feature_table_from(self.dense, dense_totals(self.views.demand_daily_net))
        return self._features

    @property
    def model_rows(self) -> DataFrame:
        return model_rows_from(self.features)


def features_for(spark: SparkSession, data_dir: str) -> FeatureSet:
    return FeatureSet(views_for(spark, data_dir))


def model_rows_path(spark: SparkSession, data_dir: str) -> str:
    return workspace(spark, data_dir, "features", "model_rows")


def write_model_rows(spark: SparkSession, data_dir: str) -> str:
    """Compute the model rows and write them to the shared work folder (replacing old ones)."""
    path = model_rows_path(spark, data_dir)
    features_for(spark, data_dir).model_rows.write.mode("overwrite").parquet(path)
    return path


def load_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows written for ``data_dir``, computing and writing them first when absent."""
    path = model_rows_path(spark, data_dir)
    if not parquet_exists(spark, path):
        write_model_rows(spark, data_dir)
    return spark.read.parquet(path)


def load_observed_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed-day model rows (legacy target) for ``data_dir``, written once per run and read back."""
    path = workspace(spark, data_dir, "features", "observed_model_rows")
    if not parquet_exists(spark, path):
        v = views_for(spark, data_dir)
        observed_model_rows_from(v.demand_daily_net, v.star.store_attributes).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -------------------------------------------------------------- queries

def dense_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """One zero-filled row per calendar day per Store×Product between first and last sale."""
    return features_for(spark, data_dir).dense


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar and return-rate features per dense demand day."""
    return features_for(spark, data_dir).features.select(*KEYS, *CALENDAR_COLUMNS)


def demand_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross units 1, 7, 14 and 30 days earlier per dense demand day."""
    return features_for(spark, data_dir).features.select(*KEYS, *[f"lag_{n}" for n in LAGS])


def rolling_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean, sample std and variation over the previous 7, 14 and 30 days."""
    return features_for(spark, data_dir).features.select(*KEYS, *ROLLING_COLUMNS)


def expanding_avg_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding mean of gross units per product across stores and per store across products."""
    return features_for(spark, data_dir).features.select(*KEYS, "product_avg_demand", "store_avg_demand")


def forward_demand_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross units over the next seven days per dense demand day."""
    return features_for(spark, data_dir).features.select(*KEYS, TARGET)


def legacy_demand_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier target definition over observed sale days, kept for comparison."""
    return legacy_target_from(views_for(spark, data_dir).demand_daily_net)


def model_rows_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows usable for training; written to the work folder and read back."""
    return spark.read.parquet(write_model_rows(spark, data_dir))


def demand_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the dense feature table, then the model rows; returns rows per table."""
    fs = features_for(spark, data_dir)
    base = workspace(spark, data_dir, "features")
    fs.features.write.mode("overwrite").parquet(f"{base}/feature_table")
    table = spark.read.parquet(f"{base}/feature_table")
    model_rows_from(table).write.mode("overwrite").parquet(f"{base}/model_rows")
    rows = spark.read.parquet(f"{base}/model_rows")
    return (table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("feature_table").alias("table_name"), "row_count")
            .unionByName(rows.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit("model_rows").alias("table_name"), "row_count")))


def feature_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after filtering, date span, pairs, NULL and duplicate checks."""
    fs = features_for(spark, data_dir)
    dense_rows = fs.dense.agg(F.count(F.lit(1)).alias("dense_rows"))
    m = fs.model_rows.agg(
        F.count(F.lit(1)).alias("model_rows"), F.min("sales_date").alias("first_date"),
        F.max("sales_date").alias("last_date"),
        F.count_distinct("store_id", "product_no").alias("pairs"),
        (F.count(F.lit(1)) - F.count_distinct("store_id", "product_no", "sales_date")).alias("duplicate_keys"),
        F.count_if(F.col(TARGET) < 0).alias("negative_targets"))
    return dense_rows.crossJoin(m).select(
        "dense_rows", "model_rows", (F.col("dense_rows") - F.col("model_rows")).alias("removed_rows"),
        "first_date", "last_date", "pairs", "duplicate_keys", "negative_targets",
        F.when(F.col("pairs") > 0, F.col("model_rows") / F.col("pairs")).alias("avg_rows_per_pair"))


def demand_feature_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality profile of the rolling demand view and the forward target of the dense series."""
    v = views_for(spark, data_dir)
    r = v.demand_rolling_view
    first = r.agg(F.min("sales_date").alias("first_date"))
    rolling = ["avg_units_7d", "sum_units_7d", "sum_revenue_7d", "avg_units_30d", "sum_units_30d",
               "sum_revenue_30d"]
    neg_any = None
    for c in rolling:
        neg_any = (F.col(c) < 0) if neg_any is None else (neg_any | (F.col(c) < 0))
    q = r.crossJoin(F.broadcast(first)).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("sales_date").alias("dates"),
        F.count_distinct("store_id").alias("stores"), F.count_distinct("product_no").alias("products"),
        (F.count(F.lit(1)) - F.count_distinct("sales_date", "store_id", "product_no")).alias("duplicate_grain"),
        F.count_if(F.col("units_sold") < 0).alias("negative_units"),
        F.count_if(neg_any).alias("negative_rolling"),
        F.count_if((F.col("sales_date") >= F.date_add("first_date", 29))
                   & (F.col("avg_units_7d") > F.col("avg_units_30d"))).alias("rolling_order_violations"))
    t = FeatureSet(v).features.agg(F.count_if(F.col(TARGET).isNull()).alias("null_targets"),
                                   F.count_if(F.col(TARGET) < 0).alias("negative_targets"))
    return q.crossJoin(t)


# ------------------------------------------------- reference SQL (DuckDB)

CTE_DENSE = """dense_bounds AS (
  SELECT store_id, product_no, min(sales_date) AS lo, max(sales_date) AS hi FROM demand_daily_net GROUP BY ALL),
dense_spine AS (
  SELECT store_id, product_no, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS sales_date
  FROM dense_bounds),
dense_daily_demand AS (
  SELECT s.store_id, s.product_no, s.sales_date, ds.store_type,
         CAST(coalesce(n.gross_units, 0) AS DOUBLE) AS gross_units,
         CAST(coalesce(n.returned_units, 0) AS DOUBLE) AS returned_units,
         CAST(coalesce(n.net_units, 0) AS DOUBLE) AS net_units,
         CAST(coalesce(n.gross_revenue, 0) AS DOUBLE) AS gross_revenue,
         CAST(coalesce(n.returned_revenue, 0) AS DOUBLE) AS returned_revenue,
         CAST(coalesce(n.net_revenue, 0) AS DOUBLE) AS net_revenue,
         CAST(coalesce(n.transactions, 0) AS DOUBLE) AS transactions
  FROM dense_spine s LEFT JOIN demand_daily_net n USING (store_id, product_no, sales_date)
  LEFT JOIN dim_store ds ON ds.store_id = s.store_id)"""

CTE_FEATURES = """feat0 AS (
  SELECT *,
    CAST(year(sales_date) AS INTEGER) AS year, CAST(month(sales_date) AS INTEGER) AS month,
    CAST(quarter(sales_date) AS INTEGER) AS quarter, CAST(isodow(sales_date) - 1 AS INTEGER) AS day_of_week,
    CAST(day(sales_date) AS INTEGER) AS day_of_month, CAST(weekofyear(sales_date) AS INTEGER) AS week_of_year,
    CAST(isodow(sales_date) IN (6, 7) AS INTEGER) AS is_weekend,
    CASE WHEN gross_units = 0 THEN 0.0 ELSE returned_units / gross_units END AS return_rate,
    CASE WHEN gross_revenue = 0 THEN 0.0 ELSE returned_revenue / gross_revenue END AS revenue_return_rate,
    lag(gross_units, 1) OVER w AS lag_1, lag(gross_units, 7) OVER w AS lag_7,
    lag(gross_units, 14) OVER w AS lag_14, lag(gross_units, 30) OVER w AS lag_30,
    CASE WHEN count(gross_units) OVER w7 = 7 THEN avg(gross_units) OVER w7 END AS rolling_mean_7,
    CASE WHEN count(gross_units) OVER w7 = 7 THEN stddev_samp(gross_units) OVER w7 END AS rolling_std_7,
    CASE WHEN count(gross_units) OVER w14 = 14 THEN avg(gross_units) OVER w14 END AS rolling_mean_14,
    CASE WHEN count(gross_units) OVER w14 = 14 THEN stddev_samp(gross_units) OVER w14 END AS rolling_std_14,
    CASE WHEN count(gross_units) OVER w30 = 30 THEN avg(gross_units) OVER w30 END AS rolling_mean_30,
    CASE WHEN count(gross_units) OVER w30 = 30 THEN stddev_samp(gross_units) OVER w30 END AS rolling_std_30,
    CASE WHEN count(gross_units) OVER wf = 7 THEN sum(gross_units) OVER wf END AS target_demand_7d,
    coalesce(CAST(sum(CAST(gross_units AS DECIMAL(38,4))) OVER wp AS DOUBLE) / count(*) OVER wp, 0.0)
      AS product_avg_demand,
    coalesce(CAST(sum(CAST(gross_units AS DECIMAL(38,4))) OVER wsx AS DOUBLE) / count(*) OVER wsx, 0.0)
      AS store_avg_demand
  FROM dense_daily_demand
  WINDOW w AS (PARTITION BY store_id, product_no ORDER BY sales_date),
    w7 AS (PARTITION BY store_id, product_no ORDER BY sales_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    w14 AS (PARTITION BY store_id, product_no ORDER BY sales_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
    w30 AS (PARTITION BY store_id, product_no ORDER BY sales_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
    wf AS (PARTITION BY store_id, product_no ORDER BY sales_date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING),
    wp AS (PARTITION BY product_no ORDER BY store_id, sales_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    wsx AS (PARTITION BY store_id ORDER BY product_no, sales_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
features AS (
  SELECT *,
    CASE WHEN rolling_mean_7 IS NULL OR rolling_std_7 IS NULL OR rolling_mean_7 = 0 THEN 0.0
         ELSE rolling_std_7 / rolling_mean_7 END AS demand_cv_7,
    CASE WHEN rolling_mean_30 IS NULL OR rolling_std_30 IS NULL OR rolling_mean_30 = 0 THEN 0.0
         ELSE rolling_std_30 / rolling_mean_30 END AS demand_cv_30
  FROM feat0),
model_rows AS (
  SELECT store_id, product_no, sales_date, target_demand_7d, rolling_mean_7, lag_30, store_type, year, month,
         quarter, day_of_week, day_of_month, week_of_year, is_weekend, return_rate, revenue_return_rate,
         lag_1, lag_7, lag_14, rolling_std_7, rolling_mean_14, rolling_std_14, rolling_mean_30, rolling_std_30,
         demand_cv_7, demand_cv_30, product_avg_demand, store_avg_demand
  FROM features
  WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND lag_14 IS NOT NULL AND lag_30 IS NOT NULL
    AND rolling_mean_7 IS NOT NULL AND rolling_std_7 IS NOT NULL AND rolling_mean_14 IS NOT NULL
    AND rolling_std_14 IS NOT NULL AND rolling_mean_30 IS NOT NULL AND rolling_std_30 IS NOT NULL
    AND target_demand_7d IS NOT NULL)"""

FEATURE_SQL_PREFIX = f"WITH {CTE_STAR}, {CTE_DEMAND_DAILY_NET}, {CTE_DENSE}, {CTE_FEATURES}\n"

SQL_DENSE_DAILY_DEMAND = FEATURE_SQL_PREFIX + "SELECT * FROM dense_daily_demand"
SQL_CALENDAR_FEATURES = FEATURE_SQL_PREFIX + f"SELECT store_id, product_no, sales_date, {', '.join(CALENDAR_COLUMNS)} FROM features"
SQL_DEMAND_LAGS = FEATURE_SQL_PREFIX + "SELECT store_id, product_no, sales_date, lag_1, lag_7, lag_14, lag_30 FROM features"
SQL_ROLLING_DEMAND_STATS = FEATURE_SQL_PREFIX + f"SELECT store_id, product_no, sales_date, {', '.join(ROLLING_COLUMNS)} FROM features"
SQL_EXPANDING_AVG_DEMAND = FEATURE_SQL_PREFIX + "SELECT store_id, product_no, sales_date, product_avg_demand, store_avg_demand FROM features"
SQL_FORWARD_DEMAND_TARGET = FEATURE_SQL_PREFIX + "SELECT store_id, product_no, sales_date, target_demand_7d FROM features"
SQL_MODEL_ROWS_FILTER = FEATURE_SQL_PREFIX + "SELECT * FROM model_rows"

SQL_LEGACY_DEMAND_TARGET = f"""
WITH {CTE_STAR}, {CTE_DEMAND_DAILY_NET},
l AS (SELECT store_id, product_no, sales_date, CAST(gross_units AS DOUBLE) AS g,
             row_number() OVER w AS rn, lead(sales_date) OVER w AS nxt,
             count(gross_units) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 FOLLOWING) AS c,
             sum(CAST(gross_units AS DOUBLE)) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 FOLLOWING) AS s
      FROM demand_daily_net WINDOW w AS (PARTITION BY store_id, product_no ORDER BY sales_date))
SELECT store_id, product_no, sales_date, CASE WHEN rn >= 7 AND nxt IS NOT NULL AND c = 7 THEN s END AS legacy_target
FROM l
"""

SQL_FEATURE_DATASET_SUMMARY = FEATURE_SQL_PREFIX + """,
m AS (SELECT count(*) AS model_rows, min(sales_date) AS first_date, max(sales_date) AS last_date,
             count(DISTINCT (store_id, product_no)) AS pairs,
             count(*) - count(DISTINCT (store_id, product_no, sales_date)) AS duplicate_keys,
             count(*) FILTER (WHERE target_demand_7d < 0) AS negative_targets FROM model_rows),
d AS (SELECT count(*) AS dense_rows FROM dense_daily_demand)
SELECT CAST(dense_rows AS BIGINT) AS dense_rows, CAST(model_rows AS BIGINT) AS model_rows,
       CAST(dense_rows - model_rows AS BIGINT) AS removed_rows, first_date, last_date,
       CAST(pairs AS BIGINT) AS pairs, CAST(duplicate_keys AS BIGINT) AS duplicate_keys,
       CAST(negative_targets AS BIGINT) AS negative_targets,
       CASE WHEN pairs > 0 THEN model_rows / pairs END AS avg_rows_per_pair
FROM d, m
"""
