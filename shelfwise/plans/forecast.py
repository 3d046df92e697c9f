"""7-day demand forecasting with distributed trees.

Model rows (complete features and target) are split by distinct dates into
train / validation / test (70/15/15).  Candidates — the naive baseline
(7 × trailing 7-day mean), a random forest, gradient-boosted trees and a
histogram-style boosted model — are compared on validation; the best is
retrained on train ∪ validation, evaluated once on test and saved as a table
of trees with its feature list.  Training is distributed over all model rows
(``operators.trees``); nothing is sampled down.

Two set-ups share this code.  The default trains on the dense zero-filled
series with the forward 7-day target, codes the store type as an ordinal,
lets the baseline win and clips forecasts at 0.  The earlier set-up
(:meth:`ForecastConfig.observed_days`) trains on observed sale days with the
legacy target, one-hot encodes the store type, picks among learned models
only and keeps raw predictions.
"""

from __future__ import annotations

import hashlib
import json
import math
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.fingerprint import content_fingerprint
from shelfwise.operators.metrics import regression_metrics
from shelfwise.operators.trees import (Boosting, Forest, bin_edges, binned_blocks, boosted_models, forest_trees, importances,
                                       predicted)
from shelfwise.plans.features import (DENSE_MEASURES, FEATURE_SQL_PREFIX, FEATURES, TARGET, dense_daily_demand_from,
                                      dense_totals, feature_table_from, load_model_rows, load_observed_model_rows)
from shelfwise.plans.optimize import (PLAN_COLUMNS, latest_model_row, reorder_plan_from)
from shelfwise.plans.views import Views, latest_sales_date, views_for
from shelfwise.session import parquet_exists, workspace

BASELINE = "baseline_7x_rolling_mean_7"
TRAIN_SHARE, VALIDATION_SHARE = 0.70, 0.85
KEYS = ["store_id", "product_no", "sales_date"]
NUMERIC_FEATURES = [f for f in FEATURES if f != "store_type"]
METRIC_COLUMNS = ["mae", "rmse", "r2", "wape"]


@dataclass
class ForecastConfig:
    """Candidate models and their settings (the defaults are the documented model settings)."""
    random_forest: Forest = Forest(trees=200, depth=15, least_rows=2)
    gradient_boosting: Boosting = Boosting(trees=300, rate=0.05, depth=5, share=0.8)
    hist_gradient_boosting: Boosting = Boosting(trees=300, rate=0.08, leaves=31, l2=1.0, least_rows=20)
    # "dense": zero-filled daily series with the forward target;
    # "observed": sale days only with the legacy target.
    rows: str = "dense"
    # Store type as an "ordinal" code or as "one_hot" columns (every level kept).
    encoding: str = "ordinal"
    baseline_can_win: bool = True
    clip: bool = True

    @classmethod
    def observed_days(cls) -> "ForecastConfig":
        """Settings of the earlier forecasting job (observed sale days, legacy target)."""
        return cls(gradient_boosting=Boosting(trees=200, rate=0.05, depth=5, least_rows=2),
                   hist_gradient_boosting=Boosting(trees=300, rate=0.05, leaves=31, least_rows=20),
                   rows="observed", encoding="one_hot", baseline_can_win=False, clip=False)

    def model_rows(self, spark: SparkSession, data_dir: str) -> DataFrame:
        if self.rows == "observed":
            return load_observed_model_rows(spark, data_dir)
        return load_model_rows(spark, data_dir)

    def tag(self) -> str:
        """Short digest of the settings, naming the folder of models trained with them."""
        return hashlib.sha1(json.dumps(asdict(self), sort_keys=True).encode()).hexdigest()[:8]

    def candidates(self) -> dict[str, Forest | Boosting]:
        return {name: getattr(self, name) for name in ("random_forest", "gradient_boosting", "hist_gradient_boosting")}


# ------------------------------------------------------------------ split

def split_dates(model_rows: DataFrame):
    """(train_end, validation_end) from the sorted distinct dates (1-based ⌊0.70n⌋, ⌊0.85n⌋).

    Distinct dates are bounded by the calendar span, so numbering them in one
    window is cheap; only the two boundary dates reach the driver.
    """
    dates = model_rows.select("sales_date").distinct()
    n = dates.count()
    i_train, i_val = math.floor(TRAIN_SHARE * n), math.floor(VALIDATION_SHARE * n)
    numbered = dates.select("sales_date", F.row_number().over(Window.orderBy("sales_date")).alias("i"))
    picked = {r.i: r.sales_date for r in numbered.where(F.col("i").isin(i_train, i_val)).collect()}
    return picked.get(i_train), picked.get(i_val)


def with_part(model_rows: DataFrame, train_end, validation_end) -> DataFrame:
    d = F.col("sales_date")
    part = F.when(F.lit(train_end).isNotNull() & (d <= F.lit(train_end)), "train") \
        .when(F.lit(validation_end).isNotNull() & (d <= F.lit(validation_end)), "validation").otherwise("test")
    return model_rows.withColumn("part", part)


def time_split_report_from(model_rows: DataFrame) -> DataFrame:
    train_end, val_end = split_dates(model_rows)
    parts = with_part(model_rows, train_end, val_end)
    g = parts.groupBy("part").agg(F.min("sales_date").alias("first_date"), F.max("sales_date").alias("last_date"),
                                  F.count(F.lit(1)).alias("rows"))
    names = model_rows.sparkSession.createDataFrame([("train", 1), ("validation", 2), ("test", 3)], "part string, o int")
    return names.join(g, "part", "left").orderBy("o").select(
        "part", "first_date", "last_date", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


# ------------------------------------------------------------ predictions

def baseline_prediction(df: DataFrame, clip: bool = True) -> DataFrame:
    naive = F.lit(7.0) * F.col("rolling_mean_7")
    return df.withColumn("prediction", F.greatest(naive, F.lit(0.0)) if clip else naive)


FEATURE_ORDER = ["store_type"] + NUMERIC_FEATURES


@dataclass
class Forecaster:
    """A fitted model: how rows become numbers, and trees by candidate name (None for the baseline)."""
    levels: list[str]
    encoding: str
    base: float | None = None
    trees: DataFrame | None = None

    def features(self) -> dict[str, Column]:
        """Columns of the model by name: the store type as alphabetical code or one column per level, then the numbers.

        Store types that training did not see get a code, or a column, of their own.
        """
        level = F.array_position(F.array(*(F.lit(x) for x in self.levels)), F.col("store_type")) if self.levels else F.lit(0)
        code = F.when(level > 0, level - 1).otherwise(len(self.levels)).cast("double")
        if self.encoding == "one_hot":
            coded = {f"store_type_{name}": (code == k).cast("double") for k, name in enumerate([*self.levels, "__unknown"])}
        else:
            coded = {"store_type": code}
        return coded | {name: F.col(name).cast("double") for name in NUMERIC_FEATURES}

    def predict(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("prediction", predicted(list(self.features().values()), self.trees, self.base))


def fit_forecasters(rows: DataFrame, candidates: dict[str, Forest | Boosting], encoding: str, folder: str) -> dict[str, Forecaster]:
    """Fit the candidates on ``rows``, all at the same time, and save their trees in ``folder``."""
    levels = sorted(r.store_type for r in rows.select("store_type").distinct().collect())
    shape = Forecaster(levels, encoding)
    names = list(shape.features())
    numbers = rows.select(*KEYS, F.col(TARGET), *(c.alias(name) for name, c in shape.features().items()))
    edges = bin_edges(numbers, names)
    blocks = binned_blocks(numbers, names, TARGET, edges, KEYS)
    mean = rows.agg(F.avg(TARGET)).first()[0]

    # Boosted models grow together, since each of their many short jobs can count for all of them.
    boosted = [name for name, settings in candidates.items() if isinstance(settings, Boosting)]
    trees = dict(zip(boosted, boosted_models(blocks, edges, mean, [candidates[name] for name in boosted]))) if boosted else {}
    trees |= {name: forest_trees(blocks, edges, settings) for name, settings in candidates.items() if isinstance(settings, Forest)}
    grown = reduce(DataFrame.union, (trees[name].withColumn("model_name", F.lit(name)) for name in candidates))
    grown.write.mode("overwrite").parquet(folder)
    saved = rows.sparkSession.read.schema(grown.schema).parquet(folder)
    return {name: Forecaster(levels, encoding, None if isinstance(settings, Forest) else mean, saved.where(F.col("model_name") == name))
            for name, settings in candidates.items()}


def _prepared(rows: DataFrame) -> DataFrame:
    """Fill remaining NULL features with 0 and NULL store types with a label (the model needs values)."""
    return rows.fillna(0.0, subset=NUMERIC_FEATURES).fillna("UNKNOWN", subset=["store_type"])


def _clip(df: DataFrame, clip: bool = True) -> DataFrame:
    return df.withColumn("prediction", F.greatest(F.col("prediction"), F.lit(0.0))) if clip else df


# -------------------------------------------------------------- training

def _paths(spark, data_dir, model_rows: DataFrame, config: ForecastConfig):
    """Output folders of the training run for exactly these model rows.

    The folder is named by a content fingerprint of the model rows, so a
    later application over unchanged data finds the saved model and its
    outputs, while changed data never meets a model trained on other rows;
    the model settings are part of the name too.
    """
    base = workspace(spark, data_dir, "forecast", f"{content_fingerprint(model_rows)}-{config.tag()}",
                     durable=True)
    return {k: f"{base}/{k}" for k in ("candidates", "model", "meta", "comparison", "final_test", "importance",
                                       "test_predictions")}


def train_and_select(spark: SparkSession, data_dir: str, config: ForecastConfig | None = None,
                     force: bool = False) -> DataFrame:
    """Train candidates, compare on validation, retrain the winner, save it and its outputs.

    Writes below the work folder: the trees of the winner (unless the
    baseline wins), a metadata row (winner, feature list, split dates), the
    comparison table, the final test metrics, feature importances and the
    test predictions.  Returns the comparison table.

    Training is seeded, so the same rows and settings give the same models;
    when a complete run for exactly these model rows and settings is already
    saved, its comparison is returned instead of training again, unless
    ``force`` is set.
    """
    config = config or ForecastConfig()
    model_rows = config.model_rows(spark, data_dir)
    paths = _paths(spark, data_dir, model_rows, config)
    if not force and _complete(spark, paths):
        return spark.read.parquet(paths["comparison"])
    rows = _prepared(model_rows)
    train_end, val_end = split_dates(rows)
    parts = with_part(rows, train_end, val_end)
    train, val, test = (parts.where(F.col("part") == p) for p in ("train", "validation", "test"))
    has_train = train.limit(1).count() > 0

    results = [regression_metrics(baseline_prediction(val, config.clip), TARGET, "prediction")
               .select(F.lit(BASELINE).alias("model_name"), *METRIC_COLUMNS)]
    fitted = fit_forecasters(train, config.candidates(), config.encoding, paths["candidates"]) if has_train else {}
    for name in config.candidates():
        if has_train:
            scored = _clip(fitted[name].predict(val), config.clip)
            results.append(regression_metrics(scored, TARGET, "prediction")
                           .select(F.lit(name).alias("model_name"), *METRIC_COLUMNS))
        else:
            results.append(spark.createDataFrame([(name, None, None, None, None)],
                                                 "model_name string, mae double, rmse double, r2 double, wape double"))
    comparison = results[0]
    for r in results[1:]:
        comparison = comparison.unionByName(r)
    # A handful of rows (one per candidate): ranking them in one window is free.
    rank = F.row_number().over(Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("mae").asc_nulls_last(),
                                              F.col("model_name")))
    comparison = comparison.withColumn("rank", rank.cast("int"))
    comparison.write.mode("overwrite").parquet(paths["comparison"])
    comparison = spark.read.parquet(paths["comparison"])
    eligible = comparison if config.baseline_can_win and has_train else \
        comparison.where(F.col("model_name") != BASELINE)
    winner = eligible.orderBy("rank").first().model_name if has_train else BASELINE

    fit_rows = parts.where(F.col("part").isin("train", "validation"))
    names, shape = FEATURE_ORDER, {}
    if winner == BASELINE:
        test_scored = baseline_prediction(test, config.clip)
        importance = spark.createDataFrame([], "feature string, importance double, rank int")
    else:
        model = fit_forecasters(fit_rows, {winner: config.candidates()[winner]}, config.encoding, paths["model"])[winner]
        test_scored = _clip(model.predict(test), config.clip)
        names, shape = list(model.features()), {"levels": model.levels, "encoding": model.encoding, "base": model.base}
        weights = importances(model.trees)
        importance = spark.createDataFrame([(f, float(w)) for f, w in zip(names, weights)],
                                           "feature string, importance double")
        importance = importance.withColumn("rank", F.row_number().over(
            Window.orderBy(F.col("importance").desc(), F.col("feature"))).cast("int"))
    importance.write.mode("overwrite").parquet(paths["importance"])
    preds = test_scored.select(*KEYS, F.col(TARGET).alias("actual"), F.col("prediction").alias("predicted"),
                               F.abs(F.col(TARGET) - F.col("prediction")).alias("absolute_error"))
    preds.write.mode("overwrite").parquet(paths["test_predictions"])
    preds = spark.read.parquet(paths["test_predictions"])
    final = regression_metrics(preds, "actual", "predicted").select(
        F.lit(winner).alias("model_name"), "rows", *METRIC_COLUMNS)
    final.write.mode("overwrite").parquet(paths["final_test"])
    meta = {"winner": winner, "features": names, "target": TARGET, "rows": config.rows, "shape": shape,
            "train_end": str(train_end) if train_end else None,
            "validation_end": str(val_end) if val_end else None}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").json(paths["meta"])
    return comparison


def _ensure_trained(spark: SparkSession, data_dir: str, config: ForecastConfig | None = None) -> dict:
    """Folders of the saved training run for the current model rows (training first when absent)."""
    config = config or ForecastConfig()
    paths = _paths(spark, data_dir, config.model_rows(spark, data_dir), config)
    if not _complete(spark, paths):
        train_and_select(spark, data_dir, config, force=True)
    return paths


def _complete(spark: SparkSession, paths: dict) -> bool:
    """True when a training run finished: the metadata row is written last."""
    tables = [paths["comparison"], paths["final_test"], paths["test_predictions"], paths["importance"]]
    return _json_exists(spark, paths["meta"]) and all(parquet_exists(spark, p) for p in tables)


def _json_exists(spark: SparkSession, path: str) -> bool:
    try:
        return spark.read.json(path).first() is not None
    except Exception:
        return False


def load_forecaster(spark: SparkSession, data_dir: str, config: ForecastConfig | None = None):
    """(winner name, Forecaster or None for the baseline) of the saved training run."""
    paths = _ensure_trained(spark, data_dir, config)
    meta = json.loads(spark.read.json(paths["meta"]).first().meta)
    model = None if meta["winner"] == BASELINE else Forecaster(**meta["shape"], trees=spark.read.parquet(paths["model"]))
    return meta["winner"], model


def learned_forecast(spark: SparkSession, data_dir: str, model_rows: DataFrame,
                     config: ForecastConfig | None = None) -> DataFrame:
    """Forecast from the saved model for each pair's latest model row, clipped at 0."""
    winner, model = load_forecaster(spark, data_dir, config)
    latest = _prepared(latest_model_row(model_rows))
    scored = baseline_prediction(latest) if model is None else model.predict(latest)
    return scored.withColumn("forecast_demand_7d", F.greatest(F.col("prediction"), F.lit(0.0)))


# -------------------------------------------------------------- queries

def time_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation and test periods of the 70/15/15 date split, with row counts."""
    return time_split_report_from(load_model_rows(spark, data_dir))


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the naive 7-day forecast on the validation and test parts."""
    rows = load_model_rows(spark, data_dir)
    parts = baseline_prediction(with_part(rows, *split_dates(rows)))
    m = regression_metrics(parts.where(F.col("part") != "train"), TARGET, "prediction", ["part"])
    names = spark.createDataFrame([("validation", 1), ("test", 2)], "part string, o int")
    return names.join(m, "part", "left").orderBy("o").select(
        "part", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), *METRIC_COLUMNS)


def forecast_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and compare the candidate models; save the retrained winner and its outputs."""
    return train_and_select(spark, data_dir)


def forecast_training_observed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier forecasting job: candidates compared on observed sale days with the legacy target.

    Store type is one-hot encoded, the winner is the best learned model (the
    baseline is reported but cannot win), and predictions are not clipped.
    The retrained winner and its outputs are saved beside the default run's.
    """
    return train_and_select(spark, data_dir, ForecastConfig.observed_days())


def forecast_final_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the retrained winning model on the held-out test part."""
    return spark.read.parquet(_ensure_trained(spark, data_dir)["final_test"])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each input feature in the winning model (empty for the baseline)."""
    return spark.read.parquet(_ensure_trained(spark, data_dir)["importance"])


def test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row test predictions of the winning model with keys and absolute error."""
    return spark.read.parquet(_ensure_trained(spark, data_dir)["test_predictions"])


def forecast_by_date_from(preds: DataFrame) -> DataFrame:
    g = preds.groupBy("sales_date").agg(F.sum("actual").alias("actual_total"),
                                        F.sum("predicted").alias("predicted_total"),
                                        F.sum("absolute_error").alias("abs_error_total"))
    # One row per test date: bounded by the calendar span.
    rank = F.row_number().over(Window.orderBy(F.col("abs_error_total").desc(), F.col("sales_date")))
    return g.withColumn("error_rank", rank.cast("int"))


def forecast_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted demand per test date, ranked by total absolute error."""
    return forecast_by_date_from(test_predictions(spark, data_dir))


def forecast_accuracy_by_store_from(preds: DataFrame) -> DataFrame:
    """Held-out accuracy per store: rows, MAE, RMSE, R², WAPE of the test predictions."""
    return regression_metrics(preds, "actual", "predicted", ["store_id"])


def forecast_accuracy_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the winning model forecasts well or badly: its test-part accuracy per store."""
    return forecast_accuracy_by_store_from(test_predictions(spark, data_dir))


def next_week_features(v: Views, as_of) -> DataFrame:
    """Features of every Store×Product on the day ``as_of``, whose series go on with days without sales until then.

    Pairs with fewer than 30 days before ``as_of`` have no complete features and are left out.
    """
    daily, keys = v.demand_daily_net, ["store_id", "product_no"]
    last_day = daily.select(*keys).distinct().select(
        *keys, F.lit(as_of).cast("date").alias("sales_date"), *(F.lit(0).cast(daily.schema[m].dataType).alias(m) for m in DENSE_MEASURES))
    longer = daily.select(*last_day.columns).unionByName(last_day)
    return feature_table_from(dense_daily_demand_from(longer, v.star.store_attributes), dense_totals(longer)).where(
        (F.col("sales_date") == F.lit(as_of).cast("date")) & F.col("lag_30").isNotNull())


def next_week_forecast_from(v: Views, winner: str, model: Forecaster | None) -> DataFrame:
    rows = _prepared(next_week_features(v, latest_sales_date(v.star.fact_sales)))
    naive = baseline_prediction(rows).withColumnRenamed("prediction", "naive_forecast_7d")
    scored = naive.withColumn("prediction", F.col("naive_forecast_7d")) if model is None else model.predict(naive)
    return _clip(scored).select("store_id", "product_no", F.col("sales_date").alias("as_of_date"), "naive_forecast_7d",
                                F.col("prediction").alias("forecast_demand_7d"))


def next_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of the seven days after the latest sale for every Store×Product, from the saved model; written and read back."""
    path = workspace(spark, data_dir, "forecast", "next_week")
    next_week_forecast_from(views_for(spark, data_dir), *load_forecaster(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


OPTIMIZATION_COLUMNS = [c for c in PLAN_COLUMNS if c != "inventory_gap"]


def write_learned_plan(spark: SparkSession, data_dir: str, config: ForecastConfig | None = None) -> DataFrame:
    """Reorder plan from the saved learned forecast, written to the work folder; returns it read back."""
    v = views_for(spark, data_dir)
    forecasts = learned_forecast(spark, data_dir, load_model_rows(spark, data_dir), config)
    plan = reorder_plan_from(v.inventory_position, forecasts)
    path = workspace(spark, data_dir, "plan", "inventory_optimization")
    plan.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def inventory_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder plan from the saved learned forecast; written to the work folder and read back."""
    return write_learned_plan(spark, data_dir).select(*OPTIMIZATION_COLUMNS)


# ------------------------------------------------- reference SQL (DuckDB)

CTE_SPLIT = """split_dates AS (SELECT sales_date, row_number() OVER (ORDER BY sales_date) AS i,
                              count(*) OVER () AS n FROM (SELECT DISTINCT sales_date FROM model_rows)),
split_bounds AS (SELECT max(CASE WHEN i = floor(0.7 * n) THEN sales_date END) AS train_end,
                        max(CASE WHEN i = floor(0.85 * n) THEN sales_date END) AS validation_end FROM split_dates),
parts AS (SELECT m.*, CASE WHEN train_end IS NOT NULL AND sales_date <= train_end THEN 'train'
                           WHEN validation_end IS NOT NULL AND sales_date <= validation_end THEN 'validation'
                           ELSE 'test' END AS part
          FROM model_rows m, split_bounds)"""

SQL_TIME_SPLIT_REPORT = FEATURE_SQL_PREFIX.rstrip() + ",\n" + CTE_SPLIT + """,
names AS (SELECT * FROM (VALUES ('train', 1), ('validation', 2), ('test', 3)) t(part, o))
SELECT n.part, min(p.sales_date) AS first_date, max(p.sales_date) AS last_date, CAST(count(p.part) AS BIGINT) AS rows
FROM names n LEFT JOIN parts p USING (part) GROUP BY n.part, n.o ORDER BY n.o"""

SQL_BASELINE_FORECAST_METRICS = FEATURE_SQL_PREFIX.rstrip() + ",\n" + CTE_SPLIT + """,
b AS (SELECT part, target_demand_7d AS y, greatest(7.0 * rolling_mean_7, 0.0) AS p FROM parts WHERE part <> 'train'),
m AS (SELECT part, count(*) AS rows, avg(abs(p - y)) AS mae, sqrt(avg((p - y) * (p - y))) AS rmse,
             CASE WHEN var_pop(y) * count(*) <> 0 THEN 1.0 - sum((p - y) * (p - y)) / (var_pop(y) * count(*)) END AS r2,
             CASE WHEN sum(abs(y)) <> 0 THEN 100.0 * sum(abs(p - y)) / sum(abs(y)) END AS wape
      FROM b GROUP BY part),
names AS (SELECT * FROM (VALUES ('validation', 1), ('test', 2)) t(part, o))
SELECT n.part, CAST(coalesce(m.rows, 0) AS BIGINT) AS rows, mae, rmse, r2, wape
FROM names n LEFT JOIN m USING (part) ORDER BY n.o"""
