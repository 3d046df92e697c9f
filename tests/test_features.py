from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import series
from shelfwise.operators.series import densify, expanding_prior_mean
from shelfwise.plans import features
from tests.conftest import assert_matches_sql

CASES = [
    (features.dense_daily_demand, features.SQL_DENSE_DAILY_DEMAND),
    (features.calendar_features, features.SQL_CALENDAR_FEATURES),
    (features.demand_lags, features.SQL_DEMAND_LAGS),
    (features.rolling_demand_stats, features.SQL_ROLLING_DEMAND_STATS),
    (features.expanding_avg_demand, features.SQL_EXPANDING_AVG_DEMAND),
    (features.forward_demand_target, features.SQL_FORWARD_DEMAND_TARGET),
    (features.legacy_demand_target, features.SQL_LEGACY_DEMAND_TARGET),
    (features.model_rows_filter, features.SQL_MODEL_ROWS_FILTER),
    (features.feature_dataset_summary, features.SQL_FEATURE_DATASET_SUMMARY),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_query_matches_reference_sql(spark, tiny_dir, query, sql):
    assert_matches_sql(query(spark, tiny_dir), tiny_dir, sql)


def _series(spark, rows):
    return spark.createDataFrame(rows, "store_id string, product_no string, sales_date date, gross_units double")


def test_rolling_lag_and_target_match_pandas_on_short_series(spark):
    import datetime as dt
    import random
    rnd = random.Random(7)
    rows = []
    for p, length in [("P1", 1), ("P2", 7), ("P3", 8), ("P4", 31), ("P5", 38)]:
        for i in range(length):
            rows.append(("S1", p, dt.date(2025, 1, 1) + dt.timedelta(days=i), float(rnd.randint(0, 9))))
    dense = _series(spark, rows)
    got = features.feature_table_from(dense.withColumn("store_type", F.lit("X"))
                                      .withColumn("returned_units", F.lit(0.0))
                                      .withColumn("returned_revenue", F.lit(0.0))
                                      .withColumn("gross_revenue", F.lit(0.0))).toPandas()
    pdf = pd.DataFrame(rows, columns=["store_id", "product_no", "sales_date", "gross_units"])
    g = pdf.groupby(["store_id", "product_no"])["gross_units"]
    pdf["lag_7"] = g.shift(7)
    pdf["rolling_mean_7"] = g.transform(lambda s: s.shift(1).rolling(7).mean())
    pdf["rolling_std_30"] = g.transform(lambda s: s.shift(1).rolling(30).std())
    pdf["target"] = g.transform(lambda s: s[::-1].rolling(7).sum()[::-1].shift(-1))
    m = got.merge(pdf, on=["store_id", "product_no", "sales_date"], suffixes=("", "_pd"))
    assert len(m) == len(rows)
    for a, b in [("lag_7", "lag_7_pd"), ("rolling_mean_7", "rolling_mean_7_pd"),
                 ("rolling_std_30", "rolling_std_30_pd"), ("target_demand_7d", "target")]:
        pd.testing.assert_series_equal(m[a].rename(None), m[b].rename(None), check_exact=False, rtol=1e-9,
                                       check_names=False)


def test_zero_mean_window_gives_zero_variation(spark):
    import datetime as dt
    rows = [("S1", "P", dt.date(2025, 1, 1) + dt.timedelta(days=i), 0.0) for i in range(40)]
    f = features.feature_table_from(_series(spark, rows).withColumn("store_type", F.lit("X"))
                                    .withColumn("returned_units", F.lit(0.0))
                                    .withColumn("returned_revenue", F.lit(0.0))
                                    .withColumn("gross_revenue", F.lit(0.0)))
    r = f.where("sales_date = '2025-02-05'").first()
    assert r.rolling_mean_30 == 0.0 and r.demand_cv_30 == 0.0 and r.return_rate == 0.0


def test_expanding_mean_over_interleaved_stores_matches_pandas(spark):
    import datetime as dt
    rows = []
    for s, start, vals in [("S1", 0, [1, 2, 3, 4]), ("S2", 2, [10, 20, 30]), ("S3", 1, [5])]:
        for i, v in enumerate(vals):
            rows.append((s, "P", dt.date(2025, 1, 1) + dt.timedelta(days=start + i), float(v)))
    df = _series(spark, rows)
    got = expanding_prior_mean(df, "product_no", "store_id", "sales_date", "gross_units", "avg").toPandas()
    pdf = pd.DataFrame(rows, columns=["store_id", "product_no", "sales_date", "gross_units"]) \
        .sort_values(["product_no", "store_id", "sales_date"])
    pdf["avg"] = pdf.groupby("product_no")["gross_units"].transform(
        lambda s: s.expanding().mean().shift(1)).fillna(0.0)
    m = got.merge(pdf, on=["store_id", "product_no", "sales_date"])
    assert (m["avg_x"] - m["avg_y"]).abs().max() < 1e-12


def test_days_without_sales_are_never_shuffled(spark, tiny_dir):
    table = features.features_for(spark, tiny_dir).features
    above_days = table._jdf.queryExecution().executedPlan().toString().split("Generate explode")[0]
    assert "Window" in above_days and "Exchange hashpartitioning" not in above_days


def test_repeated_and_missing_days_of_a_series(spark):
    import datetime as dt
    day = dt.date(2025, 1, 1)
    rows = [("S", None, day, 2.0), ("S", None, day, 3.0), ("S", None, day + dt.timedelta(days=3), 4.0), ("S", "P", day, None)]
    got = densify(_series(spark, rows), ["store_id", "product_no"], "sales_date", ["gross_units"]).collect()
    assert sorted((r.product_no or "", r.sales_date.day, r.gross_units) for r in got) == [
        ("", 1, 5.0), ("", 2, 0.0), ("", 3, 0.0), ("", 4, 4.0), ("P", 1, 0.0)]


def test_more_tasks_share_the_series_when_there_are_more_days(spark, monkeypatch):
    rows = [("s", f"p{k}", date(2024, 1, day), 1.0) for k in range(20) for day in (1, 30)]
    daily, keys = _series(spark, rows), ["store_id", "product_no"]
    few = series.tasks_for_series(daily, keys, "sales_date")
    monkeypatch.setattr(series, "TASK_DAYS", 10)
    many = series.tasks_for_series(daily, keys, "sales_date")
    assert (few, many, series.tasks_for_series(daily, keys, "sales_date", longest=15)) == (None, 60, 30)
    dense = densify(daily, keys, "sales_date", ["gross_units"], many)
    assert dense.rdd.getNumPartitions() == 60
    assert sorted(dense.collect()) == sorted(densify(daily, keys, "sales_date", ["gross_units"]).collect())
