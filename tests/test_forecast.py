"""Forecasting: split and baseline against reference SQL; a training run checked by exact recomputation."""

import math

import pytest
from pyspark.sql import functions as F
from shelfwise.plans import forecast
from shelfwise.plans.features import TARGET
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("query,sql", [(forecast.time_split_report, forecast.SQL_TIME_SPLIT_REPORT),
                                       (forecast.baseline_forecast_metrics, forecast.SQL_BASELINE_FORECAST_METRICS)],
                         ids=["time_split_report", "baseline_forecast_metrics"])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_split_and_baseline_match_reference_sql(spark, tiny_dir, odd_dir, query, sql, which):
    d = tiny_dir if which == "tiny" else odd_dir
    assert_matches_sql(query(spark, d), d, sql)


def _metrics(pairs):
    n = len(pairs)
    if n == 0:
        return None
    errs = [p - a for a, p in pairs]
    mean_a = sum(a for a, _ in pairs) / n
    sst = sum((a - mean_a) ** 2 for a, _ in pairs)
    say = sum(abs(a) for a, _ in pairs)
    return dict(rows=n, mae=sum(abs(e) for e in errs) / n, rmse=math.sqrt(sum(e * e for e in errs) / n),
                r2=None if sst == 0 else 1 - sum(e * e for e in errs) / sst,
                wape=None if say == 0 else 100 * sum(abs(e) for e in errs) / say)


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-7,
                                                                                          abs_tol=1e-9))


def _tier(qty, rop, doi):
    if qty <= 0:
        return "CRITICAL"
    if qty <= rop or (doi is not None and doi < 7):
        return "HIGH RISK"
    if doi is not None and doi < 21:
        return "MONITOR"
    if doi is not None and doi > 90:
        return "EXCESS STOCK"
    return "HEALTHY"


def test_observed_model_rows_match_brute_force(spark, odd_dir):
    import pandas as pd
    from shelfwise.plans.features import load_observed_model_rows
    from shelfwise.plans.views import views_for
    daily = views_for(spark, odd_dir).demand_daily_net.toPandas()
    daily["g"] = daily["gross_units"].astype(float)
    want = {}
    for (store, product), grp in daily.sort_values("sales_date").groupby(["store_id", "product_no"]):
        g = grp["g"].reset_index(drop=True)
        dates = grp["sales_date"].reset_index(drop=True)
        prev = g.shift(1)
        lags = {n: g.shift(n) for n in (1, 7, 14, 30)}
        stats = {w: (prev.rolling(w, min_periods=w).mean(), prev.rolling(w, min_periods=w).std()) for w in (7, 14, 30)}
        target = g.shift(-1).rolling(7, min_periods=7).sum()
        for i in range(len(g)):
            vals = [lags[n][i] for n in (1, 7, 14, 30)] + [v[i] for w in (7, 14, 30) for v in stats[w]] + [target[i]]
            if all(pd.notna(v) for v in vals):
                want[(store, product, dates[i])] = (lags[1][i], lags[30][i], stats[7][0][i], stats[30][1][i], target[i])
    got = {(r.store_id, r.product_no, r.sales_date): (r.lag_1, r.lag_30, r.rolling_mean_7, r.rolling_std_30, r[TARGET])
           for r in load_observed_model_rows(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for k, vals in want.items():
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(got[k], vals)), k
