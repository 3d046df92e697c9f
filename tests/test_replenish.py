"""Transfers, purchase orders, supplier service, drift, fact quality and dashboard tables against independent SQL."""

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import drift, forecast, replenish, service
from shelfwise.plans.features import load_model_rows
from shelfwise.plans.views import views_for


def test_transfers_fill_takers_in_turn(spark):
    # Two givers with 10 and 7 to spare; takers need 4, 9 and 8, so the last one gets 4.
    rows = [("G1", 10, 0, 0), ("G2", 7, 0, 0), ("T1", 0, 4, 90), ("T2", 0, 9, 80), ("T3", 0, 8, 70)]
    scored = spark.createDataFrame(rows, "store_id string, qty_on_hand int, recommended_reorder_qty long, priority_score int").select(
        "*", F.lit("P").alias("product_no"), F.lit(0.0).alias("forecast_demand_7d"), F.lit(0).alias("inventory_value_at_risk"),
        F.when(F.col("qty_on_hand") > 0, "EXCESS STOCK").otherwise("CRITICAL").alias("inventory_risk"))
    found = {(r.from_store, r.to_store): r.transfer_qty for r in replenish.stock_transfers_from(scored).collect()}
    assert found == {("G1", "T1"): 4, ("G1", "T2"): 6, ("G2", "T2"): 3, ("G2", "T3"): 4}


def test_next_week_forecast_continues_every_series(spark, tiny_dir):
    v = views_for(spark, tiny_dir)
    rows = {(r.store_id, r.product_no): r for r in forecast.next_week_forecast_from(v, forecast.BASELINE, None).collect()}
    daily = v.demand_daily_net.select("store_id", "product_no", "sales_date", F.col("gross_units").cast("double").alias("units")).toPandas()
    last = v.star.fact_sales.agg(F.max("transaction_date")).first()[0]
    wanted = {}
    for pair, own in daily.groupby(["store_id", "product_no"]):
        age = own["sales_date"].map(lambda d: (last - d).days)
        if age.max() >= 30:
            wanted[pair] = max(0.0, own["units"][(age >= 1) & (age <= 7)].sum())
    assert rows.keys() == wanted.keys() and len(rows) > load_model_rows(spark, tiny_dir).select("store_id").distinct().count()
    assert all(abs(rows[k].naive_forecast_7d - n) < 1e-9 and rows[k].forecast_demand_7d == rows[k].naive_forecast_7d
               and rows[k].as_of_date == last for k, n in wanted.items())
