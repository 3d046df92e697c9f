import pytest
from pyspark.sql import functions as F

from shelfwise.plans import optimize, recommend


def _positions(spark, rows):
    return spark.createDataFrame(rows, "store_id string, product_no string, qty_on_hand double, cost double") \
        .select("store_id", "product_no", F.col("qty_on_hand").cast("decimal(18,4)").alias("qty_on_hand"),
                F.col("cost").cast("decimal(18,2)").alias("cost_of_stocks"),
                F.lit("T").alias("store_type"), F.lit("C").alias("product_category"))


def _forecasts(spark, rows):
    return spark.createDataFrame(rows, "store_id string, product_no string, forecast_demand_7d double, "
                                       "rolling_std_30 double") \
        .select("*", F.lit(0.0).alias("rolling_mean_30"), F.lit(0.0).alias("demand_cv_30"),
                F.lit(None).cast("date").alias("sales_date"))


def test_tier_boundaries(spark):
    # daily demand 1 unit (forecast 7), no variability: reorder point 7.
    pos = _positions(spark, [("S", "zero", 0.0, 5.0), ("S", "at_rop", 7.0, 5.0), ("S", "doi20", 20.0, 5.0),
                             ("S", "doi21", 21.0, 5.0), ("S", "doi90", 90.0, 5.0), ("S", "doi91", 91.0, 5.0),
                             ("S", "noforecast", 3.0, None)])
    fc = _forecasts(spark, [("S", p, 7.0, 0.0) for p in ("zero", "at_rop", "doi20", "doi21", "doi90", "doi91")])
    plan = {r.product_no: r for r in optimize.reorder_plan_from(pos, fc).collect()}
    assert plan["zero"].inventory_risk == "CRITICAL" and plan["zero"].recommended_reorder_qty == 7
    assert plan["at_rop"].inventory_risk == "HIGH RISK" and plan["at_rop"].recommended_reorder_qty == 0
    assert plan["doi20"].inventory_risk == "MONITOR"
    assert plan["doi21"].inventory_risk == "HEALTHY"
    assert plan["doi90"].inventory_risk == "HEALTHY"
    assert plan["doi91"].inventory_risk == "EXCESS STOCK"
    nf = plan["noforecast"]
    assert nf.forecast_demand_7d == 0.0 and nf.days_of_inventory is None and nf.inventory_risk == "HEALTHY"
    assert nf.inventory_value == 0 and nf.inventory_value_at_risk == 0
    assert plan["zero"].inventory_value_at_risk == 5


def test_priority_score_grid(spark):
    rows = []
    for tier in optimize.TIERS:
        for abc in ("A", "B", "C", None):
            for fc in (0.0, 3.0):
                rows.append((tier, f"{tier}-{abc}-{fc}", abc, fc))
    plan = spark.createDataFrame(rows, "inventory_risk string, product_no string, abc_class string, "
                                       "forecast_demand_7d double")
    abc = plan.select("product_no", "abc_class")
    scored = recommend.priority_scoring_from(plan.drop("abc_class"), abc).collect()
    for r in scored:
        want = {"CRITICAL": 50, "HIGH RISK": 35, "MONITOR": 15}.get(r.inventory_risk, 0) \
            + {"A": 30, "B": 15, "C": 5}.get(r.abc_class, 0) + (10 if r.forecast_demand_7d > 0 else 0)
        assert r.priority_score == want
        level = "P1 - URGENT" if want >= 70 else "P2 - HIGH" if want >= 50 else "P3 - MEDIUM" if want >= 25 \
            else "P4 - LOW"
        assert r.business_priority == level


def test_executive_recommendations_switch_off_one_at_a_time(spark):
    base = [("CRITICAL", 10.0), ("HIGH RISK", 5.0), ("EXCESS STOCK", 0.0)]
    for drop in range(4):
        rows = [r for i, r in enumerate(base) if i != drop]
        if drop == 3:
            rows = [(t, 0.0) for t, _ in rows]
        plan = spark.createDataFrame(rows, "inventory_risk string, v double").select(
            "inventory_risk", F.col("v").cast("decimal(18,2)").alias("inventory_value_at_risk"))
        got = recommend.executive_recommendations_from(plan).collect()
        assert [r.seq for r in got] == list(range(1, len(got) + 1))
        assert len(got) == 3


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_plan_reads_the_last_days_of_each_series_only(spark, tiny_dir, odd_dir, which):
    from shelfwise.plans.features import features_for, latest_series_features, model_rows_path
    from shelfwise.session import RUN_ID_CONF, parquet_exists
    d = tiny_dir if which == "tiny" else odd_dir
    columns = ["store_id", "product_no", "sales_date", "rolling_mean_7", "rolling_std_30", "rolling_mean_30", "demand_cv_30"]
    fs = features_for(spark, d)
    wanted = optimize.latest_model_row(fs.model_rows).select(*columns).collect()
    assert wanted and sorted(latest_series_features(fs.views).select(*columns).collect()) == sorted(wanted)
    spark.conf.set(RUN_ID_CONF, f"plan-alone-{which}")
    try:
        optimize.load_baseline_plan(spark, d).count()
        assert not parquet_exists(spark, model_rows_path(spark, d))
    finally:
        spark.conf.unset(RUN_ID_CONF)
