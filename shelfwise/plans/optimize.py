"""Reorder plan: safety stock, reorder point, cover, five-tier risk, action, reorder quantity.

Every current stock position gets the demand forecast of its pair's latest
complete feature row (7-day demand; 0 when the pair has none) and is turned
into replenishment figures with fixed rules: lead time 7 days, service factor
Z = 1.65, horizon 7 days.  The forecast comes either from the naive rule
(7 × trailing 7-day mean) or from the saved learned model; the rules after the
forecast are the same.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.features import FEATURE_SQL_PREFIX, latest_series_features
from shelfwise.plans.views import CTE_POSITION, Views, views_for
from shelfwise.session import workspace

LEAD_TIME_DAYS = 7
SERVICE_Z = 1.65
FORECAST_HORIZON_DAYS = 7

TIERS = ["CRITICAL", "HIGH RISK", "MONITOR", "EXCESS STOCK", "HEALTHY"]
# Recommended action per tier, in tier order.
ACTIONS = ["URGENT REPLENISHMENT", "REORDER NOW", "MONITOR INVENTORY", "REDUCE / REDISTRIBUTE STOCK",
           "NO ACTION REQUIRED"]
AT_RISK_TIERS = ["CRITICAL", "HIGH RISK"]

PLAN_COLUMNS = ["store_id", "product_no", "qty_on_hand", "forecast_demand_7d", "safety_stock",
                "reorder_point", "days_of_inventory", "inventory_gap", "inventory_risk",
                "recommended_action", "recommended_reorder_qty", "inventory_value", "inventory_value_at_risk"]
# Extra columns carried for the recommendation and dashboard tables.
PLAN_CONTEXT = ["store_type", "product_category", "cost_of_stocks", "forecast_daily_demand",
                "lead_time_demand", "rolling_std_30", "rolling_mean_30", "demand_cv_30", "sales_date"]


def latest_model_row(model_rows: DataFrame) -> DataFrame:
    """Each pair's latest model row (a partial ``max`` over a date-led struct; no sort)."""
    latest = model_rows.groupBy("store_id", "product_no").agg(F.max(F.struct(
        "sales_date", *[c for c in model_rows.columns if c not in ("store_id", "product_no", "sales_date")]
    )).alias("r"))
    return latest.select("store_id", "product_no", "r.*")


def baseline_forecast(latest_rows: DataFrame) -> DataFrame:
    """Naive 7-day forecast: max(7 × trailing 7-day mean, 0)."""
    return latest_rows.withColumn(
        "forecast_demand_7d", F.greatest(F.lit(7.0) * F.col("rolling_mean_7"), F.lit(0.0)))


def reorder_plan_from(position: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Apply the replenishment rules to every position.

    ``forecasts`` holds one row per pair with ``forecast_demand_7d`` and the
    ``rolling_std_30``, ``rolling_mean_30``, ``demand_cv_30`` and ``sales_date``
    of the row it was made from; positions without one get 0.
    """
    f = forecasts.select("store_id", "product_no", "forecast_demand_7d", "rolling_std_30",
                         "rolling_mean_30", "demand_cv_30", "sales_date")
    plan = position.join(f, ["store_id", "product_no"], "left")
    for c in ("forecast_demand_7d", "rolling_std_30", "rolling_mean_30", "demand_cv_30"):
        plan = plan.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    qty = F.coalesce(F.col("qty_on_hand"), F.lit(0)).cast("double")
    daily = F.col("forecast_demand_7d") / F.lit(float(FORECAST_HORIZON_DAYS))
    plan = (plan.withColumn("forecast_daily_demand", daily)
            .withColumn("safety_stock", F.greatest(
                F.lit(SERVICE_Z) * F.col("rolling_std_30") * F.lit(math.sqrt(LEAD_TIME_DAYS)), F.lit(0.0)))
            .withColumn("lead_time_demand", F.lit(float(LEAD_TIME_DAYS)) * F.col("forecast_daily_demand"))
            .withColumn("reorder_point", F.col("lead_time_demand") + F.col("safety_stock"))
            .withColumn("days_of_inventory", F.when(F.col("forecast_daily_demand") > 0,
                                                    qty / F.col("forecast_daily_demand")))
            .withColumn("inventory_gap", qty - F.col("reorder_point")))
    doi = F.col("days_of_inventory")
    tier = (F.when(qty <= 0, "CRITICAL")
            .when((qty <= F.col("reorder_point")) | (doi < 7), "HIGH RISK")
            .when(doi < 21, "MONITOR")
            .when(doi > 90, "EXCESS STOCK")
            .otherwise("HEALTHY"))
    plan = plan.withColumn("inventory_risk", tier)
    action = F.when(F.col("inventory_risk") == TIERS[0], ACTIONS[0])
    for t, a in zip(TIERS[1:-1], ACTIONS[1:-1]):
        action = action.when(F.col("inventory_risk") == t, a)
    plan = plan.withColumn("recommended_action", action.otherwise(ACTIONS[-1]))
    at_risk = F.col("inventory_risk").isin(*AT_RISK_TIERS)
    plan = (plan.withColumn("recommended_reorder_qty", F.when(
                at_risk, F.greatest(F.ceil(F.col("reorder_point") - qty), F.lit(0))).otherwise(F.lit(0))
                .cast("bigint"))
            .withColumn("inventory_value", F.coalesce(F.col("cost_of_stocks"), F.lit(0)).cast("decimal(18,2)"))
            .withColumn("inventory_value_at_risk", F.when(at_risk, F.col("inventory_value"))
                        .otherwise(F.lit(0)).cast("decimal(18,2)")))
    return plan.select(*PLAN_COLUMNS, *PLAN_CONTEXT)


def baseline_plan_from(v: Views) -> DataFrame:
    """Reorder plan from the naive forecast for the positions of ``v``."""
    return reorder_plan_from(v.inventory_position, baseline_forecast(latest_series_features(v)))


def baseline_plan_path(spark: SparkSession, data_dir: str) -> str:
    return workspace(spark, data_dir, "plan", "reorder_plan_baseline")


def write_baseline_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive-forecast plan, write it to the work folder and return it read back."""
    path = baseline_plan_path(spark, data_dir)
    plan = baseline_plan_from(views_for(spark, data_dir))
    plan.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_baseline_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The naive-forecast plan of ``data_dir`` (computed from the current inputs, not cached)."""
    return baseline_plan_from(views_for(spark, data_dir))


# -------------------------------------------------------------- queries

def reorder_plan_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder plan from the naive forecast; written to the work folder and read back."""
    return write_baseline_plan(spark, data_dir).select(*PLAN_COLUMNS)


def optimisation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions per tier and per action (zeros included), total and duplicate check."""
    return optimisation_summary_from(load_baseline_plan(spark, data_dir))


def optimisation_summary_from(plan: DataFrame) -> DataFrame:
    spark = plan.sparkSession
    agg = plan.agg(
        *[F.count_if(F.col("inventory_risk") == t).alias(f"t{i}") for i, t in enumerate(TIERS)],
        *[F.count_if(F.col("recommended_action") == a).alias(f"a{i}") for i, a in enumerate(ACTIONS)],
        F.count(F.lit(1)).alias("total"),
        (F.count(F.lit(1)) - F.count_distinct("store_id", "product_no")).alias("dups"))
    rows = [("tier", t, f"t{i}") for i, t in enumerate(TIERS)] + \
        [("action", a, f"a{i}") for i, a in enumerate(ACTIONS)] + \
        [("total", "ALL", "total"), ("duplicates", "ALL", "dups")]
    stack = "stack({}, {}) as (kind, value, positions)".format(
        len(rows), ", ".join(f"'{k}', '{v}', {c}" for k, v, c in rows))
    return agg.selectExpr(stack).select("kind", "value", F.col("positions").cast("bigint"))


# ------------------------------------------------- reference SQL (DuckDB)


CTE_BASELINE_PLAN = CTE_POSITION + """,
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store_id, product_no
                                 ORDER BY sales_date DESC) AS rn FROM model_rows) WHERE rn = 1),
plan0 AS (SELECT p.*, coalesce(greatest(7.0 * l.rolling_mean_7, 0.0), 0.0) AS forecast_demand_7d,
                 coalesce(l.rolling_std_30, 0.0) AS rolling_std_30,
                 CAST(coalesce(p.qty_on_hand, 0) AS DOUBLE) AS q
          FROM inventory_position p LEFT JOIN latest l USING (store_id, product_no)),
plan1 AS (SELECT *, forecast_demand_7d / 7.0 AS daily,
                 greatest(1.65 * rolling_std_30 * sqrt(7.0), 0.0) AS safety_stock FROM plan0),
plan2 AS (SELECT *, 7.0 * daily + safety_stock AS reorder_point,
                 CASE WHEN daily > 0 THEN q / daily END AS days_of_inventory FROM plan1),
plan3 AS (SELECT *, q - reorder_point AS inventory_gap,
                 CASE WHEN q <= 0 THEN 'CRITICAL'
                      WHEN q <= reorder_point OR days_of_inventory < 7 THEN 'HIGH RISK'
                      WHEN days_of_inventory < 21 THEN 'MONITOR'
                      WHEN days_of_inventory > 90 THEN 'EXCESS STOCK' ELSE 'HEALTHY' END AS inventory_risk
          FROM plan2),
reorder_plan AS (
  SELECT store_id, product_no, qty_on_hand, forecast_demand_7d, safety_stock, reorder_point, days_of_inventory,
         inventory_gap, inventory_risk,
         CASE inventory_risk WHEN 'CRITICAL' THEN 'URGENT REPLENISHMENT' WHEN 'HIGH RISK' THEN 'REORDER NOW'
              WHEN 'MONITOR' THEN 'MONITOR INVENTORY' WHEN 'EXCESS STOCK' THEN 'REDUCE / REDISTRIBUTE STOCK'
              ELSE 'NO ACTION REQUIRED' END AS recommended_action,
         CAST(CASE WHEN inventory_risk IN ('CRITICAL', 'HIGH RISK')
                   THEN greatest(ceil(reorder_point - q), 0) ELSE 0 END AS BIGINT) AS recommended_reorder_qty,
         CAST(coalesce(cost_of_stocks, 0) AS DECIMAL(18,2)) AS inventory_value,
         CAST(CASE WHEN inventory_risk IN ('CRITICAL', 'HIGH RISK') THEN coalesce(cost_of_stocks, 0) ELSE 0 END
              AS DECIMAL(18,2)) AS inventory_value_at_risk,
         store_type, product_category
  FROM plan3)"""

PLAN_PREFIX = FEATURE_SQL_PREFIX.rstrip() + ",\n" + CTE_BASELINE_PLAN + "\n"

SQL_REORDER_PLAN_BASELINE = PLAN_PREFIX + "SELECT " + ", ".join(PLAN_COLUMNS) + " FROM reorder_plan"

SQL_OPTIMISATION_SUMMARY = PLAN_PREFIX + """,
k AS (SELECT 'tier' AS kind, t.v AS value, t.o FROM (VALUES ('CRITICAL', 1), ('HIGH RISK', 2), ('MONITOR', 3),
        ('EXCESS STOCK', 4), ('HEALTHY', 5)) t(v, o)
      UNION ALL SELECT 'action', a.v, a.o FROM (VALUES ('URGENT REPLENISHMENT', 1), ('REORDER NOW', 2),
        ('MONITOR INVENTORY', 3), ('REDUCE / REDISTRIBUTE STOCK', 4), ('NO ACTION REQUIRED', 5)) a(v, o))
SELECT kind, value, CAST((SELECT count(*) FROM reorder_plan r
        WHERE (k.kind = 'tier' AND r.inventory_risk = k.value)
           OR (k.kind = 'action' AND r.recommended_action = k.value)) AS BIGINT) AS positions FROM k
UNION ALL SELECT 'total', 'ALL', CAST(count(*) AS BIGINT) FROM reorder_plan
UNION ALL SELECT 'duplicates', 'ALL', CAST(count(*) - count(DISTINCT (store_id, product_no)) AS BIGINT)
FROM reorder_plan
"""
