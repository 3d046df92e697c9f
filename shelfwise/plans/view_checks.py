"""Checks of the analytics views: reconciliation, uniqueness, risk rule, cover, ABC, rolling sanity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.star import CTE_STAR
from shelfwise.plans.views import (CTE_ABC, CTE_DEMAND_DAILY_VIEW, CTE_DEMAND_ROLLING_VIEW, CTE_POSITION,
                                   CTE_RISK, MOVEMENT_CLASSES, RISK_LEVELS, Views, risk_label, views_for)
from shelfwise.session import workspace

PUBLISHED_VIEWS = ["daily_sales", "monthly_sales", "product_performance", "store_performance",
                   "supplier_performance_fanout", "inventory_position", "inventory_risk", "slow_moving_products",
                   "abc_classification", "demand_rolling_view"]


def view_uniqueness_from(v: Views) -> DataFrame:
    checks = [("product_performance", v.product_performance, ["product_no"]),
              ("store_performance", v.store_performance, ["store_id"]),
              ("supplier_performance_fanout", v.supplier_performance_fanout, ["supplier_id"]),
              ("inventory_position", v.inventory_position, ["store_id", "product_no"])]
    out = None
    for name, df, keys in checks:
        row = df.groupBy(*keys).count().agg(F.count_if(F.col("count") > 1).alias("duplicate_keys")) \
            .select(F.lit(name).alias("view_name"), "duplicate_keys",
                    F.when(F.col("duplicate_keys") == 0, "PASS").otherwise("FAIL").alias("status"))
        out = row if out is None else out.unionByName(row)
    return out


def position_quality_from(position: DataFrame) -> DataFrame:
    return position.agg(
        F.count(F.lit(1)).alias("positions"), F.count_if(F.col("qty_on_hand") < 0).alias("negative_qty"),
        F.count_if(F.col("stocks_selling_amount") < 0).alias("negative_selling_amount"),
        F.count_if(F.col("cost_of_stocks") < 0).alias("negative_cost"),
        F.count_if(F.col("stock_unit_selling_price") < 0).alias("negative_unit_selling_price"),
        F.count_if(F.col("stock_unit_cost_price") < 0).alias("negative_unit_cost_price"))


def risk_rule_violations_from(risk: DataFrame) -> DataFrame:
    """Recompute the six-level label and count rows that disagree, per label and overall."""
    expected = risk_label(F.col("qty_on_hand"), F.col("units_sold_30d"), F.col("estimated_days_of_cover"))
    bad = ~F.col("inventory_risk").eqNullSafe(expected)
    a = risk.agg(*[F.count_if(F.col("inventory_risk") == l).alias(f"p{i}") for i, l in enumerate(RISK_LEVELS)],
                 *[F.count_if((F.col("inventory_risk") == l) & bad).alias(f"v{i}") for i, l in enumerate(RISK_LEVELS)],
                 F.count(F.lit(1)).alias("pall"), F.count_if(bad).alias("vall"))
    items = [(l, f"p{i}", f"v{i}") for i, l in enumerate(RISK_LEVELS)] + [("ALL", "pall", "vall")]
    stacked = a.selectExpr("stack({}, {}) as (label, positions, violations)".format(
        len(items), ", ".join(f"'{l}', {p}, {v}" for l, p, v in items)))
    return stacked.withColumn("status", F.when(F.col("label") == "ALL", F.when(F.col("violations") == 0, "PASS")
                                               .otherwise("FAIL")))


def days_of_cover_quality_from(risk: DataFrame) -> DataFrame:
    c = F.col("estimated_days_of_cover")
    return risk.agg(F.count(F.lit(1)).alias("total_positions"), F.count_if(c.isNull()).alias("null_cover"),
                    F.count_if(c < 0).alias("negative_cover"), F.min(c).alias("min_cover"),
                    F.max(c).alias("max_cover"), F.avg(c).alias("avg_cover"))


def slow_moving_summary_from(slow: DataFrame) -> DataFrame:
    order = F.when(F.col("movement_class") == MOVEMENT_CLASSES[0], 1) \
        .when(F.col("movement_class") == MOVEMENT_CLASSES[1], 2).otherwise(3)
    g = slow.groupBy("movement_class").agg(
        F.count(F.lit(1)).alias("positions"), F.sum("qty_on_hand").cast("decimal(38,4)").alias("units_on_hand"),
        F.sum("cost_of_stocks").cast("decimal(38,2)").alias("cost_value"))
    return g.select("movement_class", order.cast("int").alias("sort_order"), "positions", "units_on_hand",
                    "cost_value").orderBy("sort_order")


def abc_distribution_from(abc: DataFrame) -> DataFrame:
    checks = abc.agg(F.count_if(~F.coalesce(F.col("abc_class").isin("A", "B", "C"), F.lit(False)))
                     .alias("invalid_classes"),
                     F.count_if((F.col("cumulative_revenue_pct") < 0) | (F.col("cumulative_revenue_pct") > 1))
                     .alias("pct_out_of_range"),
                     F.sum("revenue").alias("__total"))
    g = abc.groupBy("abc_class").agg(F.count(F.lit(1)).alias("products"),
                                     F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    share = F.when(F.col("__total") != 0, F.col("revenue").cast("double") / F.col("__total").cast("double"))
    return g.crossJoin(checks).select("abc_class", "products", "revenue", share.alias("revenue_share"),
                                      "invalid_classes", "pct_out_of_range")


def view_reconciliation_from(v: Views) -> DataFrame:
    fs = v.star.fact_sales
    fact = fs.agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("revenue"),
                  F.coalesce(F.sum("qty_sold"), F.lit(0)).alias("units_sold"),
                  F.coalesce(F.sum("cogs"), F.lit(0)).alias("cogs"))
    fact_sup = fs.where(F.col("supplier_id").isNotNull()).agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum("qty_sold"), F.lit(0)).alias("units_sold"))
    checks = [("daily_sales", v.daily_sales, ["revenue", "units_sold", "cogs"], fact),
              ("monthly_sales", v.monthly_sales, ["revenue", "units_sold"], fact),
              ("product_performance", v.product_performance, ["revenue", "units_sold"], fact),
              ("store_performance", v.store_performance, ["revenue", "units_sold"], fact),
              ("supplier_performance_fanout", v.supplier_performance_fanout, ["revenue", "units_sold"], fact_sup),
              ("supplier_performance", v.supplier_performance, ["revenue", "units_sold"], fact_sup)]
    out = None
    for name, df, metrics, f in checks:
        tot = df.agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(f"v_{m}") for m in metrics]).crossJoin(f)
        for m in metrics:
            row = tot.select(F.lit(name).alias("view_name"), F.lit(m).alias("metric"),
                             F.col(f"v_{m}").cast("decimal(38,4)").alias("view_total"),
                             F.col(m).cast("decimal(38,4)").alias("fact_total"))
            row = row.withColumn("difference", (F.col("view_total") - F.col("fact_total")).cast("decimal(38,4)"))
            out = row if out is None else out.unionByName(row)
    return out.withColumn("status", F.when(F.col("difference") == 0, "PASS").otherwise("FAIL"))


def analytics_validation_summary_from(v: Views) -> DataFrame:
    """PASS/FAIL summary of nine view checks, in a fixed order."""
    def check(no, name, df: DataFrame, col: str):
        return df.select(F.lit(no).alias("check_no"), F.lit(name).alias("check_name"),
                         F.when(F.col(col) == 0, "PASS").otherwise("FAIL").alias("result"),
                         F.col(col).cast("string").alias("detail"))
    recon = view_reconciliation_from(v).where("view_name <> 'supplier_performance_fanout'")
    uniq = view_uniqueness_from(v)
    risk = v.inventory_risk
    cover = days_of_cover_quality_from(risk)
    abc = abc_distribution_from(v.abc_classification)
    rolling = v.demand_rolling_view
    first = rolling.agg(F.min("sales_date").alias("f"))
    rows = [
        check(1, "views_reconcile_with_sales_fact", recon.agg(F.count_if(F.col("status") == "FAIL").alias("x")), "x"),
        check(2, "view_keys_unique", uniq.agg(F.sum("duplicate_keys").alias("x")), "x"),
        check(3, "position_one_row_per_pair", uniq.where("view_name = 'inventory_position'"), "duplicate_keys"),
        check(4, "risk_rule_respected", risk_rule_violations_from(risk).where("label = 'ALL'"), "violations"),
        check(5, "days_of_cover_not_negative", cover, "negative_cover"),
        check(6, "abc_classes_valid", abc.agg(F.coalesce(F.max("invalid_classes"), F.lit(0)).alias("x")), "x"),
        check(7, "abc_share_within_0_1", abc.agg(F.coalesce(F.max("pct_out_of_range"), F.lit(0)).alias("x")), "x"),
        check(8, "rolling_values_not_negative", rolling.agg(F.count_if(
            (F.col("sum_units_7d") < 0) | (F.col("sum_units_30d") < 0) | (F.col("sum_revenue_7d") < 0)
            | (F.col("sum_revenue_30d") < 0)).alias("x")), "x"),
        check(9, "rolling_7d_not_above_30d", rolling.crossJoin(first).agg(F.count_if(
            (F.col("sales_date") >= F.date_add("f", 29)) & (F.col("avg_units_7d") > F.col("avg_units_30d")))
            .alias("x")), "x"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def publish_views(spark: SparkSession, data_dir: str, v: Views | None = None) -> DataFrame:
    """Write the ten analytics views as tables, register them as temporary views, return row counts."""
    v = v or views_for(spark, data_dir)
    base = workspace(spark, data_dir, "views")
    out = None
    for name in PUBLISHED_VIEWS:
        df = getattr(v, name)
        df.write.mode("overwrite").parquet(f"{base}/{name}")
        table = spark.read.parquet(f"{base}/{name}")
        table.createOrReplaceTempView(name)
        row = table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


# -------------------------------------------------------------- queries

def view_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys in the product, store, supplier and position views."""
    return view_uniqueness_from(views_for(spark, data_dir))


def position_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative figures among current stock positions."""
    return position_quality_from(views_for(spark, data_dir).inventory_position)


def risk_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-check of the six-level risk rule on every position."""
    return risk_rule_violations_from(views_for(spark, data_dir).inventory_risk)


def days_of_cover_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality profile of estimated days of cover."""
    return days_of_cover_quality_from(views_for(spark, data_dir).inventory_risk)


def slow_moving_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions, stock and cost value per slow-movement class."""
    return slow_moving_summary_from(views_for(spark, data_dir).slow_moving_products)


def abc_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and revenue share per ABC class, with validity checks."""
    return abc_distribution_from(views_for(spark, data_dir).abc_classification)


def view_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units of each summary view reconciled with the sales fact."""
    return view_reconciliation_from(views_for(spark, data_dir))


def analytics_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """PASS/FAIL summary of nine analytics-view checks."""
    return analytics_validation_summary_from(views_for(spark, data_dir))


def analytics_views_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten analytics views and report each view's row count."""
    return publish_views(spark, data_dir)


# ------------------------------------------------- reference SQL (DuckDB)

_VIEW_PREFIX = f"WITH {CTE_STAR}, {CTE_POSITION}, {CTE_RISK}, {CTE_ABC}, {CTE_DEMAND_DAILY_VIEW}, " \
               f"{CTE_DEMAND_ROLLING_VIEW}\n"

SQL_POSITION_QUALITY = _VIEW_PREFIX + """
SELECT CAST(count(*) AS BIGINT) AS positions, CAST(count(*) FILTER (WHERE qty_on_hand < 0) AS BIGINT) AS negative_qty,
       CAST(count(*) FILTER (WHERE stocks_selling_amount < 0) AS BIGINT) AS negative_selling_amount,
       CAST(count(*) FILTER (WHERE cost_of_stocks < 0) AS BIGINT) AS negative_cost,
       CAST(count(*) FILTER (WHERE stock_unit_selling_price < 0) AS BIGINT) AS negative_unit_selling_price,
       CAST(count(*) FILTER (WHERE stock_unit_cost_price < 0) AS BIGINT) AS negative_unit_cost_price
FROM inventory_position"""

SQL_DAYS_OF_COVER_QUALITY = _VIEW_PREFIX + """
SELECT CAST(count(*) AS BIGINT) AS total_positions,
       CAST(count(*) FILTER (WHERE estimated_days_of_cover IS NULL) AS BIGINT) AS null_cover,
       CAST(count(*) FILTER (WHERE estimated_days_of_cover < 0) AS BIGINT) AS negative_cover,
       min(estimated_days_of_cover) AS min_cover, max(estimated_days_of_cover) AS max_cover,
       avg(estimated_days_of_cover) AS avg_cover
FROM inventory_risk"""

SQL_SLOW_MOVING_SUMMARY = _VIEW_PREFIX + """,
s AS (SELECT *, CASE WHEN units_sold_30d = 0 THEN 'NO_SALES_30D' WHEN units_sold_30d <= 5 THEN 'VERY_SLOW'
                     ELSE 'SLOW' END AS movement_class
      FROM inventory_risk WHERE qty_on_hand > 0 AND units_sold_30d <= 15)
SELECT movement_class, CAST(CASE movement_class WHEN 'NO_SALES_30D' THEN 1 WHEN 'VERY_SLOW' THEN 2 ELSE 3 END AS INTEGER)
         AS sort_order, CAST(count(*) AS BIGINT) AS positions, CAST(sum(qty_on_hand) AS DECIMAL(38,4)) AS units_on_hand,
       CAST(sum(cost_of_stocks) AS DECIMAL(38,2)) AS cost_value
FROM s GROUP BY movement_class ORDER BY sort_order"""

SQL_ABC_DISTRIBUTION = _VIEW_PREFIX + """,
c AS (SELECT count(*) FILTER (WHERE abc_class IS NULL OR abc_class NOT IN ('A', 'B', 'C')) AS inv,
             count(*) FILTER (WHERE cumulative_revenue_pct < 0 OR cumulative_revenue_pct > 1) AS oor,
             sum(revenue) AS total FROM abc_classification)
SELECT abc_class, CAST(count(*) AS BIGINT) AS products, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CASE WHEN max(c.total) <> 0 THEN CAST(sum(revenue) AS DOUBLE) / CAST(max(c.total) AS DOUBLE) END AS revenue_share,
       CAST(max(c.inv) AS BIGINT) AS invalid_classes, CAST(max(c.oor) AS BIGINT) AS pct_out_of_range
FROM abc_classification, c GROUP BY abc_class"""

SQL_RISK_RULE_VIOLATIONS = _VIEW_PREFIX + """,
x AS (SELECT inventory_risk, CASE WHEN qty_on_hand IS NULL OR qty_on_hand <= 0 THEN 'OUT_OF_STOCK'
             WHEN units_sold_30d <= 0 THEN 'NO_RECENT_DEMAND' WHEN estimated_days_of_cover <= 7 THEN 'CRITICAL'
             WHEN estimated_days_of_cover <= 14 THEN 'HIGH' WHEN estimated_days_of_cover <= 30 THEN 'MEDIUM'
             ELSE 'HEALTHY' END AS expected FROM inventory_risk),
l AS (SELECT * FROM (VALUES ('OUT_OF_STOCK'), ('NO_RECENT_DEMAND'), ('CRITICAL'), ('HIGH'), ('MEDIUM'), ('HEALTHY'))
      t(label))
SELECT label, CAST((SELECT count(*) FROM x WHERE inventory_risk = label) AS BIGINT) AS positions,
       CAST((SELECT count(*) FROM x WHERE inventory_risk = label AND inventory_risk IS DISTINCT FROM expected)
            AS BIGINT) AS violations, CAST(NULL AS VARCHAR) AS status FROM l
UNION ALL
SELECT 'ALL', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE inventory_risk IS DISTINCT FROM expected) AS BIGINT),
       CASE WHEN count(*) FILTER (WHERE inventory_risk IS DISTINCT FROM expected) = 0 THEN 'PASS' ELSE 'FAIL' END
FROM x"""
