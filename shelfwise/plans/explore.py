"""Business exploration: headline KPIs, rankings, category and risk summaries, returns, variability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans.star import CTE_STAR
from shelfwise.plans.views import (CTE_DEMAND_DAILY_NET, CTE_DEMAND_DAILY_VIEW, CTE_POSITION, CTE_RISK,
                                   RISK_LEVELS, Views, views_for)


def kpi_snapshot_from(fact_sales: DataFrame) -> DataFrame:
    a = fact_sales.agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("r"), F.coalesce(F.sum("cogs"), F.lit(0)).alias("c"),
        F.coalesce(F.sum("qty_sold"), F.lit(0)).alias("u"), F.count(F.lit(1)).alias("sales_records"),
        F.count_distinct("store_id").alias("stores"), F.count_distinct("product_no").alias("products"),
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"))
    margin = F.when(F.col("r") != 0, F.round(F.lit(100.0) * (F.col("r") - F.col("c")).cast("double")
                                               / F.col("r").cast("double"), 2))
    return a.select(F.round("r", 2).cast("decimal(38,2)").alias("total_revenue"),
                    F.round("c", 2).cast("decimal(38,2)").alias("total_cogs"),
                    F.round(F.col("r") - F.col("c"), 2).cast("decimal(38,2)").alias("gross_profit"),
                    F.round("u", 2).cast("decimal(38,2)").alias("total_units"), margin.alias("gross_margin_pct"),
                    "sales_records", "stores", "products", "first_date", "last_date")


def _top(df: DataFrame, order: list, k: int, cols: list) -> DataFrame:
    return df.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def top_products_revenue_from(perf: DataFrame, k: int = 10) -> DataFrame:
    return _top(perf, [F.col("revenue").desc(), F.col("product_no").asc()], k,
                ["product_no", "product_category", "revenue", "units_sold", "gross_margin"])


def top_stores_revenue_from(perf: DataFrame, k: int = 10) -> DataFrame:
    return _top(perf, [F.col("revenue").desc(), F.col("store_id").asc()], k,
                ["store_id", "store_type", "revenue", "units_sold", "gross_margin"])


def category_performance_from(perf: DataFrame) -> DataFrame:
    g = perf.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("products"), F.sum("units_sold").cast("decimal(38,4)").alias("units_sold"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("gross_profit").cast("decimal(38,2)").alias("gross_profit"))
    margin = F.when(F.col("revenue") == 0, F.lit(0.0)).otherwise(
        F.col("gross_profit").cast("double") / F.col("revenue").cast("double"))
    # One row per category: the ranking window is bounded by the category count.
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_category").asc_nulls_first()))
    return g.select("product_category", "products", "units_sold", "revenue", "gross_profit",
                    margin.alias("gross_margin"), rank.cast("int").alias("rank"))


def inventory_summary_from(position: DataFrame) -> DataFrame:
    a = position.agg(F.count(F.lit(1)).cast("double").alias("positions"),
                     F.sum("qty_on_hand").cast("double").alias("units_on_hand"),
                     F.sum("cost_of_stocks").cast("double").alias("cost_value"),
                     F.sum("stocks_selling_amount").cast("double").alias("selling_value"))
    return a.selectExpr("stack(4, 'positions', positions, 'units_on_hand', units_on_hand, 'cost_value', cost_value, "
                        "'selling_value', selling_value) as (metric, value)")


def risk_summary_from(risk: DataFrame) -> DataFrame:
    order = F.lit(None)
    for i, level in reversed(list(enumerate(RISK_LEVELS))):
        order = F.when(F.col("inventory_risk") == level, F.lit(i + 1)).otherwise(order)
    g = risk.groupBy("inventory_risk").agg(
        F.count(F.lit(1)).alias("positions"), F.sum("qty_on_hand").cast("decimal(38,4)").alias("units_on_hand"),
        F.sum("units_sold_30d").cast("decimal(38,4)").alias("units_sold_30d"))
    total = g.agg(F.sum("positions").alias("__t"))
    return g.crossJoin(total).select(
        "inventory_risk", order.cast("int").alias("sort_order"), "positions", "units_on_hand", "units_sold_30d",
        (F.lit(100.0) * F.col("positions") / F.col("__t")).alias("share_pct")).orderBy("sort_order")


def return_behaviour_from(net: DataFrame) -> DataFrame:
    a = net.agg(*[F.sum(c).cast(t).alias(c) for c, t in (
        ("gross_units", "decimal(38,4)"), ("returned_units", "decimal(38,4)"), ("net_units", "decimal(38,4)"),
        ("gross_revenue", "decimal(38,2)"), ("returned_revenue", "decimal(38,2)"), ("net_revenue", "decimal(38,2)"))])
    def rate(a_, b_):
        return F.when(F.col(b_) != 0, F.col(a_).cast("double") / F.col(b_).cast("double"))
    return a.select("*", rate("returned_units", "gross_units").alias("unit_return_rate"),
                    rate("returned_revenue", "gross_revenue").alias("revenue_return_rate"))


def demand_variability_from(daily: DataFrame) -> DataFrame:
    g = daily.groupBy("store_id", "product_no").agg(
        F.count_distinct("sales_date").alias("sale_days"), F.sum("units_sold").cast("decimal(38,4)").alias("total_units"),
        F.avg(F.col("units_sold").cast("double")).alias("mean_units"),
        F.stddev_samp(F.col("units_sold").cast("double")).alias("std_units"))
    cv = F.when((F.col("mean_units") != 0) & F.col("std_units").isNotNull(), F.col("std_units") / F.col("mean_units"))
    return g.withColumn("cv", cv)


def highest_risk_positions_from(risk: DataFrame, k: int = 20) -> DataFrame:
    levels = ["OUT_OF_STOCK", "CRITICAL", "HIGH"]
    lvl = F.when(F.col("inventory_risk") == levels[0], 1).when(F.col("inventory_risk") == levels[1], 2).otherwise(3)
    df = risk.where(F.col("inventory_risk").isin(*levels)).withColumn("_lvl", lvl)
    order = [F.col("_lvl").asc(), F.col("estimated_days_of_cover").asc_nulls_first(), F.col("store_id").asc(),
             F.col("product_no").asc()]
    return _top(df, order, k, ["store_id", "product_no", "inventory_risk", "qty_on_hand", "estimated_days_of_cover"])


SAMPLE_DIMENSIONS = [("store_dimension", "store_id"), ("supplier_dimension", "supplier_id"),
                     ("product_dimension", "product_no")]


def table_sample_from(star, k: int = 10) -> DataFrame:
    """The ``k`` smallest natural ids of each dimension, numbered 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    its own k smallest, then the k·partitions survivors are merged), so no
    dimension is sorted or gathered as a whole.
    """
    tables = {"store_dimension": star.dim_store, "supplier_dimension": star.dim_supplier,
              "product_dimension": star.dim_product}
    out = None
    for name, key in SAMPLE_DIMENSIONS:
        ids = tables[name].select(F.col(key).alias("natural_id")).where(F.col("natural_id").isNotNull())
        top = _top(ids, [F.col("natural_id").asc()], k, ["natural_id"]).select(
            F.lit(name).alias("table_name"), F.col("rank").alias("position"), "natural_id")
        out = top if out is None else out.unionByName(top)
    return out


# -------------------------------------------------------------- queries

def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-business totals, margin, active counts and date span."""
    return kpi_snapshot_from(views_for(spark, data_dir).star.fact_sales)


def top_products_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest revenue."""
    return top_products_revenue_from(views_for(spark, data_dir).product_performance)


def top_stores_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stores with the highest revenue."""
    return top_stores_revenue_from(views_for(spark, data_dir).store_performance)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales performance per product category, best revenue first."""
    return category_performance_from(views_for(spark, data_dir).product_performance)


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline stock figures of current positions."""
    return inventory_summary_from(views_for(spark, data_dir).inventory_position)


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions, stock and 30-day sales per six-level risk label."""
    return risk_summary_from(views_for(spark, data_dir).inventory_risk)


def return_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-business gross, returned and net units and revenue with return rates."""
    return return_behaviour_from(views_for(spark, data_dir).demand_daily_net)


def demand_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand mean, spread and coefficient of variation per Store×Product over its sale days."""
    return demand_variability_from(views_for(spark, data_dir).demand_daily_view)


def highest_risk_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most urgent stock positions by risk level and days of cover."""
    return highest_risk_positions_from(views_for(spark, data_dir).inventory_risk)


def table_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten rows of the store, supplier and product dimensions by natural id."""
    from shelfwise.plans.star import StarSchema

    return table_sample_from(StarSchema.from_dir(spark, data_dir))


# ------------------------------------------------- reference SQL (DuckDB)

SQL_KPI_SNAPSHOT = f"""
WITH {CTE_STAR},
a AS (SELECT coalesce(sum(sales_amount), 0) AS r, coalesce(sum(cogs), 0) AS c, coalesce(sum(qty_sold), 0) AS u,
             count(*) AS n, count(DISTINCT store_id) AS s, count(DISTINCT product_no) AS p,
             min(transaction_date) AS f, max(transaction_date) AS l FROM sales_fact)
SELECT CAST(round(r, 2) AS DECIMAL(38,2)) AS total_revenue, CAST(round(c, 2) AS DECIMAL(38,2)) AS total_cogs,
       CAST(round(r - c, 2) AS DECIMAL(38,2)) AS gross_profit, CAST(round(u, 2) AS DECIMAL(38,2)) AS total_units,
       CASE WHEN r <> 0 THEN round(100.0 * CAST(r - c AS DOUBLE) / CAST(r AS DOUBLE), 2) END AS gross_margin_pct,
       CAST(n AS BIGINT) AS sales_records, CAST(s AS BIGINT) AS stores, CAST(p AS BIGINT) AS products,
       f AS first_date, l AS last_date
FROM a"""

SQL_INVENTORY_SUMMARY = f"""
WITH {CTE_STAR}, {CTE_POSITION}
SELECT 'positions' AS metric, CAST(count(*) AS DOUBLE) AS value FROM inventory_position
UNION ALL SELECT 'units_on_hand', CAST(sum(qty_on_hand) AS DOUBLE) FROM inventory_position
UNION ALL SELECT 'cost_value', CAST(sum(cost_of_stocks) AS DOUBLE) FROM inventory_position
UNION ALL SELECT 'selling_value', CAST(sum(stocks_selling_amount) AS DOUBLE) FROM inventory_position"""

SQL_RISK_SUMMARY = f"""
WITH {CTE_STAR}, {CTE_POSITION}, {CTE_RISK}
SELECT inventory_risk, CAST(CASE inventory_risk WHEN 'OUT_OF_STOCK' THEN 1 WHEN 'NO_RECENT_DEMAND' THEN 2
         WHEN 'CRITICAL' THEN 3 WHEN 'HIGH' THEN 4 WHEN 'MEDIUM' THEN 5 WHEN 'HEALTHY' THEN 6 END AS INTEGER) AS sort_order,
       CAST(count(*) AS BIGINT) AS positions, CAST(sum(qty_on_hand) AS DECIMAL(38,4)) AS units_on_hand,
       CAST(sum(units_sold_30d) AS DECIMAL(38,4)) AS units_sold_30d,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM inventory_risk GROUP BY inventory_risk ORDER BY sort_order"""

SQL_RETURN_BEHAVIOUR = f"""
WITH {CTE_STAR}, {CTE_DEMAND_DAILY_NET},
a AS (SELECT CAST(sum(gross_units) AS DECIMAL(38,4)) AS gross_units, CAST(sum(returned_units) AS DECIMAL(38,4)) AS returned_units,
             CAST(sum(net_units) AS DECIMAL(38,4)) AS net_units, CAST(sum(gross_revenue) AS DECIMAL(38,2)) AS gross_revenue,
             CAST(sum(returned_revenue) AS DECIMAL(38,2)) AS returned_revenue,
             CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue FROM demand_daily_net)
SELECT *, CASE WHEN gross_units <> 0 THEN CAST(returned_units AS DOUBLE) / CAST(gross_units AS DOUBLE) END AS unit_return_rate,
       CASE WHEN gross_revenue <> 0 THEN CAST(returned_revenue AS DOUBLE) / CAST(gross_revenue AS DOUBLE) END
         AS revenue_return_rate
FROM a"""

SQL_DEMAND_VARIABILITY = f"""
WITH {CTE_STAR}, {CTE_DEMAND_DAILY_VIEW},
g AS (SELECT store_id, product_no, CAST(count(DISTINCT sales_date) AS BIGINT) AS sale_days,
             CAST(sum(units_sold) AS DECIMAL(38,4)) AS total_units, avg(CAST(units_sold AS DOUBLE)) AS mean_units,
             stddev_samp(CAST(units_sold AS DOUBLE)) AS std_units FROM demand_daily_view GROUP BY ALL)
SELECT *, CASE WHEN mean_units <> 0 AND std_units IS NOT NULL THEN std_units / mean_units END AS cv FROM g"""

SQL_HIGHEST_RISK_POSITIONS = f"""
WITH {CTE_STAR}, {CTE_POSITION}, {CTE_RISK}
SELECT CAST(row_number() OVER (ORDER BY CASE inventory_risk WHEN 'OUT_OF_STOCK' THEN 1 WHEN 'CRITICAL' THEN 2 ELSE 3 END,
            estimated_days_of_cover NULLS FIRST, store_id, product_no) AS INTEGER) AS rank,
       store_id, product_no, inventory_risk, qty_on_hand, estimated_days_of_cover
FROM inventory_risk WHERE inventory_risk IN ('OUT_OF_STOCK', 'CRITICAL', 'HIGH') ORDER BY rank LIMIT 20"""

def _perf_cte(name: str, sql: str) -> str:
    body = sql.strip()
    # The performance queries are "WITH <ctes> SELECT ..."; reuse their CTEs and wrap the final select.
    head, _, select = body.rpartition("\nSELECT ")
    return f"{head},\n{name} AS (SELECT {select})\n"


def _product_perf_prefix() -> str:
    from shelfwise.plans.views import SQL_PRODUCT_PERFORMANCE
    return _perf_cte("product_performance", SQL_PRODUCT_PERFORMANCE)


def _store_perf_prefix() -> str:
    from shelfwise.plans.views import SQL_STORE_PERFORMANCE
    return _perf_cte("store_performance", SQL_STORE_PERFORMANCE)


SQL_TOP_PRODUCTS_REVENUE = _product_perf_prefix() + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_no) AS INTEGER) AS rank, product_no, product_category,
       revenue, units_sold, gross_margin
FROM product_performance ORDER BY rank LIMIT 10"""

SQL_TOP_STORES_REVENUE = _store_perf_prefix() + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, store_id) AS INTEGER) AS rank, store_id, store_type,
       revenue, units_sold, gross_margin
FROM store_performance ORDER BY rank LIMIT 10"""

SQL_CATEGORY_PERFORMANCE = _product_perf_prefix() + """,
g AS (SELECT product_category, CAST(count(*) AS BIGINT) AS products, CAST(sum(units_sold) AS DECIMAL(38,4)) AS units_sold,
             CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit
      FROM product_performance GROUP BY product_category)
SELECT *, CASE WHEN revenue = 0 THEN 0.0 ELSE CAST(gross_profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS gross_margin,
       CAST(row_number() OVER (ORDER BY revenue DESC, product_category NULLS FIRST) AS INTEGER) AS rank
FROM g"""
SQL_CATEGORY_PERFORMANCE = SQL_CATEGORY_PERFORMANCE.replace(")\n,\ng AS", "),\ng AS")


SQL_TABLE_SAMPLE = f"""
WITH {CTE_STAR},
ids AS (SELECT 'store_dimension' AS table_name, store_id AS natural_id FROM dim_store
        UNION ALL SELECT 'supplier_dimension', supplier_id FROM dim_supplier
        UNION ALL SELECT 'product_dimension', product_no FROM dim_product),
numbered AS (SELECT table_name, natural_id,
                    CAST(row_number() OVER (PARTITION BY table_name ORDER BY natural_id) AS INTEGER) AS position
             FROM ids WHERE natural_id IS NOT NULL)
SELECT table_name, position, natural_id FROM numbered WHERE position <= 10"""
