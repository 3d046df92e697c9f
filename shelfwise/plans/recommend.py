"""Business recommendations over a reorder plan.

Plan rows are enriched with their product's ABC class, scored (risk +
revenue class + forecast availability) and rolled up per store, product and
category; headline recommendations and KPIs are single-row aggregates
reshaped into rows.  Top-k tables use ``orderBy(...).limit(k)``, which Spark
runs as a per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans.forecast import write_learned_plan
from shelfwise.plans.optimize import AT_RISK_TIERS, PLAN_PREFIX, load_baseline_plan
from shelfwise.plans.views import CTE_ABC, views_for
from shelfwise.session import workspace

RISK_POINTS = {"CRITICAL": 50, "HIGH RISK": 35, "MONITOR": 15}
ABC_POINTS = {"A": 30, "B": 15, "C": 5}
FORECAST_POINTS = 10
# (minimum score, label), highest first.
PRIORITY_LEVELS = [(70, "P1 - URGENT"), (50, "P2 - HIGH"), (25, "P3 - MEDIUM")]
LOWEST_PRIORITY = "P4 - LOW"

SCORED_COLUMNS = ["store_id", "product_no", "inventory_risk", "abc_class", "forecast_available",
                  "priority_score", "business_priority", "inventory_value_at_risk"]


def _points(col, table: dict):
    expr = None
    for k, v in table.items():
        expr = F.when(col == k, F.lit(v)) if expr is None else expr.when(col == k, F.lit(v))
    return expr.otherwise(F.lit(0))


def priority_scoring_from(plan: DataFrame, abc: DataFrame) -> DataFrame:
    """Plan rows with ABC class, forecast availability, priority score and business priority."""
    scored = plan.join(abc.select("product_no", "abc_class"), "product_no", "left")
    scored = scored.withColumn("forecast_available",
                               F.when(F.col("forecast_demand_7d") > 0, "YES").otherwise("NO"))
    score = (_points(F.col("inventory_risk"), RISK_POINTS) + _points(F.col("abc_class"), ABC_POINTS)
             + F.when(F.col("forecast_available") == "YES", F.lit(FORECAST_POINTS)).otherwise(F.lit(0)))
    scored = scored.withColumn("priority_score", score.cast("int"))
    level = None
    for threshold, label in PRIORITY_LEVELS:
        cond = F.col("priority_score") >= threshold
        level = F.when(cond, label) if level is None else level.when(cond, label)
    return scored.withColumn("business_priority", level.otherwise(LOWEST_PRIORITY))


def _tier_counts():
    return [F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("inventory_risk") == "CRITICAL").alias("critical_items"),
            F.count_if(F.col("inventory_risk") == "HIGH RISK").alias("high_risk_items"),
            F.count_if(F.col("inventory_risk") == "EXCESS STOCK").alias("excess_items"),
            F.coalesce(F.sum("inventory_value_at_risk"), F.lit(0)).cast("decimal(28,2)").alias("value_at_risk")]


def store_risk_from(plan: DataFrame) -> DataFrame:
    """Risk exposure per store (a NULL store is its own group)."""
    g = plan.groupBy("store_id").agg(F.max("store_type").alias("store_type"), *_tier_counts())
    return g.withColumn("risk_items", F.col("critical_items") + F.col("high_risk_items")).select(
        "store_id", "store_type", "records", "critical_items", "high_risk_items", "excess_items",
        "value_at_risk", "risk_items")


def product_risk_from(plan: DataFrame) -> DataFrame:
    """Risk exposure per product across stores."""
    g = plan.groupBy("product_no").agg(F.count_distinct("store_id").alias("store_count"), *_tier_counts())
    return g.withColumn("risk_items", F.col("critical_items") + F.col("high_risk_items")).select(
        "product_no", "store_count", "records", "critical_items", "high_risk_items", "excess_items",
        "value_at_risk", "risk_items")


def category_risk_from(plan: DataFrame) -> DataFrame:
    """Risk exposure per product category (NULL category kept as a group)."""
    g = plan.groupBy("product_category").agg(*_tier_counts())
    return g.withColumn("risk_items", F.col("critical_items") + F.col("high_risk_items")).select(
        "product_category", "records", "critical_items", "high_risk_items", "excess_items",
        "value_at_risk", "risk_items")


def _ranked_top(df: DataFrame, order: list, k: int, cols: list) -> DataFrame:
    """First ``k`` rows in ``order`` numbered 1..k (top-k per partition, then one merge)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def top_stockout_from(scored: DataFrame, k: int = 100) -> DataFrame:
    rows = scored.where(F.col("inventory_risk").isin(*AT_RISK_TIERS))
    order = [F.col("priority_score").desc(), F.col("inventory_value_at_risk").desc(),
             F.col("store_id").asc(), F.col("product_no").asc()]
    return _ranked_top(rows, order, k, ["store_id", "product_no", "inventory_risk", "priority_score",
                                        "inventory_value_at_risk"])


def top_excess_from(plan: DataFrame, k: int = 100) -> DataFrame:
    rows = plan.where(F.col("inventory_risk") == "EXCESS STOCK")
    order = [F.col("inventory_value").desc(), F.col("store_id").asc(), F.col("product_no").asc()]
    return _ranked_top(rows, order, k, ["store_id", "product_no", "inventory_value", "days_of_inventory"])


def headline_recommendations(plan: DataFrame) -> DataFrame:
    """The four headline recommendations with the count or value behind each, whatever it is."""
    a = plan.agg(F.count_if(F.col("inventory_risk") == "CRITICAL").alias("crit"),
                 F.count_if(F.col("inventory_risk") == "HIGH RISK").alias("high"),
                 F.count_if(F.col("inventory_risk") == "EXCESS STOCK").alias("excess"),
                 F.coalesce(F.sum("inventory_value_at_risk"), F.lit(0)).alias("var"))
    def n(c):
        return F.format_number(F.col(c), 0)
    def item(seq, value, priority, recommendation, reason):
        return F.struct(F.lit(seq).alias("seq"), F.col(value).cast("decimal(28,2)").alias("value"), F.lit(priority).alias("priority"),
                        F.lit(recommendation).alias("recommendation"), reason.alias("business_reason"))

    items = F.array(
        item(1, "crit", "P1 - URGENT", "Immediately replenish critical inventory items.",
             F.concat(n("crit"), F.lit(" inventory records are currently at critical stock levels."))),
        item(2, "high", "P2 - HIGH", "Prioritise purchase orders for high-risk inventory.",
             F.concat(n("high"), F.lit(" inventory records are below the recommended reorder threshold."))),
        item(3, "excess", "P2 - HIGH",
             "Review excess inventory for redistribution, promotions or purchasing reductions.",
             F.concat(n("excess"),
                      F.lit(" inventory records have more than 90 days of estimated inventory coverage."))),
        item(4, "var", "P1 - URGENT", "Prioritise high-value inventory at risk.",
             F.concat(F.lit("Total inventory value exposed to stockout risk is "),
                      F.format_number(F.col("var"), 2), F.lit("."))))
    return a.select(F.explode(items).alias("r")).select("r.*")


def executive_recommendations_from(plan: DataFrame) -> DataFrame:
    """Up to four headline recommendations, each only when its count or value is positive."""
    kept = headline_recommendations(plan).where("value > 0")
    return kept.select(F.row_number().over(Window.orderBy("seq")).cast("int").alias("seq"),
                       "priority", "recommendation", "business_reason")


KPI_NAMES = ["Total Inventory Records", "Critical Items", "High Risk Items", "Monitor Items", "Healthy Items",
             "Excess Stock Items", "Inventory Value At Risk", "Average 7-Day Forecast", "Forecast Coverage (%)"]


def executive_kpis_from(plan: DataFrame) -> DataFrame:
    """Nine headline inventory metrics as (metric, value) rows."""
    r = F.col("inventory_risk")
    a = plan.agg(
        F.count(F.lit(1)).cast("double").alias("k0"), F.count_if(r == "CRITICAL").cast("double").alias("k1"),
        F.count_if(r == "HIGH RISK").cast("double").alias("k2"), F.count_if(r == "MONITOR").cast("double").alias("k3"),
        F.count_if(r == "HEALTHY").cast("double").alias("k4"),
        F.count_if(r == "EXCESS STOCK").cast("double").alias("k5"),
        F.coalesce(F.sum("inventory_value_at_risk"), F.lit(0)).cast("double").alias("k6"),
        F.avg("forecast_demand_7d").alias("k7"),
        F.when(F.count(F.lit(1)) > 0, F.lit(100.0) * F.count_if(F.col("forecast_demand_7d") > 0)
               / F.count(F.lit(1))).alias("k8"))
    stack = "stack(9, {}) as (metric, value)".format(
        ", ".join(f"'{name}', k{i}" for i, name in enumerate(KPI_NAMES)))
    return a.selectExpr(stack)


def recommendation_tables(plan: DataFrame, scored: DataFrame) -> dict[str, DataFrame]:
    """The seven recommendation tables for one plan and its scored rows."""
    return {
        "top_stockout_priorities": top_stockout_from(scored),
        "top_excess_stock": top_excess_from(plan),
        "store_risk_analysis": store_risk_from(plan),
        "product_risk_analysis": product_risk_from(plan),
        "category_risk_analysis": category_risk_from(plan),
        "executive_recommendations": executive_recommendations_from(plan),
        "executive_kpis": executive_kpis_from(plan),
    }


def publish_recommendations(spark: SparkSession, data_dir: str, plan: DataFrame | None = None,
                            plan_name: str = "baseline") -> DataFrame:
    """Score the plan, write the scored plan and the seven recommendation tables.

    The scored plan is written first and the tables are computed from that
    written copy, so the scoring runs once.  Returns one row per written
    table with its row count.
    """
    v = views_for(spark, data_dir)
    if plan is None:
        plan = load_baseline_plan(spark, data_dir)
    base = workspace(spark, data_dir, "recommendations", plan_name)
    scored = priority_scoring_from(plan, v.abc_classification)
    scored.write.mode("overwrite").parquet(f"{base}/priority_scoring")
    scored = spark.read.parquet(f"{base}/priority_scoring")
    out = None
    for name, df in recommendation_tables(scored, scored).items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
        one = spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def published_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows, columns and summed value at risk of the seven tables below ``base``, where a table has one."""
    values = {"top_stockout_priorities": F.sum("inventory_value_at_risk"), **{
        f"{name}_risk_analysis": F.sum("value_at_risk") for name in ("store", "product", "category")},
        "executive_kpis": F.max(F.when(F.col("metric") == "Inventory Value At Risk", F.col("value")))}
    out = None
    for name in ("top_stockout_priorities", "top_excess_stock", "store_risk_analysis", "product_risk_analysis",
                 "category_risk_analysis", "executive_recommendations", "executive_kpis"):
        table = spark.read.parquet(f"{base}/{name}")
        one = table.agg(F.count(F.lit(1)).alias("row_count"), values.get(name, F.lit(None)).cast("decimal(28,2)").alias("value_at_risk"))
        one = one.select(F.lit(name).alias("table_name"), "row_count", F.lit(",".join(table.columns)).alias("column_names"), "value_at_risk")
        out = one if out is None else out.union(one)
    return out


# -------------------------------------------------------------- queries

def learned_recommendations_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven recommendation tables over the plan of the saved model; returns what was written."""
    publish_recommendations(spark, data_dir, write_learned_plan(spark, data_dir), "learned").collect()
    return published_report(spark, workspace(spark, data_dir, "recommendations", "learned"))


def _plan_and_abc(spark, data_dir):
    return load_baseline_plan(spark, data_dir), views_for(spark, data_dir).abc_classification


def priority_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan rows with ABC class, forecast availability and priority; publishes the seven tables."""
    publish_recommendations(spark, data_dir).collect()
    base = workspace(spark, data_dir, "recommendations", "baseline")
    return spark.read.parquet(f"{base}/priority_scoring").select(*SCORED_COLUMNS)


def recommendations_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-recommendation job: score the plan and write the seven tables; returns row counts."""
    return publish_recommendations(spark, data_dir)


def top_stockout_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 CRITICAL or HIGH RISK positions with the highest priority score."""
    plan, abc = _plan_and_abc(spark, data_dir)
    return top_stockout_from(priority_scoring_from(plan, abc))


def top_excess_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 EXCESS STOCK positions holding the most inventory value."""
    return top_excess_from(load_baseline_plan(spark, data_dir))


def store_risk_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk exposure per store."""
    return store_risk_from(load_baseline_plan(spark, data_dir))


def product_risk_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk exposure per product across stores."""
    return product_risk_from(load_baseline_plan(spark, data_dir))


def category_risk_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk exposure per product category."""
    return category_risk_from(load_baseline_plan(spark, data_dir))


def executive_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to four headline recommendations."""
    return executive_recommendations_from(load_baseline_plan(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine headline inventory metrics."""
    return executive_kpis_from(load_baseline_plan(spark, data_dir))


# ------------------------------------------------- reference SQL (DuckDB)

CTE_SCORED = CTE_ABC + """,
scored AS (
  SELECT r.*, a.abc_class, CASE WHEN forecast_demand_7d > 0 THEN 'YES' ELSE 'NO' END AS forecast_available,
         CAST((CASE inventory_risk WHEN 'CRITICAL' THEN 50 WHEN 'HIGH RISK' THEN 35 WHEN 'MONITOR' THEN 15 ELSE 0 END)
            + (CASE a.abc_class WHEN 'A' THEN 30 WHEN 'B' THEN 15 WHEN 'C' THEN 5 ELSE 0 END)
            + (CASE WHEN forecast_demand_7d > 0 THEN 10 ELSE 0 END) AS INTEGER) AS priority_score
  FROM reorder_plan r LEFT JOIN abc_classification a USING (product_no)),
priority_scoring AS (
  SELECT *, CASE WHEN priority_score >= 70 THEN 'P1 - URGENT' WHEN priority_score >= 50 THEN 'P2 - HIGH'
                 WHEN priority_score >= 25 THEN 'P3 - MEDIUM' ELSE 'P4 - LOW' END AS business_priority
  FROM scored)"""

SCORED_PREFIX = PLAN_PREFIX.rstrip() + ",\n" + CTE_SCORED + "\n"

SQL_PRIORITY_SCORING = SCORED_PREFIX + "SELECT " + ", ".join(SCORED_COLUMNS) + " FROM priority_scoring"

_TIER_SQL = """CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE inventory_risk = 'CRITICAL') AS BIGINT) AS critical_items,
  CAST(count(*) FILTER (WHERE inventory_risk = 'HIGH RISK') AS BIGINT) AS high_risk_items,
  CAST(count(*) FILTER (WHERE inventory_risk = 'EXCESS STOCK') AS BIGINT) AS excess_items,
  CAST(coalesce(sum(inventory_value_at_risk), 0) AS DECIMAL(28,2)) AS value_at_risk,
  CAST(count(*) FILTER (WHERE inventory_risk IN ('CRITICAL', 'HIGH RISK')) AS BIGINT) AS risk_items"""

SQL_STORE_RISK_ANALYSIS = PLAN_PREFIX + f"""
SELECT store_id, max(store_type) AS store_type, {_TIER_SQL} FROM reorder_plan GROUP BY store_id"""

SQL_PRODUCT_RISK_ANALYSIS = PLAN_PREFIX + f"""
SELECT product_no, CAST(count(DISTINCT store_id) AS BIGINT) AS store_count, {_TIER_SQL}
FROM reorder_plan GROUP BY product_no"""

SQL_CATEGORY_RISK_ANALYSIS = PLAN_PREFIX + f"""
SELECT product_category, {_TIER_SQL} FROM reorder_plan GROUP BY product_category"""

SQL_TOP_STOCKOUT_PRIORITIES = SCORED_PREFIX + """
SELECT CAST(row_number() OVER (ORDER BY priority_score DESC, inventory_value_at_risk DESC, store_id, product_no)
            AS INTEGER) AS rank, store_id, product_no, inventory_risk, priority_score, inventory_value_at_risk
FROM priority_scoring WHERE inventory_risk IN ('CRITICAL', 'HIGH RISK')
ORDER BY rank LIMIT 100"""

SQL_TOP_EXCESS_STOCK = PLAN_PREFIX + """
SELECT CAST(row_number() OVER (ORDER BY inventory_value DESC, store_id, product_no) AS INTEGER) AS rank,
       store_id, product_no, inventory_value, days_of_inventory
FROM reorder_plan WHERE inventory_risk = 'EXCESS STOCK' ORDER BY rank LIMIT 100"""

SQL_EXECUTIVE_RECOMMENDATIONS = PLAN_PREFIX + """,
a AS (SELECT count(*) FILTER (WHERE inventory_risk = 'CRITICAL') AS crit,
             count(*) FILTER (WHERE inventory_risk = 'HIGH RISK') AS high,
             count(*) FILTER (WHERE inventory_risk = 'EXCESS STOCK') AS excess,
             coalesce(sum(inventory_value_at_risk), 0) AS var FROM reorder_plan),
r AS (SELECT 1 AS o, crit > 0 AS keep, 'P1 - URGENT' AS priority,
             'Immediately replenish critical inventory items.' AS recommendation,
             format('{:,}', crit) || ' inventory records are currently at critical stock levels.' AS business_reason
      FROM a
      UNION ALL SELECT 2, high > 0, 'P2 - HIGH', 'Prioritise purchase orders for high-risk inventory.',
             format('{:,}', high) || ' inventory records are below the recommended reorder threshold.' FROM a
      UNION ALL SELECT 3, excess > 0, 'P2 - HIGH',
             'Review excess inventory for redistribution, promotions or purchasing reductions.',
             format('{:,}', excess) || ' inventory records have more than 90 days of estimated inventory coverage.'
      FROM a
      UNION ALL SELECT 4, var > 0, 'P1 - URGENT', 'Prioritise high-value inventory at risk.',
             'Total inventory value exposed to stockout risk is ' || format('{:,.2f}', CAST(var AS DOUBLE)) || '.'
      FROM a)
SELECT CAST(row_number() OVER (ORDER BY o) AS INTEGER) AS seq, priority, recommendation, business_reason
FROM r WHERE keep"""

SQL_EXECUTIVE_KPIS = PLAN_PREFIX + """,
a AS (SELECT CAST(count(*) AS DOUBLE) AS n,
             CAST(count(*) FILTER (WHERE inventory_risk = 'CRITICAL') AS DOUBLE) AS c,
             CAST(count(*) FILTER (WHERE inventory_risk = 'HIGH RISK') AS DOUBLE) AS h,
             CAST(count(*) FILTER (WHERE inventory_risk = 'MONITOR') AS DOUBLE) AS m,
             CAST(count(*) FILTER (WHERE inventory_risk = 'HEALTHY') AS DOUBLE) AS he,
             CAST(count(*) FILTER (WHERE inventory_risk = 'EXCESS STOCK') AS DOUBLE) AS e,
             CAST(coalesce(sum(inventory_value_at_risk), 0) AS DOUBLE) AS v,
             avg(forecast_demand_7d) AS f,
             100.0 * count(*) FILTER (WHERE forecast_demand_7d > 0) / nullif(count(*), 0) AS cov
      FROM reorder_plan)
SELECT 'Total Inventory Records' AS metric, n AS value FROM a UNION ALL SELECT 'Critical Items', c FROM a
UNION ALL SELECT 'High Risk Items', h FROM a UNION ALL SELECT 'Monitor Items', m FROM a
UNION ALL SELECT 'Healthy Items', he FROM a UNION ALL SELECT 'Excess Stock Items', e FROM a
UNION ALL SELECT 'Inventory Value At Risk', v FROM a UNION ALL SELECT 'Average 7-Day Forecast', f FROM a
UNION ALL SELECT 'Forecast Coverage (%)', cov FROM a"""
