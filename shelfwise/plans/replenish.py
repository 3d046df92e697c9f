"""What to do about the reorder plan: move stock between stores, and order the rest from suppliers.

Both jobs start from the reorder plan of the naive forecast.  They write their result to
the work folder and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans.optimize import PLAN_PREFIX, load_baseline_plan
from shelfwise.plans.recommend import SCORED_PREFIX, priority_scoring_from
from shelfwise.plans.views import views_for
from shelfwise.session import workspace

# Days of forecast demand that an overstocked store keeps.
KEPT_DAYS = 90


def stock_transfers_from(scored: DataFrame) -> DataFrame:
    """``product_no, from_store, to_store, transfer_qty``: surplus of overstocked stores to stores that run out.

    Per product, all surpluses are laid end to end in the order in which givers are drawn on,
    and all needs in the order in which takers are served.  Every border between two givers or
    two takers ends one transfer: the stretch before it belongs to one giver and one taker,
    the next ones to end.  So one sort per product matches both sides, without comparing them
    pair by pair.
    """
    surplus = F.floor(F.col("qty_on_hand").cast("double") - F.lit(float(KEPT_DAYS)) * F.col("forecast_demand_7d") / 7.0)
    givers = scored.where(F.col("inventory_risk") == "EXCESS STOCK").withColumn("amount", surplus.cast("bigint"))
    takers = scored.where(F.col("recommended_reorder_qty") > 0).withColumn("amount", F.col("recommended_reorder_qty"))

    def ends(side: DataFrame, *order) -> DataFrame:
        """Where each store's stretch ends."""
        so_far = Window.partitionBy("product_no").orderBy(*order, "store_id").rowsBetween(Window.unboundedPreceding, 0)
        return side.where("amount > 0").withColumn("end", F.sum("amount").over(so_far))

    none = F.lit(None).cast("string")
    borders = (ends(givers, F.desc("amount")).select("product_no", "end", F.col("store_id").alias("giver"), none.alias("taker"))
               .union(ends(takers, F.desc("priority_score"), F.desc("inventory_value_at_risk"))
                      .select("product_no", "end", none, "store_id"))
               .groupBy("product_no", "end").agg(F.max("giver").alias("giver"), F.max("taker").alias("taker")))
    along = Window.partitionBy("product_no").orderBy("end")
    ahead = along.rowsBetween(0, Window.unboundedFollowing)
    return (borders.select("product_no", F.first("giver", ignorenulls=True).over(ahead).alias("from_store"),
                           F.first("taker", ignorenulls=True).over(ahead).alias("to_store"),
                           (F.col("end") - F.lag("end", 1, 0).over(along)).alias("transfer_qty"))
            .where("from_store is not null and to_store is not null"))


def purchase_orders_from(plan: DataFrame, fact_inventory: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One order line per product: its main supplier, the stores that need it, quantity and cost.

    Each store's quantity is priced at the unit cost of its latest stock interval; of equal
    intervals the highest price counts.  Products without a supplier keep their line.
    """
    latest = fact_inventory.groupBy("store_id", "product_no").agg(F.max(F.struct(
        "start_date", F.coalesce("end_date", F.lit("9999-12-31").cast("date")).alias("end"), "qty_on_hand",
        "cost_of_stocks", "stock_unit_cost_price")).alias("latest"))
    cost = F.col("recommended_reorder_qty").cast("decimal(19,0)") * F.col("latest.stock_unit_cost_price")
    orders = (plan.where("recommended_reorder_qty > 0").join(latest, ["store_id", "product_no"], "left")
              .groupBy("product_no").agg(F.count_distinct("store_id").alias("stores"),
                                         F.sum("recommended_reorder_qty").alias("order_qty"),
                                         F.sum(cost).cast("decimal(38,2)").alias("order_cost")))
    suppliers = dim_product.select("product_no", F.col("main_supplier").alias("supplier_id"))
    return orders.join(suppliers, "product_no", "left").select("supplier_id", "product_no", "stores", "order_qty", "order_cost")


# -------------------------------------------------------------- queries

def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers of surplus stock to stores that are running out, product by product."""
    scored = priority_scoring_from(load_baseline_plan(spark, data_dir), views_for(spark, data_dir).abc_classification)
    path = workspace(spark, data_dir, "plan", "stock_transfers")
    stock_transfers_from(scored).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def purchase_order_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase orders for the reorder plan; each supplier's order has its own folder."""
    star = views_for(spark, data_dir).star
    path = workspace(spark, data_dir, "plan", "purchase_orders")
    orders = purchase_orders_from(load_baseline_plan(spark, data_dir), star.fact_inventory, star.product_attributes)
    (orders.withColumn("order_to", F.coalesce("supplier_id", F.lit("no supplier"))).repartition("order_to")
     .write.mode("overwrite").partitionBy("order_to").parquet(path))
    return spark.read.parquet(path).drop("order_to")


# ------------------------------------------------- reference SQL (DuckDB)

SQL_STOCK_TRANSFER_PLAN = SCORED_PREFIX.rstrip() + """,
givers AS (SELECT *, sum(amount) OVER (PARTITION BY product_no ORDER BY amount DESC, store_id) AS e FROM (
    SELECT product_no, store_id, CAST(floor(CAST(qty_on_hand AS DOUBLE) - 90.0 * forecast_demand_7d / 7.0) AS BIGINT) AS amount
    FROM priority_scoring WHERE inventory_risk = 'EXCESS STOCK') WHERE amount > 0),
takers AS (SELECT *, sum(amount) OVER (PARTITION BY product_no ORDER BY priority_score DESC, inventory_value_at_risk DESC, store_id) AS e
    FROM (SELECT *, recommended_reorder_qty AS amount FROM priority_scoring WHERE recommended_reorder_qty > 0))
SELECT g.product_no, g.store_id AS from_store, t.store_id AS to_store,
       CAST(least(g.e, t.e) - greatest(g.e - g.amount, t.e - t.amount) AS BIGINT) AS transfer_qty
FROM givers g JOIN takers t ON g.product_no = t.product_no AND g.e > t.e - t.amount AND t.e > g.e - g.amount
"""

SQL_PURCHASE_ORDER_PLAN = PLAN_PREFIX.rstrip() + """,
prices AS (SELECT store_id, product_no, stock_unit_cost_price AS price FROM inventory_fact
    QUALIFY row_number() OVER (PARTITION BY store_id, product_no ORDER BY start_date DESC,
        coalesce(end_date, DATE '9999-12-31') DESC, qty_on_hand DESC NULLS LAST, cost_of_stocks DESC NULLS LAST,
        stock_unit_cost_price DESC NULLS LAST) = 1)
SELECT p.main_supplier AS supplier_id, r.product_no, count(*) AS stores, CAST(sum(recommended_reorder_qty) AS BIGINT) AS order_qty,
       CAST(sum(CAST(recommended_reorder_qty AS DECIMAL(19,0)) * price) AS DECIMAL(38,2)) AS order_cost
FROM reorder_plan r LEFT JOIN prices USING (store_id, product_no) LEFT JOIN dim_product p ON p.product_no = r.product_no
WHERE recommended_reorder_qty > 0 GROUP BY ALL
"""
