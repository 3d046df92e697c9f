"""How well suppliers keep the stores in stock, from the whole history of stock intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans.star import CTE_STAR
from shelfwise.plans.views import views_for
from shelfwise.sources.tables import read_sales_raw


def stock_periods(fact_inventory: DataFrame, last_date) -> DataFrame:
    """``store_id, product_no, from_date, days, qty_on_hand``: stretches of days with one stock state, up to ``last_date``.

    Intervals of a Store×Product may overlap; on each day the one that started last counts,
    then the one that ends last, then the largest quantity.  So of intervals with one start
    only the best is needed, which leaves at most one per calendar day.  Their borders cut the
    time into stretches within which nothing changes, and each stretch is settled once
    instead of day by day.
    """
    pair = ["store_id", "product_no"]
    end = F.least(F.coalesce("end_date", F.lit(last_date)), F.lit(last_date))
    covered = fact_inventory.where(F.coalesce("end_date", F.lit("9999-12-31").cast("date")) >= F.col("start_date"))
    best = covered.where(F.col("start_date") <= F.lit(last_date)).groupBy(*pair, "start_date").agg(F.max(F.struct(
        F.coalesce("end_date", F.lit("9999-12-31").cast("date")).alias("order"), "qty_on_hand", "cost_of_stocks",
        end.alias("end"))).alias("best")).select(*pair, "start_date", F.col("best.end").alias("end"), "best.qty_on_hand")
    borders = best.select(*pair, F.explode(F.array("start_date", F.date_add("end", 1))).alias("from_date")).distinct()
    following = F.lead("from_date").over(Window.partitionBy(*pair).orderBy("from_date"))
    stretches = borders.withColumn("days", F.datediff(following, "from_date")).where("days is not null")
    inside = (F.col("start_date") <= F.col("from_date")) & (F.col("from_date") <= F.col("end"))
    return (stretches.join(best, pair).where(inside).groupBy(*pair, "from_date", "days")
            .agg(F.max_by(F.struct("qty_on_hand"), "start_date").alias("state"))
            .select(*pair, "from_date", "days", "state.qty_on_hand"))


def supplier_service_from(periods: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Days in and out of stock by main supplier; products without one form a group of their own."""
    out = F.sum(F.when(F.col("qty_on_hand") <= 0, F.col("days")).otherwise(0))
    positions = periods.groupBy("product_no", "store_id").agg(F.sum("days").alias("stock_days"), out.alias("stockout_days"))
    products = positions.groupBy("product_no").agg(F.count("*").alias("positions"), F.sum("stock_days").alias("stock_days"),
                                                   F.sum("stockout_days").alias("stockout_days"))
    named = products.join(dim_product.select("product_no", F.col("main_supplier").alias("supplier_id")), "product_no", "left")
    return named.groupBy("supplier_id").agg(
        F.count("*").alias("products"), F.sum("positions").alias("positions"), F.sum("stock_days").alias("stock_days"),
        F.sum("stockout_days").alias("stockout_days")).withColumn(
        "in_stock_rate", 1 - F.col("stockout_days").cast("double") / F.col("stock_days"))


def supplier_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days in and out of stock of each supplier's products, up to the latest sale."""
    star = views_for(spark, data_dir).star
    last_date = read_sales_raw(spark, data_dir).agg(F.max("transaction_date")).first()[0]
    # Without a sale, the comparison with NULL leaves no interval.
    last = F.lit(last_date).cast("date") if last_date is None else last_date
    return supplier_service_from(stock_periods(star.fact_inventory, last), star.product_attributes)


# Day by day, as an independent statement of the result.
SQL_SUPPLIER_SERVICE_LEVEL = f"""WITH {CTE_STAR},
days AS (SELECT CAST(unnest(generate_series((SELECT min(start_date) FROM inventory_fact), (SELECT max(transaction_date) FROM sales_raw),
                                            INTERVAL 1 DAY)) AS DATE) AS day),
states AS (SELECT store_id, product_no, day, qty_on_hand FROM inventory_fact JOIN days
             ON day >= start_date AND day <= coalesce(end_date, DATE '9999-12-31')
           QUALIFY row_number() OVER (PARTITION BY store_id, product_no, day ORDER BY start_date DESC,
             coalesce(end_date, DATE '9999-12-31') DESC, qty_on_hand DESC NULLS LAST) = 1)
SELECT main_supplier AS supplier_id, count(DISTINCT s.product_no) AS products, count(DISTINCT (s.store_id, s.product_no)) AS positions,
       count(*) AS stock_days, count(*) FILTER (WHERE qty_on_hand <= 0) AS stockout_days,
       1 - CAST(count(*) FILTER (WHERE qty_on_hand <= 0) AS DOUBLE) / count(*) AS in_stock_rate
FROM states s LEFT JOIN dim_product p ON p.product_no = s.product_no GROUP BY main_supplier
"""
