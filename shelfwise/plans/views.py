"""Analytics views over the star schema.

Sales views share one pre-aggregate: sales summed per (date, store,
product).  It is computed with a map-side partial aggregation (so a hot store
or product is combined before the shuffle) and is far smaller than the fact;
daily, monthly, product, store and demand views all roll up from it, and
distinct store/product counts run over it instead of the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import is_weekend, ratio_or_zero, zero_if_null
from shelfwise.operators.ordering import global_running
from shelfwise.plans.star import CTE_STAR, StarSchema

QTY_SUM = "decimal(28,4)"
MONEY_SUM = "decimal(28,2)"

RISK_LEVELS = ["OUT_OF_STOCK", "NO_RECENT_DEMAND", "CRITICAL", "HIGH", "MEDIUM", "HEALTHY"]
MOVEMENT_CLASSES = ["NO_SALES_30D", "VERY_SLOW", "SLOW"]

# Trailing sales window of the stock-risk view, in days (inclusive of the last day).
RISK_WINDOW_DAYS = 30


def pair_day_sales(fact_sales: DataFrame) -> DataFrame:
    """Sales fact summed per (sales_date, store_id, product_no)."""
    is_ret = F.coalesce(F.col("is_return"), F.lit(False))
    return (fact_sales
            .groupBy(F.col("transaction_date").alias("sales_date"), "store_id", "product_no")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("qty_sold").alias("units"),
                 F.sum("sales_amount").alias("revenue"),
                 F.sum("cogs").alias("cogs"),
                 F.sum("number_of_transactions").alias("transactions"),
                 F.count_if(F.col("is_return")).alias("return_records"),
                 F.sum(F.when(F.col("is_return"), F.col("qty_sold"))).alias("returned_units"),
                 F.sum(F.when(~is_ret, F.col("qty_sold"))).alias("gross_units"),
                 F.sum(F.when(F.col("is_return"), F.abs("qty_sold"))).alias("returned_units_abs"),
                 F.sum(F.when(~is_ret, F.col("sales_amount"))).alias("gross_revenue"),
                 F.sum(F.when(F.col("is_return"), F.abs("sales_amount"))).alias("returned_revenue_abs")))


def _sales_measures(prefix: str = "") -> list:
    """Roll-up of pair-day measures: sums with NULL as 0, profit, margin."""
    units = zero_if_null(F.sum("units"), QTY_SUM)
    revenue = zero_if_null(F.sum("revenue"), MONEY_SUM)
    cogs = zero_if_null(F.sum("cogs"), MONEY_SUM)
    return [zero_if_null(F.sum("records"), "bigint").alias("sales_records"),
            units.alias("units_sold"), revenue.alias("revenue"), cogs.alias("cogs"),
            zero_if_null(F.sum("transactions"), "bigint").alias("transactions"),
            zero_if_null(F.sum("return_records"), "bigint").alias("return_records"),
            zero_if_null(F.sum("returned_units"), QTY_SUM).alias("returned_units")]


def _with_profit(df: DataFrame) -> DataFrame:
    return (df.withColumn("gross_profit", (F.col("revenue") - F.col("cogs")).cast("decimal(29,2)"))
            .withColumn("gross_margin", ratio_or_zero("gross_profit", "revenue")))


def daily_sales_from(pair_day: DataFrame) -> DataFrame:
    """One row per sales date: activity counts, units, revenue, profit, margin, returns."""
    daily = pair_day.groupBy("sales_date").agg(
        F.countDistinct("store_id").alias("active_stores"),
        F.countDistinct("product_no").alias("active_products"), *_sales_measures())
    return _with_profit(daily).select(
        "sales_date", "active_stores", "active_products", is_weekend("sales_date").alias("is_weekend"),
        "sales_records", "units_sold", "revenue", "cogs", "gross_profit", "gross_margin",
        "transactions", "return_records", "returned_units")


def monthly_sales_from(pair_day: DataFrame) -> DataFrame:
    """One row per calendar month with sales (keyed by its first day)."""
    monthly = pair_day.groupBy(F.trunc("sales_date", "MM").alias("month_start")).agg(
        F.countDistinct("sales_date").alias("active_days"),
        F.countDistinct("store_id").alias("active_stores"),
        F.countDistinct("product_no").alias("active_products"), *_sales_measures())
    return _with_profit(monthly).select(
        "month_start", "active_days", "active_stores", "active_products", "sales_records",
        "units_sold", "revenue", "cogs", "gross_profit", "gross_margin", "transactions",
        "return_records", "returned_units")


def _zero_fill(df: DataFrame) -> DataFrame:
    """Zero measures for dimension rows without any sales."""
    fills = {"sales_records": "bigint", "units_sold": QTY_SUM, "revenue": MONEY_SUM,
             "cogs": MONEY_SUM, "transactions": "bigint", "return_records": "bigint",
             "returned_units": QTY_SUM}
    for c, t in fills.items():
        df = df.withColumn(c, zero_if_null(c, t))
    return df


def product_performance_from(pair_day: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales per product of the product dimension; products without sales get zeros."""
    per_product = pair_day.groupBy("product_no").agg(
        F.countDistinct("store_id").alias("stores_selling"),
        F.min("sales_date").alias("first_sale_date"), F.max("sales_date").alias("last_sale_date"),
        *_sales_measures())
    joined = dim_product.select("product_no", "product_category", "main_supplier") \
        .join(per_product, "product_no", "left")
    joined = _with_profit(_zero_fill(joined).withColumn(
        "stores_selling", zero_if_null("stores_selling", "bigint")))
    return joined.select(
        "product_no", "product_category", "main_supplier", "stores_selling", "first_sale_date",
        "last_sale_date", "sales_records", "units_sold", "revenue", "cogs", "gross_profit",
        "gross_margin", "transactions", "return_records", "returned_units")


def store_performance_from(pair_day: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Sales per store of the store dimension; stores without sales get zeros."""
    per_store = pair_day.groupBy("store_id").agg(
        F.countDistinct("product_no").alias("products_sold"),
        F.min("sales_date").alias("first_sale_date"), F.max("sales_date").alias("last_sale_date"),
        *_sales_measures())
    joined = dim_store.select("store_id", "store_type").join(per_store, "store_id", "left")
    joined = _with_profit(_zero_fill(joined).withColumn(
        "products_sold", zero_if_null("products_sold", "bigint")))
    return joined.select(
        "store_id", "store_type", "products_sold", "first_sale_date", "last_sale_date",
        "sales_records", "units_sold", "revenue", "cogs", "gross_profit", "gross_margin",
        "transactions", "return_records", "returned_units")


def _supplier_sales(fact_sales: DataFrame, dim_supplier: DataFrame, dim_product: DataFrame) -> DataFrame:
    sales = fact_sales.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("store_id").alias("stores"),
        F.sum("qty_sold").alias("units"), F.sum("sales_amount").alias("revenue"),
        F.sum("cogs").alias("cogs"))
    products = dim_product.where(F.col("main_supplier").isNotNull()) \
        .groupBy(F.col("main_supplier").alias("supplier_id")).agg(F.count(F.lit(1)).alias("product_count"))
    return (dim_supplier.select("supplier_id")
            .join(products, "supplier_id", "left").join(sales, "supplier_id", "left")
            .withColumn("product_count", zero_if_null("product_count", "bigint")))


def supplier_performance_from(fact_sales: DataFrame, dim_supplier: DataFrame,
                              dim_product: DataFrame) -> DataFrame:
    """Sales per supplier on the sale row, each sale counted once."""
    df = _supplier_sales(fact_sales, dim_supplier, dim_product)
    df = df.select("supplier_id", "product_count",
                   zero_if_null("records", "bigint").alias("sales_records"),
                   zero_if_null("stores", "bigint").alias("stores"),
                   zero_if_null("units", QTY_SUM).alias("units_sold"),
                   zero_if_null("revenue", MONEY_SUM).alias("revenue"),
                   zero_if_null("cogs", MONEY_SUM).alias("cogs"))
    return df.withColumn("gross_profit", (F.col("revenue") - F.col("cogs")).cast("decimal(29,2)"))


def supplier_performance_fanout_from(fact_sales: DataFrame, dim_supplier: DataFrame,
                                     dim_product: DataFrame) -> DataFrame:
    """Supplier totals with each sale repeated once per product of the supplier.

    This reproduces a join of products and sales on supplier only, which
    repeats every sale ``product_count`` times (once when the supplier has no
    product).  The repeat is applied as a multiplier on the per-supplier
    totals, which gives the same figures without materialising the
    product × sale pairs.
    """
    df = _supplier_sales(fact_sales, dim_supplier, dim_product)
    times = F.greatest(F.col("product_count"), F.lit(1))
    df = df.select("supplier_id", "product_count",
                   zero_if_null(F.col("records") * times, "bigint").alias("sales_records"),
                   zero_if_null(F.col("units") * times, QTY_SUM).alias("units_sold"),
                   zero_if_null(F.col("revenue") * times, MONEY_SUM).alias("revenue"),
                   zero_if_null(F.col("cogs") * times, MONEY_SUM).alias("cogs"))
    return df.withColumn("gross_profit", (F.col("revenue") - F.col("cogs")).cast("decimal(29,2)"))


POSITION_COLUMNS = ["store_id", "product_no", "store_type", "product_category", "start_date", "end_date",
                    "is_open_ended", "stock_status", "qty_on_hand", "stocks_selling_amount",
                    "cost_of_stocks", "stock_unit_selling_price", "stock_unit_cost_price"]


def inventory_position_from(fact_inventory: DataFrame, dim_store: DataFrame,
                            dim_product: DataFrame) -> DataFrame:
    """Latest stock interval per (store_id, product_no).

    Latest = newest start date, then latest end (open end counts as latest),
    then largest quantity, then largest cost value; the remaining fields only
    break exact ties so the choice is deterministic.  Computed as a ``max``
    over a struct, partly before the shuffle: every task sorts its own rows
    by pair and sends one row for each.
    """
    open_last = F.coalesce(F.col("end_date"), F.lit("9999-12-31").cast("date"))
    latest = fact_inventory.groupBy("store_id", "product_no").agg(F.max(F.struct(
        F.col("start_date").alias("start_date"), open_last.alias("end_order"),
        F.col("qty_on_hand").alias("qty_on_hand"), F.col("cost_of_stocks").alias("cost_of_stocks"),
        F.col("stocks_selling_amount").alias("stocks_selling_amount"),
        F.col("stock_unit_selling_price").alias("stock_unit_selling_price"),
        F.col("stock_unit_cost_price").alias("stock_unit_cost_price"),
        F.col("stock_status").alias("stock_status"), F.col("is_open_ended").alias("is_open_ended"),
        F.col("end_date").alias("end_date"), F.col("sales_channel").alias("sales_channel"),
        F.col("supplier_id").alias("supplier_id"))).alias("p"))
    pos = latest.select("store_id", "product_no", "p.*").drop("end_order")
    pos = pos.join(dim_store.select("store_id", "store_type"), "store_id", "left") \
        .join(dim_product.select("product_no", "product_category"), "product_no", "left")
    return pos.select(*POSITION_COLUMNS, "sales_channel", "supplier_id")


def latest_sales_date(fact_sales: DataFrame):
    """Latest transaction date over all sales (a scalar, fetched once)."""
    return fact_sales.agg(F.max("transaction_date")).first()[0]


def inventory_risk_from(position: DataFrame, fact_sales: DataFrame, last_date=None) -> DataFrame:
    """Positions against the last 30 days of net sales: rate, days of cover, six-level risk.

    The window start is fetched as a scalar first and applied as a literal
    date filter, so it reaches the fact scan (partition pruning on the
    month-partitioned fact, Parquet row-group skipping on the raw table).
    """
    if last_date is None:
        last_date = latest_sales_date(fact_sales)
    if last_date is None:
        recent = fact_sales.where(F.lit(False))
    else:
        start = F.date_sub(F.lit(last_date), RISK_WINDOW_DAYS - 1)
        recent = fact_sales.where(F.col("transaction_date") >= start)
    sold = recent.groupBy("store_id", "product_no").agg(
        F.sum("qty_sold").alias("u"), F.sum("sales_amount").alias("r"))
    risk = position.join(sold, ["store_id", "product_no"], "left") \
        .withColumn("units_sold_30d", zero_if_null("u", QTY_SUM)) \
        .withColumn("revenue_30d", zero_if_null("r", MONEY_SUM)).drop("u", "r")
    daily = F.col("units_sold_30d").cast("double") / F.lit(float(RISK_WINDOW_DAYS))
    risk = risk.withColumn("average_daily_units_sold", daily)
    cover = F.when(F.col("units_sold_30d") > 0,
                   F.col("qty_on_hand").cast("double") / F.col("average_daily_units_sold"))
    risk = risk.withColumn("estimated_days_of_cover", cover)
    return risk.withColumn("inventory_risk", risk_label(
        F.col("qty_on_hand"), F.col("units_sold_30d"), F.col("estimated_days_of_cover")))


def risk_label(qty, units_30d, cover):
    """Six-level stock risk, first matching rule wins."""
    return (F.when(qty.isNull() | (qty <= 0), "OUT_OF_STOCK")
            .when(units_30d <= 0, "NO_RECENT_DEMAND")
            .when(cover <= 7, "CRITICAL")
            .when(cover <= 14, "HIGH")
            .when(cover <= 30, "MEDIUM")
            .otherwise("HEALTHY"))


INVENTORY_RISK_COLUMNS = ["store_id", "product_no", "qty_on_hand", "units_sold_30d", "revenue_30d",
                          "average_daily_units_sold", "estimated_days_of_cover", "inventory_risk"]


def slow_moving_from(risk: DataFrame) -> DataFrame:
    """Positions holding stock that sold at most 15 units (net) in the window."""
    u = F.col("units_sold_30d")
    return (risk.where((F.col("qty_on_hand") > 0) & (u <= 15))
            .withColumn("movement_class", F.when(u == 0, "NO_SALES_30D").when(u <= 5, "VERY_SLOW")
                        .otherwise("SLOW"))
            .select("store_id", "product_no", "qty_on_hand", "cost_of_stocks", "units_sold_30d",
                    "estimated_days_of_cover", "movement_class"))


def abc_classification_from(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """ABC class of every product by cumulative share of revenue; ``sales`` are rows with ``product_no`` and ``revenue``.

    Products are ordered by revenue (desc) then product number; the running
    revenue is computed with the two-phase global running total, exactly in
    decimals, and divided by the total as a double.
    """
    revenue = sales.groupBy("product_no").agg(F.sum("revenue").alias("r"))
    products = dim_product.select("product_no").join(revenue, "product_no", "left") \
        .select("product_no", zero_if_null("r", MONEY_SUM).alias("revenue"))
    ranked = global_running(products, [F.col("revenue").desc(), F.col("product_no").asc()],
                            value="revenue", running_col="cumulative_revenue")
    total = products.agg(F.sum("revenue").alias("total"))
    pct = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
        F.col("cumulative_revenue").cast("double") / F.col("total").cast("double"))
    out = ranked.crossJoin(F.broadcast(total)) \
        .withColumn("cumulative_revenue", F.col("cumulative_revenue").cast("decimal(38,2)")) \
        .withColumn("cumulative_revenue_pct", pct)
    cls = (F.when(F.col("total") == 0, "C").when(F.col("cumulative_revenue_pct") <= 0.80, "A")
           .when(F.col("cumulative_revenue_pct") <= 0.95, "B").otherwise("C"))
    return out.withColumn("abc_class", cls).select(
        "product_no", "revenue", "cumulative_revenue", "cumulative_revenue_pct", "abc_class")


def demand_daily_view_from(pair_day: DataFrame) -> DataFrame:
    """Daily demand per Store×Product on days with sales."""
    return pair_day.select(
        "sales_date", "store_id", "product_no", zero_if_null("units", QTY_SUM).alias("units_sold"),
        zero_if_null("revenue", MONEY_SUM).alias("revenue"), zero_if_null("cogs", MONEY_SUM).alias("cogs"),
        zero_if_null("returned_units", QTY_SUM).alias("returned_units"),
        zero_if_null("transactions", "bigint").alias("transactions"))


def demand_rolling_view_from(demand_daily: DataFrame) -> DataFrame:
    """Trailing 7- and 30-row statistics over each pair's sale days (rows, not calendar days)."""
    w = Window.partitionBy("store_id", "product_no").orderBy("sales_date")
    w7, w30 = w.rowsBetween(-6, 0), w.rowsBetween(-29, 0)
    out = demand_daily.select(
        "sales_date", "store_id", "product_no", "units_sold",
        F.sum("units_sold").over(w7).alias("sum_units_7d"), F.count("units_sold").over(w7).alias("_n7"),
        F.sum("revenue").over(w7).alias("sum_revenue_7d"),
        F.sum("units_sold").over(w30).alias("sum_units_30d"), F.count("units_sold").over(w30).alias("_n30"),
        F.sum("revenue").over(w30).alias("sum_revenue_30d"))
    return out.select(
        "sales_date", "store_id", "product_no", "units_sold",
        (F.col("sum_units_7d").cast("double") / F.col("_n7")).alias("avg_units_7d"),
        F.col("sum_units_7d").cast("decimal(38,4)").alias("sum_units_7d"),
        F.col("sum_revenue_7d").cast("decimal(38,2)").alias("sum_revenue_7d"),
        (F.col("sum_units_30d").cast("double") / F.col("_n30")).alias("avg_units_30d"),
        F.col("sum_units_30d").cast("decimal(38,4)").alias("sum_units_30d"),
        F.col("sum_revenue_30d").cast("decimal(38,2)").alias("sum_revenue_30d"))


def demand_daily_net_from(pair_day: DataFrame) -> DataFrame:
    """Daily gross, returned and net units and revenue per Store×Product."""
    gross_u = zero_if_null("gross_units", QTY_SUM)
    ret_u = zero_if_null("returned_units_abs", QTY_SUM)
    gross_r = zero_if_null("gross_revenue", MONEY_SUM)
    ret_r = zero_if_null("returned_revenue_abs", MONEY_SUM)
    return pair_day.select(
        "sales_date", "store_id", "product_no", gross_u.alias("gross_units"), ret_u.alias("returned_units"),
        (gross_u - ret_u).cast("decimal(29,4)").alias("net_units"), gross_r.alias("gross_revenue"),
        ret_r.alias("returned_revenue"), (gross_r - ret_r).cast("decimal(29,2)").alias("net_revenue"),
        zero_if_null("transactions", "bigint").alias("transactions"))


class Views:
    """The analytics views over one star schema, built lazily and shared."""

    def __init__(self, star: StarSchema):
        self.star = star
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def pair_day(self) -> DataFrame:
        return self._get("pair_day", lambda: pair_day_sales(self.star.fact_sales))

    @property
    def daily_sales(self) -> DataFrame:
        return self._get("daily_sales", lambda: daily_sales_from(self.pair_day))

    @property
    def monthly_sales(self) -> DataFrame:
        return self._get("monthly_sales", lambda: monthly_sales_from(self.pair_day))

    @property
    def product_performance(self) -> DataFrame:
        return self._get("product_performance",
                         lambda: product_performance_from(self.pair_day, self.star.product_attributes))

    @property
    def store_performance(self) -> DataFrame:
        return self._get("store_performance",
                         lambda: store_performance_from(self.pair_day, self.star.store_attributes))

    @property
    def supplier_performance(self) -> DataFrame:
        return self._get("supplier_performance", lambda: supplier_performance_from(
            self.star.fact_sales, self.star.supplier_names, self.star.product_attributes))

    @property
    def supplier_performance_fanout(self) -> DataFrame:
        return self._get("supplier_performance_fanout", lambda: supplier_performance_fanout_from(
            self.star.fact_sales, self.star.supplier_names, self.star.product_attributes))

    @property
    def inventory_position(self) -> DataFrame:
        return self._get("inventory_position", lambda: inventory_position_from(
            self.star.fact_inventory, self.star.store_attributes, self.star.product_attributes))

    @property
    def inventory_risk(self) -> DataFrame:
        return self._get("inventory_risk",
                         lambda: inventory_risk_from(self.inventory_position, self.star.fact_sales))

    @property
    def slow_moving_products(self) -> DataFrame:
        return self._get("slow_moving_products", lambda: slow_moving_from(self.inventory_risk))

    @property
    def abc_classification(self) -> DataFrame:
        # Straight from the fact: summing it by day and store first would shuffle nearly every row.
        revenue = self.star.fact_sales.select("product_no", F.col("sales_amount").alias("revenue"))
        return self._get("abc_classification", lambda: abc_classification_from(revenue, self.star.product_attributes))

    @property
    def demand_daily_view(self) -> DataFrame:
        return self._get("demand_daily_view", lambda: demand_daily_view_from(self.pair_day))

    @property
    def demand_rolling_view(self) -> DataFrame:
        return self._get("demand_rolling_view", lambda: demand_rolling_view_from(self.demand_daily_view))

    @property
    def demand_daily_net(self) -> DataFrame:
        return self._get("demand_daily_net", lambda: demand_daily_net_from(self.pair_day))


def views_for(spark: SparkSession, data_dir: str) -> Views:
    return Views(StarSchema.from_dir(spark, data_dir))


# -------------------------------------------------------------- queries

def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales totals with activity counts, profit, margin and returns."""
    return views_for(spark, data_dir).daily_sales


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales totals with activity counts, profit, margin and returns."""
    return views_for(spark, data_dir).monthly_sales


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales performance per product, including products that never sold."""
    return views_for(spark, data_dir).product_performance


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales performance per store, including stores that never sold."""
    return views_for(spark, data_dir).store_performance


def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier performance with each sale counted once."""
    return views_for(spark, data_dir).supplier_performance


def supplier_performance_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier performance with each sale repeated once per product of the supplier."""
    return views_for(spark, data_dir).supplier_performance_fanout


def inventory_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock position per Store×Product."""
    return views_for(spark, data_dir).inventory_position.select(*POSITION_COLUMNS)


def inventory_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock positions against the last 30 days of net sales, with six-level risk."""
    return views_for(spark, data_dir).inventory_risk.select(*INVENTORY_RISK_COLUMNS)


def slow_moving_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions with stock that sold at most 15 units in the last 30 days."""
    return views_for(spark, data_dir).slow_moving_products


def abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC class of every product by cumulative revenue share."""
    return views_for(spark, data_dir).abc_classification


def demand_daily_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand per Store×Product on days with sales."""
    return views_for(spark, data_dir).demand_daily_view


def demand_rolling_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7- and 30-row demand statistics over each pair's sale days."""
    return views_for(spark, data_dir).demand_rolling_view


def demand_daily_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gross, returned and net units and revenue per Store×Product."""
    return views_for(spark, data_dir).demand_daily_net


# ------------------------------------------------- reference SQL (DuckDB)

_MEASURES_SQL = """
  CAST(count(*) AS BIGINT) AS sales_records,
  CAST(coalesce(sum(qty_sold), 0) AS DECIMAL(28,4)) AS units_sold,
  CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(28,2)) AS revenue,
  CAST(coalesce(sum(cogs), 0) AS DECIMAL(28,2)) AS cogs,
  CAST(coalesce(sum(number_of_transactions), 0) AS BIGINT) AS transactions,
  CAST(count(*) FILTER (WHERE is_return) AS BIGINT) AS return_records,
  CAST(coalesce(sum(qty_sold) FILTER (WHERE is_return), 0) AS DECIMAL(28,4)) AS returned_units"""

_PROFIT_SQL = """CAST(revenue - cogs AS DECIMAL(29,2)) AS gross_profit,
  CASE WHEN revenue = 0 THEN 0.0 ELSE CAST(revenue - cogs AS DOUBLE) / CAST(revenue AS DOUBLE) END AS gross_margin"""

SQL_DAILY_SALES = f"""
WITH {CTE_STAR},
d AS (SELECT transaction_date AS sales_date, CAST(count(DISTINCT store_id) AS BIGINT) AS active_stores,
             CAST(count(DISTINCT product_no) AS BIGINT) AS active_products, {_MEASURES_SQL}
      FROM sales_fact GROUP BY transaction_date)
SELECT sales_date, active_stores, active_products, isodow(sales_date) IN (6, 7) AS is_weekend,
       sales_records, units_sold, revenue, cogs, {_PROFIT_SQL}, transactions, return_records, returned_units
FROM d
"""

SQL_MONTHLY_SALES = f"""
WITH {CTE_STAR},
d AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
             CAST(count(DISTINCT transaction_date) AS BIGINT) AS active_days,
             CAST(count(DISTINCT store_id) AS BIGINT) AS active_stores,
             CAST(count(DISTINCT product_no) AS BIGINT) AS active_products, {_MEASURES_SQL}
      FROM sales_fact GROUP BY 1)
SELECT month_start, active_days, active_stores, active_products, sales_records, units_sold, revenue, cogs,
       {_PROFIT_SQL}, transactions, return_records, returned_units
FROM d
"""

SQL_PRODUCT_PERFORMANCE = f"""
WITH {CTE_STAR},
s AS (SELECT product_no, CAST(count(DISTINCT store_id) AS BIGINT) AS stores_selling,
             min(transaction_date) AS first_sale_date, max(transaction_date) AS last_sale_date, {_MEASURES_SQL}
      FROM sales_fact GROUP BY product_no),
j AS (SELECT p.product_no, p.product_category, p.main_supplier,
             CAST(coalesce(stores_selling, 0) AS BIGINT) AS stores_selling, first_sale_date, last_sale_date,
             CAST(coalesce(sales_records, 0) AS BIGINT) AS sales_records,
             CAST(coalesce(units_sold, 0) AS DECIMAL(28,4)) AS units_sold,
             CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue,
             CAST(coalesce(cogs, 0) AS DECIMAL(28,2)) AS cogs,
             CAST(coalesce(transactions, 0) AS BIGINT) AS transactions,
             CAST(coalesce(return_records, 0) AS BIGINT) AS return_records,
             CAST(coalesce(returned_units, 0) AS DECIMAL(28,4)) AS returned_units
      FROM dim_product p LEFT JOIN s USING (product_no))
SELECT product_no, product_category, main_supplier, stores_selling, first_sale_date, last_sale_date,
       sales_records, units_sold, revenue, cogs, {_PROFIT_SQL}, transactions, return_records, returned_units
FROM j
"""

SQL_STORE_PERFORMANCE = f"""
WITH {CTE_STAR},
s AS (SELECT store_id, CAST(count(DISTINCT product_no) AS BIGINT) AS products_sold,
             min(transaction_date) AS first_sale_date, max(transaction_date) AS last_sale_date, {_MEASURES_SQL}
      FROM sales_fact GROUP BY store_id),
j AS (SELECT d.store_id, d.store_type, CAST(coalesce(products_sold, 0) AS BIGINT) AS products_sold,
             first_sale_date, last_sale_date, CAST(coalesce(sales_records, 0) AS BIGINT) AS sales_records,
             CAST(coalesce(units_sold, 0) AS DECIMAL(28,4)) AS units_sold,
             CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue,
             CAST(coalesce(cogs, 0) AS DECIMAL(28,2)) AS cogs,
             CAST(coalesce(transactions, 0) AS BIGINT) AS transactions,
             CAST(coalesce(return_records, 0) AS BIGINT) AS return_records,
             CAST(coalesce(returned_units, 0) AS DECIMAL(28,4)) AS returned_units
      FROM dim_store d LEFT JOIN s USING (store_id))
SELECT store_id, store_type, products_sold, first_sale_date, last_sale_date, sales_records, units_sold,
       revenue, cogs, {_PROFIT_SQL}, transactions, return_records, returned_units
FROM j
"""

_SUPPLIER_BASE_SQL = f"""
WITH {CTE_STAR},
pc AS (SELECT main_supplier AS supplier_id, count(*) AS product_count FROM dim_product
       WHERE main_supplier IS NOT NULL GROUP BY 1),
s AS (SELECT supplier_id, count(*) AS records, count(DISTINCT store_id) AS stores, sum(qty_sold) AS units,
             sum(sales_amount) AS revenue, sum(cogs) AS cogs
      FROM sales_fact WHERE supplier_id IS NOT NULL GROUP BY 1),
b AS (SELECT d.supplier_id, CAST(coalesce(pc.product_count, 0) AS BIGINT) AS product_count,
             s.records, s.stores, s.units, s.revenue, s.cogs
      FROM dim_supplier d LEFT JOIN pc USING (supplier_id) LEFT JOIN s USING (supplier_id))
"""

SQL_SUPPLIER_PERFORMANCE = _SUPPLIER_BASE_SQL + """
SELECT supplier_id, product_count, CAST(coalesce(records, 0) AS BIGINT) AS sales_records,
       CAST(coalesce(stores, 0) AS BIGINT) AS stores, CAST(coalesce(units, 0) AS DECIMAL(28,4)) AS units_sold,
       CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue, CAST(coalesce(cogs, 0) AS DECIMAL(28,2)) AS cogs,
       CAST(coalesce(revenue, 0) - coalesce(cogs, 0) AS DECIMAL(29,2)) AS gross_profit
FROM b
"""

# The fan-out is stated literally: sales joined to the supplier's products.
SQL_SUPPLIER_PERFORMANCE_FANOUT = f"""
WITH {CTE_STAR},
pc AS (SELECT main_supplier AS supplier_id, count(*) AS product_count FROM dim_product
       WHERE main_supplier IS NOT NULL GROUP BY 1),
j AS (SELECT d.supplier_id, p.product_no, f.qty_sold, f.sales_amount, f.cogs, f.store_id AS sale_store
      FROM dim_supplier d
      LEFT JOIN dim_product p ON p.main_supplier = d.supplier_id
      LEFT JOIN sales_fact f ON f.supplier_id = d.supplier_id),
g AS (SELECT supplier_id, count(sale_store) AS records, sum(qty_sold) AS units, sum(sales_amount) AS revenue,
             sum(cogs) AS cogs FROM j GROUP BY supplier_id)
SELECT g.supplier_id, CAST(coalesce(pc.product_count, 0) AS BIGINT) AS product_count,
       CAST(records AS BIGINT) AS sales_records, CAST(coalesce(units, 0) AS DECIMAL(28,4)) AS units_sold,
       CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue, CAST(coalesce(cogs, 0) AS DECIMAL(28,2)) AS cogs,
       CAST(coalesce(revenue, 0) - coalesce(cogs, 0) AS DECIMAL(29,2)) AS gross_profit
FROM g LEFT JOIN pc USING (supplier_id)
"""

CTE_POSITION = """inventory_position AS (
  SELECT x.store_id, x.product_no, ds.store_type, dp.product_category, x.start_date, x.end_date,
         x.is_open_ended, x.stock_status, x.qty_on_hand, x.stocks_selling_amount, x.cost_of_stocks,
         x.stock_unit_selling_price, x.stock_unit_cost_price
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id, product_no ORDER BY start_date DESC,
               coalesce(end_date, DATE '9999-12-31') DESC, qty_on_hand DESC NULLS LAST,
               cost_of_stocks DESC NULLS LAST, stocks_selling_amount DESC NULLS LAST,
               stock_unit_selling_price DESC NULLS LAST, stock_unit_cost_price DESC NULLS LAST,
               stock_status DESC NULLS LAST) AS rn
        FROM inventory_fact) x
  LEFT JOIN dim_store ds ON ds.store_id = x.store_id
  LEFT JOIN dim_product dp ON dp.product_no = x.product_no
  WHERE rn = 1)"""

SQL_INVENTORY_POSITION = f"""
WITH {CTE_STAR}, {CTE_POSITION}
SELECT * FROM inventory_position
"""

CTE_RISK = """last_day AS (SELECT max(transaction_date) AS d FROM sales_fact),
recent AS (SELECT store_id, product_no, sum(qty_sold) AS u, sum(sales_amount) AS r
           FROM sales_fact, last_day WHERE transaction_date >= last_day.d - INTERVAL 29 DAY GROUP BY ALL),
risk0 AS (SELECT p.*, CAST(coalesce(u, 0) AS DECIMAL(28,4)) AS units_sold_30d,
                 CAST(coalesce(r, 0) AS DECIMAL(28,2)) AS revenue_30d,
                 CAST(coalesce(u, 0) AS DOUBLE) / 30.0 AS average_daily_units_sold
          FROM inventory_position p LEFT JOIN recent USING (store_id, product_no)),
risk1 AS (SELECT *, CASE WHEN units_sold_30d > 0 THEN CAST(qty_on_hand AS DOUBLE) / average_daily_units_sold
                    END AS estimated_days_of_cover FROM risk0),
inventory_risk AS (SELECT *, CASE WHEN qty_on_hand IS NULL OR qty_on_hand <= 0 THEN 'OUT_OF_STOCK'
                     WHEN units_sold_30d <= 0 THEN 'NO_RECENT_DEMAND'
                     WHEN estimated_days_of_cover <= 7 THEN 'CRITICAL'
                     WHEN estimated_days_of_cover <= 14 THEN 'HIGH'
                     WHEN estimated_days_of_cover <= 30 THEN 'MEDIUM' ELSE 'HEALTHY' END AS inventory_risk
                   FROM risk1)"""

SQL_INVENTORY_RISK = f"""
WITH {CTE_STAR}, {CTE_POSITION}, {CTE_RISK}
SELECT store_id, product_no, qty_on_hand, units_sold_30d, revenue_30d, average_daily_units_sold,
       estimated_days_of_cover, inventory_risk FROM inventory_risk
"""

SQL_SLOW_MOVING_PRODUCTS = f"""
WITH {CTE_STAR}, {CTE_POSITION}, {CTE_RISK}
SELECT store_id, product_no, qty_on_hand, cost_of_stocks, units_sold_30d, estimated_days_of_cover,
       CASE WHEN units_sold_30d = 0 THEN 'NO_SALES_30D' WHEN units_sold_30d <= 5 THEN 'VERY_SLOW'
            ELSE 'SLOW' END AS movement_class
FROM inventory_risk WHERE qty_on_hand > 0 AND units_sold_30d <= 15
"""

CTE_ABC = """abc_rev AS (
  SELECT p.product_no, CAST(coalesce(sum(f.sales_amount), 0) AS DECIMAL(28,2)) AS revenue
  FROM dim_product p LEFT JOIN sales_fact f USING (product_no) GROUP BY p.product_no),
abc_cum AS (
  SELECT product_no, revenue,
         CAST(sum(revenue) OVER (ORDER BY revenue DESC, product_no ROWS BETWEEN UNBOUNDED PRECEDING
              AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_revenue,
         sum(revenue) OVER () AS total
  FROM abc_rev),
abc_classification AS (
  SELECT product_no, revenue, cumulative_revenue,
         CASE WHEN total = 0 THEN 0.0 ELSE CAST(cumulative_revenue AS DOUBLE) / CAST(total AS DOUBLE) END
           AS cumulative_revenue_pct,
         CASE WHEN total = 0 THEN 'C'
              WHEN CAST(cumulative_revenue AS DOUBLE) / CAST(total AS DOUBLE) <= 0.80 THEN 'A'
              WHEN CAST(cumulative_revenue AS DOUBLE) / CAST(total AS DOUBLE) <= 0.95 THEN 'B'
              ELSE 'C' END AS abc_class
  FROM abc_cum)"""

SQL_ABC_CLASSIFICATION = f"""
WITH {CTE_STAR}, {CTE_ABC}
SELECT * FROM abc_classification
"""

CTE_DEMAND_DAILY_VIEW = """demand_daily_view AS (
  SELECT transaction_date AS sales_date, store_id, product_no,
         CAST(coalesce(sum(qty_sold), 0) AS DECIMAL(28,4)) AS units_sold,
         CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(28,2)) AS revenue,
         CAST(coalesce(sum(cogs), 0) AS DECIMAL(28,2)) AS cogs,
         CAST(coalesce(sum(qty_sold) FILTER (WHERE is_return), 0) AS DECIMAL(28,4)) AS returned_units,
         CAST(coalesce(sum(number_of_transactions), 0) AS BIGINT) AS transactions
  FROM sales_fact GROUP BY ALL)"""

SQL_DEMAND_DAILY_VIEW = f"""
WITH {CTE_STAR}, {CTE_DEMAND_DAILY_VIEW}
SELECT * FROM demand_daily_view
"""

CTE_DEMAND_ROLLING_VIEW = """demand_rolling_view AS (
  SELECT sales_date, store_id, product_no, units_sold,
    CAST(sum(units_sold) OVER w7 AS DOUBLE) / count(units_sold) OVER w7 AS avg_units_7d,
    CAST(sum(units_sold) OVER w7 AS DECIMAL(38,4)) AS sum_units_7d,
    CAST(sum(revenue) OVER w7 AS DECIMAL(38,2)) AS sum_revenue_7d,
    CAST(sum(units_sold) OVER w30 AS DOUBLE) / count(units_sold) OVER w30 AS avg_units_30d,
    CAST(sum(units_sold) OVER w30 AS DECIMAL(38,4)) AS sum_units_30d,
    CAST(sum(revenue) OVER w30 AS DECIMAL(38,2)) AS sum_revenue_30d
  FROM demand_daily_view
  WINDOW w7 AS (PARTITION BY store_id, product_no ORDER BY sales_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY store_id, product_no ORDER BY sales_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))"""

SQL_DEMAND_ROLLING_VIEW = f"""
WITH {CTE_STAR}, {CTE_DEMAND_DAILY_VIEW}, {CTE_DEMAND_ROLLING_VIEW}
SELECT * FROM demand_rolling_view
"""

CTE_DEMAND_DAILY_NET = """demand_daily_net AS (
  SELECT sales_date, store_id, product_no, gross_units, returned_units,
         CAST(gross_units - returned_units AS DECIMAL(29,4)) AS net_units, gross_revenue, returned_revenue,
         CAST(gross_revenue - returned_revenue AS DECIMAL(29,2)) AS net_revenue, transactions
  FROM (SELECT transaction_date AS sales_date, store_id, product_no,
          CAST(coalesce(sum(qty_sold) FILTER (WHERE NOT coalesce(is_return, false)), 0) AS DECIMAL(28,4)) AS gross_units,
          CAST(coalesce(sum(abs(qty_sold)) FILTER (WHERE is_return), 0) AS DECIMAL(28,4)) AS returned_units,
          CAST(coalesce(sum(sales_amount) FILTER (WHERE NOT coalesce(is_return, false)), 0) AS DECIMAL(28,2)) AS gross_revenue,
          CAST(coalesce(sum(abs(sales_amount)) FILTER (WHERE is_return), 0) AS DECIMAL(28,2)) AS returned_revenue,
          CAST(coalesce(sum(number_of_transactions), 0) AS BIGINT) AS transactions
        FROM sales_fact GROUP BY ALL))"""

SQL_DEMAND_DAILY_NET = f"""
WITH {CTE_STAR}, {CTE_DEMAND_DAILY_NET}
SELECT * FROM demand_daily_net
"""
