"""Star schema: date, store, supplier and product dimensions, sales and inventory facts.

Facts keep one row per raw row (repeats stay repeated) and reference the
dimensions by their trimmed natural ids, so loading a fact needs no join at
all: the fact is a pruned, filtered scan of the raw table.  Dimensions are
small aggregates over both raw tables; surrogate keys are dense integers in
natural-id order, numbered without a single-task window
(:func:`shelfwise.operators.ordering.dense_keys`).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import OPEN_END_SENTINEL, clean_id, date_key, iso_day_of_week
from shelfwise.operators.ordering import dense_keys
from shelfwise.session import workspace
from shelfwise.sources.tables import read_inventory_raw, read_sales_raw

PRODUCT_ATTRIBUTES = ["product_description", "product_division", "product_category",
                      "product_subcategory", "product_segment"]

SALES_FACT_COLUMNS = ["date_key", "store_id", "product_no", "supplier_id", "transaction_date",
                      "sales_type", "is_return", "reason_of_return", "sales_channel", "qty_sold",
                      "sales_amount", "cogs", "number_of_transactions"]

INVENTORY_FACT_COLUMNS = ["store_id", "product_no", "supplier_id", "start_date_key", "end_date_key",
                          "start_date", "end_date", "is_open_ended", "stock_status", "sales_channel",
                          "qty_on_hand", "stocks_selling_amount", "cost_of_stocks",
                          "stock_unit_selling_price", "stock_unit_cost_price"]


# ---------------------------------------------------------------- facts

def sales_fact_from(sales_raw: DataFrame) -> DataFrame:
    """One fact row per raw sales row with a date, a store and a product."""
    return (sales_raw
            .select(clean_id("store").alias("store_id"), clean_id("product_no").alias("product_no"),
                    clean_id("supplier").alias("supplier_id"), "transaction_date", "sales_type",
                    "is_return", "reason_of_return", "sales_channel", "qty_sold", "sales_amount",
                    "cogs", "number_of_transactions")
            .where(F.col("transaction_date").isNotNull() & F.col("store_id").isNotNull()
                   & F.col("product_no").isNotNull())
            .withColumn("date_key", date_key("transaction_date"))
            .select(*SALES_FACT_COLUMNS))


def inventory_fact_from(inventory_raw: DataFrame) -> DataFrame:
    """One fact row per stock interval with a start date, store and product.

    The open-end sentinel 9999-12-31 becomes a NULL end date with
    ``is_open_ended`` true; every other end date is kept as delivered, even
    one before the start (the checks report those).
    """
    is_open = F.col("end_date") == F.lit(OPEN_END_SENTINEL).cast("date")
    end = F.when(is_open, F.lit(None).cast("date")).otherwise(F.col("end_date"))
    return (inventory_raw
            .select(clean_id("store").alias("store_id"), clean_id("product_no").alias("product_no"),
                    clean_id("supplier").alias("supplier_id"), "start_date",
                    end.alias("end_date"), F.coalesce(is_open, F.lit(False)).alias("is_open_ended"),
                    "stock_status", "sales_channel", "qty_on_hand", "stocks_selling_amount",
                    "cost_of_stocks", "stock_unit_selling_price", "stock_unit_cost_price")
            .where(F.col("start_date").isNotNull() & F.col("store_id").isNotNull()
                   & F.col("product_no").isNotNull())
            .withColumn("start_date_key", date_key("start_date"))
            .withColumn("end_date_key", date_key("end_date"))
            .select(*INVENTORY_FACT_COLUMNS))


# ----------------------------------------------------------- dimensions

def date_dimension_from(sales_raw: DataFrame, inventory_raw: DataFrame) -> DataFrame:
    """Daily calendar from the first to the last date seen in either table.

    The bounds are one aggregate row; the day spine is generated from it with
    ``sequence``/``explode`` (one row per calendar day, so its size follows
    the calendar span, not the data volume).
    """
    sentinel = F.lit(OPEN_END_SENTINEL).cast("date")
    dates = (sales_raw.select(F.col("transaction_date").alias("d"))
             .unionByName(inventory_raw.select(F.col("start_date").alias("d")))
             .unionByName(inventory_raw.select(F.col("end_date").alias("d")))
             .where(F.col("d").isNotNull() & (F.col("d") != sentinel)))
    bounds = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"), F.date_format(d, "MMM").alias("month_short"),
        F.weekofyear(d).alias("week_of_year"), F.dayofmonth(d).alias("day_of_month"),
        iso_day_of_week(d).alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"))


def supplier_names_from(sales_raw: DataFrame, inventory_raw: DataFrame) -> DataFrame:
    """``supplier_id``: distinct trimmed, non-blank supplier names from both tables."""
    return (sales_raw.select(clean_id("supplier").alias("supplier_id"))
            .unionByName(inventory_raw.select(clean_id("supplier").alias("supplier_id")))
            .where(F.col("supplier_id").isNotNull()).distinct())


def supplier_dimension_from(sales_raw: DataFrame, inventory_raw: DataFrame) -> DataFrame:
    """Supplier names with their surrogate keys."""
    keyed = dense_keys(supplier_names_from(sales_raw, inventory_raw), ["supplier_id"], "supplier_key")
    return keyed.select("supplier_key", "supplier_id", F.col("supplier_id").alias("supplier_name"))


def store_attributes_from(sales_raw: DataFrame, inventory_raw: DataFrame) -> DataFrame:
    """One row per trimmed store id: largest store type seen, first and last dates.

    Raw rows are first combined by (store, type).  That leaves only dates to aggregate, which
    Spark does by hashing; a ``max`` over text would sort all raw rows.
    """
    seen = (sales_raw.select(clean_id("store").alias("store_id"), F.lit(None).cast("string").alias("store_type"),
                             F.col("transaction_date").alias("seen"))
            .unionByName(inventory_raw.select(clean_id("store").alias("store_id"),
                                              clean_id("store_type").alias("store_type"),
                                              F.col("start_date").alias("seen")))
            .where(F.col("store_id").isNotNull()))
    combined = seen.groupBy("store_id", "store_type").agg(F.min("seen").alias("first"), F.max("seen").alias("last"))
    return combined.groupBy("store_id").agg(
        F.max("store_type").alias("store_type"), F.min("first").alias("first_seen_date"),
        F.max("last").alias("last_seen_date"))


def store_dimension_from(sales_raw: DataFrame, inventory_raw: DataFrame) -> DataFrame:
    """Store attributes with their surrogate keys."""
    keyed = dense_keys(store_attributes_from(sales_raw, inventory_raw), ["store_id"], "store_key")
    return keyed.select("store_key", "store_id", "store_type", "first_seen_date", "last_seen_date")


def product_attributes_from(sales_raw: DataFrame, inventory_raw: DataFrame) -> DataFrame:
    """One row per trimmed product number with consolidated attributes.

    Each attribute is the largest trimmed non-blank value over both tables;
    the main supplier is the supplier on most of the product's rows (ties to
    the smallest name).  Raw rows are read once and combined by product,
    attributes and supplier, by hashing and before the shuffle, so a product
    with a huge number of rows arrives as a few; the rest works on those.
    """
    def side(df, seen_col):
        return df.select(clean_id("product_no").alias("product_no"),
                         *[clean_id(a).alias(a) for a in PRODUCT_ATTRIBUTES],
                         clean_id("supplier").alias("supplier_id"), F.col(seen_col).alias("seen"))

    rows = side(sales_raw, "transaction_date").unionByName(side(inventory_raw, "start_date")) \
        .where(F.col("product_no").isNotNull())
    largest = [F.max(a).alias(a) for a in PRODUCT_ATTRIBUTES]
    combined = rows.groupBy("product_no", *PRODUCT_ATTRIBUTES, "supplier_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("seen").alias("first"), F.max("seen").alias("last"))
    by_supplier = combined.groupBy("product_no", "supplier_id").agg(
        *largest, F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    # min over (-n, name) = most rows first, then the smallest name.
    vote = F.when(F.col("supplier_id").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("supplier_id").alias("s")))
    return by_supplier.groupBy("product_no").agg(
        *largest, F.min(vote)["s"].alias("main_supplier"),
        F.min("first").alias("first_seen_date"), F.max("last").alias("last_seen_date"))


def product_dimension_from(sales_raw: DataFrame, inventory_raw: DataFrame,
                           dim_supplier: DataFrame) -> DataFrame:
    """Product attributes with their surrogate keys and those of their main suppliers."""
    keyed = dense_keys(product_attributes_from(sales_raw, inventory_raw), ["product_no"], "product_key")
    return (keyed.join(dim_supplier.select("supplier_key", F.col("supplier_id").alias("main_supplier")),
                       "main_supplier", "left")
            .select("product_key", "product_no", *PRODUCT_ATTRIBUTES, "main_supplier", "supplier_key",
                    "first_seen_date", "last_seen_date"))


# ------------------------------------------------------------ the schema

class StarSchema:
    """The six star-schema tables, built lazily from the two raw tables.

    Each property is a lazy DataFrame; nothing runs until an action.  Build
    from raw rows with :meth:`from_raw`, or from a persisted refresh with
    :meth:`load`.
    """

    def __init__(self, sales_raw: DataFrame, inventory_raw: DataFrame):
        self.sales_raw = sales_raw
        self.inventory_raw = inventory_raw
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "StarSchema":
        return cls(read_sales_raw(spark, data_dir), read_inventory_raw(spark, data_dir))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._tables["dim_date"] if "dim_date" in self._tables else date_dimension_from(self.sales_raw, self.inventory_raw)

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return self._tables["dim_supplier"] if "dim_supplier" in self._tables else supplier_dimension_from(self.sales_raw, self.inventory_raw)

    @cached_property
    def dim_store(self) -> DataFrame:
        return self._tables["dim_store"] if "dim_store" in self._tables else store_dimension_from(self.sales_raw, self.inventory_raw)

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._tables["dim_product"] if "dim_product" in self._tables else product_dimension_from(
            self.sales_raw, self.inventory_raw, self.dim_supplier)

    # Attributes by natural id, for jobs that have no use for the surrogate keys: numbering a
    # dimension stores it and runs several jobs.  Loaded dimensions are taken as they are.

    @cached_property
    def supplier_names(self) -> DataFrame:
        return self._tables["dim_supplier"] if "dim_supplier" in self._tables else supplier_names_from(self.sales_raw, self.inventory_raw)

    @cached_property
    def store_attributes(self) -> DataFrame:
        return self._tables["dim_store"] if "dim_store" in self._tables else store_attributes_from(self.sales_raw, self.inventory_raw)

    @cached_property
    def product_attributes(self) -> DataFrame:
        return self._tables["dim_product"] if "dim_product" in self._tables else product_attributes_from(self.sales_raw, self.inventory_raw)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._tables["fact_sales"] if "fact_sales" in self._tables else sales_fact_from(self.sales_raw)

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return self._tables["fact_inventory"] if "fact_inventory" in self._tables else inventory_fact_from(self.inventory_raw)

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_date": self.dim_date, "dim_store": self.dim_store,
                "dim_supplier": self.dim_supplier, "dim_product": self.dim_product,
                "fact_sales": self.fact_sales, "fact_inventory": self.fact_inventory}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, sales_raw: DataFrame,
             inventory_raw: DataFrame) -> "StarSchema":
        """Star schema whose tables are read from a folder written by :func:`write_star_schema`."""
        star = cls(sales_raw, inventory_raw)
        for name in ("dim_date", "dim_store", "dim_supplier", "dim_product", "fact_sales", "fact_inventory"):
            star._tables[name] = spark.read.parquet(f"{folder}/{name}")
        return star


def write_star_schema(star: StarSchema, folder: str) -> dict[str, str]:
    """Write the six tables below ``folder``, replacing earlier contents.

    Facts get a surrogate row key (``sales_key``/``inventory_key``) from
    ``monotonically_increasing_id``: unique and positive, computed right after
    the scan with no shuffle in between, so a retried task reproduces the same
    keys.  Facts are partitioned by month of their business date, so date
    filters prune whole folders.  A load time stamp is added to facts.
    """
    loaded_at = F.current_timestamp()
    out = {}
    for name, df in star.tables().items():
        path = f"{folder}/{name}"
        writer_df = df
        if name == "fact_sales":
            writer_df = df.select((F.monotonically_increasing_id() + 1).alias("sales_key"), "*",
                                  loaded_at.alias("loaded_at"),
                                  F.date_format("transaction_date", "yyyy-MM").alias("month"))
            writer_df.write.mode("overwrite").partitionBy("month").parquet(path)
        elif name == "fact_inventory":
            writer_df = df.select((F.monotonically_increasing_id() + 1).alias("inventory_key"), "*",
                                  loaded_at.alias("loaded_at"),
                                  F.date_format("start_date", "yyyy-MM").alias("month"))
            writer_df.write.mode("overwrite").partitionBy("month").parquet(path)
        else:
            writer_df.write.mode("overwrite").parquet(path)
        out[name] = path
    return out


# -------------------------------------------------------------- queries

def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact rows: raw sales rows with a date, store and product."""
    return sales_fact_from(read_sales_raw(spark, data_dir))


def inventory_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory fact rows: stock intervals with a start date, store and product."""
    return inventory_fact_from(read_inventory_raw(spark, data_dir))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calendar dimension over all sales and stock-interval dates."""
    return StarSchema.from_dir(spark, data_dir).dim_date


def supplier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier dimension over both raw tables."""
    return StarSchema.from_dir(spark, data_dir).dim_supplier


def store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dimension with store type and first/last dates seen."""
    return StarSchema.from_dir(spark, data_dir).dim_store


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: consolidated attributes, main supplier, first/last dates."""
    return StarSchema.from_dir(spark, data_dir).dim_product.select(
        "product_key", "product_no", *PRODUCT_ATTRIBUTES, "main_supplier",
        "first_seen_date", "last_seen_date")


def star_schema_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the six star-schema tables; returns each table's row count.

    Tables are written below the shared work folder (replacing earlier
    contents) and counted from what was written.  An orphan audit over the
    written tables runs after the load and is stored next to them.
    """
    from shelfwise.plans.core_checks import orphan_checks_from

    folder = workspace(spark, data_dir, "star")
    raw = StarSchema.from_dir(spark, data_dir)
    write_star_schema(raw, folder)
    loaded = StarSchema.load(spark, folder, raw.sales_raw, raw.inventory_raw)
    orphan_checks_from(loaded).write.mode("overwrite").parquet(f"{folder}/_orphan_audit")
    counts = None
    for name, df in loaded.tables().items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def load_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Star schema of the last refresh for ``data_dir`` (refreshing it first if absent)."""
    from shelfwise.session import parquet_exists

    folder = workspace(spark, data_dir, "star")
    raw = StarSchema.from_dir(spark, data_dir)
    if not all(parquet_exists(spark, f"{folder}/{n}") for n in
               ("dim_date", "dim_store", "dim_supplier", "dim_product", "fact_sales", "fact_inventory")):
        write_star_schema(raw, folder)
    return StarSchema.load(spark, folder, raw.sales_raw, raw.inventory_raw)


# ------------------------------------------------- reference SQL (DuckDB)
# Reference SQL over the raw tables, used by the tests as an independent
# statement of each result.  Fragments are common table expressions.

SQL_SALES_FACT = """
SELECT CAST(strftime(transaction_date, '%Y%m%d') AS INTEGER) AS date_key,
       nullif(trim(store), '') AS store_id, nullif(trim(product_no), '') AS product_no,
       nullif(trim(supplier), '') AS supplier_id, transaction_date, sales_type, is_return,
       reason_of_return, sales_channel, qty_sold, sales_amount, cogs, number_of_transactions
FROM sales_raw
WHERE transaction_date IS NOT NULL AND nullif(trim(store), '') IS NOT NULL
  AND nullif(trim(product_no), '') IS NOT NULL
"""

SQL_INVENTORY_FACT = """
SELECT nullif(trim(store), '') AS store_id, nullif(trim(product_no), '') AS product_no,
       nullif(trim(supplier), '') AS supplier_id,
       CAST(strftime(start_date, '%Y%m%d') AS INTEGER) AS start_date_key,
       CASE WHEN end_date = DATE '9999-12-31' THEN NULL
            ELSE CAST(strftime(end_date, '%Y%m%d') AS INTEGER) END AS end_date_key,
       start_date,
       CASE WHEN end_date = DATE '9999-12-31' THEN NULL ELSE end_date END AS end_date,
       coalesce(end_date = DATE '9999-12-31', false) AS is_open_ended,
       stock_status, sales_channel, qty_on_hand, stocks_selling_amount, cost_of_stocks,
       stock_unit_selling_price, stock_unit_cost_price
FROM inventory_raw
WHERE start_date IS NOT NULL AND nullif(trim(store), '') IS NOT NULL
  AND nullif(trim(product_no), '') IS NOT NULL
"""

SQL_DATE_DIMENSION = """
WITH d AS (
  SELECT transaction_date AS d FROM sales_raw
  UNION ALL SELECT start_date FROM inventory_raw
  UNION ALL SELECT end_date FROM inventory_raw),
b AS (SELECT min(d) AS lo, max(d) AS hi FROM d WHERE d IS NOT NULL AND d <> DATE '9999-12-31'),
s AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date
      FROM b WHERE lo IS NOT NULL)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month_number, monthname(full_date) AS month_name,
       strftime(full_date, '%b') AS month_short, CAST(weekofyear(full_date) AS INTEGER) AS week_of_year,
       CAST(day(full_date) AS INTEGER) AS day_of_month, CAST(isodow(full_date) AS INTEGER) AS day_of_week,
       dayname(full_date) AS day_name, isodow(full_date) IN (6, 7) AS is_weekend
FROM s
"""

SQL_SUPPLIER_DIMENSION = """
WITH ids AS (
  SELECT nullif(trim(supplier), '') AS supplier_id FROM sales_raw
  UNION SELECT nullif(trim(supplier), '') FROM inventory_raw)
SELECT CAST(row_number() OVER (ORDER BY supplier_id) AS BIGINT) AS supplier_key,
       supplier_id, supplier_id AS supplier_name
FROM ids WHERE supplier_id IS NOT NULL
"""

SQL_STORE_DIMENSION = """
WITH seen AS (
  SELECT nullif(trim(store), '') AS store_id, CAST(NULL AS VARCHAR) AS store_type, transaction_date AS seen
  FROM sales_raw
  UNION ALL
  SELECT nullif(trim(store), ''), nullif(trim(store_type), ''), start_date FROM inventory_raw),
g AS (SELECT store_id, max(store_type) AS store_type, min(seen) AS first_seen_date,
             max(seen) AS last_seen_date
      FROM seen WHERE store_id IS NOT NULL GROUP BY store_id)
SELECT CAST(row_number() OVER (ORDER BY store_id) AS BIGINT) AS store_key, store_id, store_type,
       first_seen_date, last_seen_date
FROM g
"""

SQL_PRODUCT_DIMENSION = """
WITH r AS (
  SELECT nullif(trim(product_no), '') AS product_no,
         nullif(trim(product_description), '') AS product_description,
         nullif(trim(product_division), '') AS product_division,
         nullif(trim(product_category), '') AS product_category,
         nullif(trim(product_subcategory), '') AS product_subcategory,
         nullif(trim(product_segment), '') AS product_segment,
         nullif(trim(supplier), '') AS supplier_id, transaction_date AS seen
  FROM sales_raw
  UNION ALL
  SELECT nullif(trim(product_no), ''), nullif(trim(product_description), ''),
         nullif(trim(product_division), ''), nullif(trim(product_category), ''),
         nullif(trim(product_subcategory), ''), nullif(trim(product_segment), ''),
         nullif(trim(supplier), ''), start_date
  FROM inventory_raw),
a AS (SELECT product_no, max(product_description) AS product_description,
             max(product_division) AS product_division, max(product_category) AS product_category,
             max(product_subcategory) AS product_subcategory, max(product_segment) AS product_segment,
             min(seen) AS first_seen_date, max(seen) AS last_seen_date
      FROM r WHERE product_no IS NOT NULL GROUP BY product_no),
v AS (SELECT product_no, supplier_id, count(*) AS n FROM r
      WHERE product_no IS NOT NULL AND supplier_id IS NOT NULL GROUP BY ALL),
m AS (SELECT product_no, supplier_id AS main_supplier FROM (
        SELECT *, row_number() OVER (PARTITION BY product_no ORDER BY n DESC, supplier_id) AS rn FROM v)
      WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY a.product_no) AS BIGINT) AS product_key, a.product_no,
       product_description, product_division, product_category, product_subcategory, product_segment,
       main_supplier, first_seen_date, last_seen_date
FROM a LEFT JOIN m USING (product_no)
"""

# Common table expressions for SQL built on the star schema.
CTE_SALES_FACT = f"sales_fact AS ({SQL_SALES_FACT})"
CTE_INVENTORY_FACT = f"inventory_fact AS ({SQL_INVENTORY_FACT})"
CTE_DIM_SUPPLIER = f"dim_supplier AS ({SQL_SUPPLIER_DIMENSION})"
CTE_DIM_STORE = f"dim_store AS ({SQL_STORE_DIMENSION})"
CTE_DIM_PRODUCT = f"dim_product AS ({SQL_PRODUCT_DIMENSION})"
CTE_DIM_DATE = f"dim_date AS ({SQL_DATE_DIMENSION})"
CTE_STAR = ",\n".join([CTE_SALES_FACT, CTE_INVENTORY_FACT, CTE_DIM_SUPPLIER, CTE_DIM_STORE,
                       CTE_DIM_PRODUCT, CTE_DIM_DATE])
