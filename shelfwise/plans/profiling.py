"""Profiling and staging checks over the raw sales rows and stock intervals.

Each check is one aggregation pass over a raw table (many ``count_if``
columns in one ``agg``), reshaped into rows with ``stack`` where the result
is a list of named figures.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import OPEN_END_SENTINEL, clean_id
from shelfwise.operators.quantiles import exact_quantiles
from shelfwise.sources.tables import (INVENTORY_RAW_SCHEMA, SALES_RAW_SCHEMA, read_inventory_raw,
                                      read_sales_raw)

SALES_NUMERIC = ["qty_sold", "sales_amount", "cogs", "number_of_transactions"]
INVENTORY_NUMERIC = ["qty_on_hand", "stocks_selling_amount", "cost_of_stocks", "stock_unit_selling_price",
                     "stock_unit_cost_price"]
SALES_CATEGORICAL = ["sales_type", "reason_of_return", "sales_channel"]
INVENTORY_CATEGORICAL = ["stock_status", "store_type", "sales_channel"]
PRODUCT_ATTRIBUTES = ["product_description", "product_division", "product_category", "product_subcategory",
                      "product_segment"]
HISTOGRAM_BINS = 40


def _sentinel():
    return F.lit(OPEN_END_SENTINEL).cast("date")


def _raw(spark, data_dir):
    return read_sales_raw(spark, data_dir), read_inventory_raw(spark, data_dir)


def _stack(df: DataFrame, items: list[tuple[str, str]], names: tuple[str, str]) -> DataFrame:
    """Unpivot one-row aggregates: ``items`` are (label, column) pairs."""
    expr = "stack({}, {}) as ({}, {})".format(
        len(items), ", ".join(f"'{label}', `{col}`" for label, col in items), *names)
    return df.selectExpr(expr)


# ------------------------------------------------------------ staging checks

def staging_row_counts_from(sales: DataFrame, inv: DataFrame) -> DataFrame:
    return (sales.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("sales_raw").alias("table_name"), "row_count")
            .unionByName(inv.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit("inventory_raw").alias("table_name"), "row_count")))


def staging_validation_summary_from(sales: DataFrame, inv: DataFrame) -> DataFrame:
    """Seven named staging checks, each value as decimal text."""
    no_reason = F.col("reason_of_return").isNull() | (F.trim("reason_of_return") == "")
    s = sales.agg(F.count(F.lit(1)).alias("sales_rows"),
                  F.count_if(F.col("qty_sold") < 0).alias("negative_qty_sales"),
                  F.count_if(F.col("is_return") & no_reason).alias("returns_without_reason"))
    mismatch = F.abs(F.col("stocks_selling_amount") - F.col("qty_on_hand") * F.col("stock_unit_selling_price")) > 0.01
    i = inv.agg(F.count(F.lit(1)).alias("inventory_rows"),
                F.count_if(F.col("end_date") == _sentinel()).alias("open_ended_intervals"),
                F.count_if(F.col("end_date") < F.col("start_date")).alias("intervals_end_before_start"),
                F.count_if(mismatch).alias("stock_valuation_mismatch"))
    names = ["sales_rows", "inventory_rows", "open_ended_intervals", "intervals_end_before_start",
             "negative_qty_sales", "returns_without_reason", "stock_valuation_mismatch"]
    both = s.crossJoin(i).select(*[F.col(n).cast("string").alias(n) for n in names])
    return _stack(both, [(n, n) for n in names], ("check_name", "check_value"))


def dataset_overview_from(sales: DataFrame, inv: DataFrame) -> DataFrame:
    return (sales.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit("sales").alias("dataset"), "rows", F.lit(len(sales.columns)).alias("columns"))
            .unionByName(inv.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit("inventory").alias("dataset"), "rows", F.lit(len(inv.columns)).alias("columns"))))


def column_null_profile_from(sales: DataFrame, inv: DataFrame) -> DataFrame:
    """NULL count and share per column of both raw tables, most missing first."""
    def one(df, dataset):
        a = df.agg(F.count(F.lit(1)).alias("__rows"),
                   *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = _stack(a.select(*[F.col(c) for c in df.columns], "__rows"),
                      [(c, c) for c in df.columns], ("column_name", "missing_count"))
        return long.crossJoin(a.select("__rows")).select(
            F.lit(dataset).alias("dataset"), "column_name", F.col("missing_count").cast("bigint"),
            F.when(F.col("__rows") > 0, F.lit(100.0) * F.col("missing_count") / F.col("__rows"))
            .otherwise(F.lit(0.0)).alias("missing_pct"))
    both = one(sales, "sales").unionByName(one(inv, "inventory"))
    # One row per column of the two tables: the ranking window is tiny.
    rank = F.row_number().over(Window.orderBy(F.col("missing_count").desc(), "dataset", "column_name"))
    return both.withColumn("rank", rank.cast("int"))


def date_range_profile_from(sales: DataFrame, inv: DataFrame) -> DataFrame:
    def one(df, col):
        return df.agg(F.lit(col).alias("date_column"), F.min(col).alias("min_date"), F.max(col).alias("max_date"),
                      F.count_distinct(col).alias("distinct_dates"),
                      F.count_if(F.col(col).isNull()).alias("null_dates"))
    return one(sales, "transaction_date").unionByName(one(inv, "start_date")).unionByName(one(inv, "end_date"))


def interval_status_counts_from(inv: DataFrame) -> DataFrame:
    s, e = F.col("start_date"), F.col("end_date")
    return inv.agg(F.count(F.lit(1)).alias("total_rows"),
                   F.count_if(e == _sentinel()).alias("open_ended"),
                   F.count_if(e == s).alias("same_day"),
                   F.count_if(e < s).alias("end_before_start"),
                   F.count_if((e > s) & (e != _sentinel())).alias("valid_closed"))


def duplicate_row_profile_from(sales: DataFrame, inv: DataFrame) -> DataFrame:
    """Exact duplicate rows: duplicated groups and surplus rows per table.

    One grouped count over all columns (NULLs group together, text compared
    exactly); repeated rows are combined map-side before the shuffle.
    """
    def one(df, dataset):
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        a = groups.agg(F.count_if(F.col("n") > 1).alias("duplicate_groups"),
                       F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count(F.lit(1)).alias("distinct_rows"))
        return a.select(F.lit(dataset).alias("dataset"), "duplicate_groups",
                        (F.col("total") - F.col("distinct_rows")).alias("surplus_rows"),
                        F.when(F.col("total") > 0, F.lit(100.0) * (F.col("total") - F.col("distinct_rows"))
                               / F.col("total")).otherwise(F.lit(0.0)).alias("surplus_pct"))
    return one(sales, "sales").unionByName(one(inv, "inventory"))


def quantity_sign_profile_from(sales: DataFrame, inv: DataFrame) -> DataFrame:
    def one(df, col):
        c = F.col(col)
        return df.agg(F.lit(col).alias("measure"), F.count_if(c < 0).alias("negative"),
                      F.count_if(c == 0).alias("zero"), F.count_if(c > 0).alias("positive"),
                      F.count_if(c.isNull()).alias("missing"))
    return one(sales, "qty_sold").unionByName(one(inv, "qty_on_hand"))


def return_totals_from(sales: DataFrame) -> DataFrame:
    g = sales.groupBy("is_return").agg(F.count(F.lit(1)).alias("rows"),
                                       F.sum("qty_sold").cast("decimal(28,4)").alias("qty_total"),
                                       F.sum("sales_amount").cast("decimal(28,2)").alias("amount_total"))
    return g.orderBy(F.col("is_return").asc_nulls_last())


def return_reason_consistency_from(sales: DataFrame) -> DataFrame:
    present = F.col("reason_of_return").isNotNull() & (F.trim("reason_of_return") != "")
    return sales.agg(F.count_if(F.col("is_return")).alias("returns_total"),
                     F.count_if(F.col("is_return") & ~present).alias("returns_without_reason"),
                     F.count_if((F.col("is_return") == F.lit(False)) & present).alias("non_returns_with_reason"))


def unit_price_anomalies_from(inv: DataFrame) -> DataFrame:
    sp, cp = F.col("stock_unit_selling_price"), F.col("stock_unit_cost_price")
    return inv.agg(F.count_if(sp < 0).alias("negative_selling_price"), F.count_if(sp == 0).alias("zero_selling_price"),
                   F.count_if(cp < 0).alias("negative_cost_price"), F.count_if(cp == 0).alias("zero_cost_price"))


def negative_amount_counts_from(sales: DataFrame) -> DataFrame:
    return sales.agg(F.count_if(F.col("sales_amount") < 0).alias("negative_sales_amount"),
                     F.count_if(F.col("cogs") < 0).alias("negative_cogs"),
                     F.count_if(F.col("sales_amount").isNull()).alias("null_sales_amount"),
                     F.count_if(F.col("cogs").isNull()).alias("null_cogs"))


def valuation_mismatch_rows_from(inv: DataFrame) -> DataFrame:
    """Stock intervals whose stated amounts differ from quantity × unit price by more than a cent."""
    sd = (F.col("stocks_selling_amount") - F.col("qty_on_hand") * F.col("stock_unit_selling_price")) \
        .cast("decimal(38,6)")
    cd = (F.col("cost_of_stocks") - F.col("qty_on_hand") * F.col("stock_unit_cost_price")).cast("decimal(38,6)")
    df = inv.select(clean_id("store").alias("store"), clean_id("product_no").alias("product_no"), "start_date",
                    "end_date", sd.alias("selling_diff"), cd.alias("cost_diff"))
    s_bad = F.coalesce(F.abs("selling_diff") > 0.01, F.lit(False))
    c_bad = F.coalesce(F.abs("cost_diff") > 0.01, F.lit(False))
    kind = F.when(s_bad & c_bad, "BOTH").when(s_bad, "SELLING").when(c_bad, "COST")
    return df.withColumn("mismatch_kind", kind).where(F.col("mismatch_kind").isNotNull())


# ------------------------------------------------------------ profiling

def _numeric_long(sales: DataFrame, inv: DataFrame) -> DataFrame:
    def one(df, cols):
        return _stack(df.select(*[F.col(c).cast("double").alias(c) for c in cols]), [(c, c) for c in cols],
                      ("column_name", "value"))
    return one(sales, SALES_NUMERIC).unionByName(one(inv, INVENTORY_NUMERIC))


def _moments(long: DataFrame) -> DataFrame:
    return long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def numeric_summary_from(sales: DataFrame, inv: DataFrame) -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear interpolation), max per numeric column."""
    long = _numeric_long(sales, inv)
    q = exact_quantiles(long, [0.25, 0.5, 0.75])
    wide = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(name)
          for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    names = long.sparkSession.createDataFrame([(c,) for c in SALES_NUMERIC + INVENTORY_NUMERIC], "column_name string")
    return names.join(_moments(long), "column_name", "left").join(wide, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min",
        "p25", "p50", "p75", "max")


def numeric_summary_approx_from(sales: DataFrame, inv: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`numeric_summary_from` with quartiles from ``percentile_approx`` (one pass, bounded memory)."""
    long = _numeric_long(sales, inv)
    g = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.max("value").alias("max"))
    names = long.sparkSession.createDataFrame([(c,) for c in SALES_NUMERIC + INVENTORY_NUMERIC], "column_name string")
    return names.join(g, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")


def quantity_histogram_from(sales: DataFrame, inv: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of each quantity, clipped to its 1st–99th percentile range."""
    long = _stack(sales.select(F.col("qty_sold").cast("double").alias("v")), [("qty_sold", "v")],
                  ("measure", "value")).unionByName(
        _stack(inv.select(F.col("qty_on_hand").cast("double").alias("v")), [("qty_on_hand", "v")],
               ("measure", "value")))
    q = exact_quantiles(long, [0.01, 0.99], key="measure")
    bounds = q.groupBy("measure").agg(F.max(F.when(F.col("p") == 0.01, F.col("q"))).alias("lo"),
                                      F.max(F.when(F.col("p") == 0.99, F.col("q"))).alias("hi"))
    # One row per measure: broadcast is bounded.
    v = long.where(F.col("value").isNotNull()).join(F.broadcast(bounds), "measure")
    clipped = F.least(F.greatest(F.col("value"), F.col("lo")), F.col("hi"))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((clipped - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))) + 1, F.lit(bins)))
    counts = v.groupBy("measure", b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("row_count"))
    grid = bounds.crossJoin(long.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")))
    width = F.col("hi") - F.col("lo")
    return grid.join(counts, ["measure", "bin"], "left").select(
        "measure", "bin", (F.col("lo") + width * (F.col("bin") - 1) / bins).alias("bin_low"),
        (F.col("lo") + width * F.col("bin") / bins).alias("bin_high"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def records_by_date_from(sales: DataFrame, inv: DataFrame) -> DataFrame:
    return (sales.groupBy(F.col("transaction_date").alias("record_date")).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit("sales").alias("dataset"), "record_date", "row_count")
            .unionByName(inv.groupBy(F.col("start_date").alias("record_date")).agg(
                F.count(F.lit(1)).alias("row_count")).select(F.lit("inventory").alias("dataset"), "record_date",
                                                              "row_count")))


def records_by_store_from(sales: DataFrame, inv: DataFrame) -> DataFrame:
    def one(df, dataset):
        return df.groupBy(clean_id("store").alias("store")).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(dataset).alias("dataset"), "store", "row_count")
    both = one(sales, "sales").unionByName(one(inv, "inventory"))
    # One row per store: the window partition per dataset is bounded by the store count.
    w = Window.partitionBy("dataset").orderBy(F.col("row_count").desc(), F.col("store").asc_nulls_first())
    return both.withColumn("rank", F.row_number().over(w).cast("int"))


def product_structure_from(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product_division", "product_category", "product_subcategory", "product_segment").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(clean_id("product_no")).alias("product_count"))


def top_categories_from(sales: DataFrame, k: int = 15) -> DataFrame:
    g = sales.groupBy("product_category").agg(F.count(F.lit(1)).alias("row_count"))
    order = [F.col("row_count").desc(), F.col("product_category").asc_nulls_first()]
    return g.orderBy(*order).limit(k).select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                                             "product_category", "row_count")


def value_distribution_from(sales: DataFrame, inv: DataFrame) -> DataFrame:
    def one(df, dataset, cols):
        long = _stack(df.select(*cols), [(c, c) for c in cols], ("column_name", "value"))
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
        total = df.agg(F.count(F.lit(1)).alias("__rows"))
        return counts.crossJoin(total).select(
            F.lit(dataset).alias("dataset"), "column_name", "value", "row_count",
            (F.lit(100.0) * F.col("row_count") / F.col("__rows")).alias("share_pct"))
    both = one(sales, "sales", SALES_CATEGORICAL).unionByName(one(inv, "inventory", INVENTORY_CATEGORICAL))
    w = Window.partitionBy("dataset", "column_name").orderBy(F.col("row_count").desc(), F.col("value").asc_nulls_first())
    return both.withColumn("rank", F.row_number().over(w).cast("int"))


def store_product_coverage_from(sales: DataFrame, inv: DataFrame) -> DataFrame:
    def pairs(df):
        return df.select(clean_id("store").alias("s"), clean_id("product_no").alias("p")) \
            .where(F.col("s").isNotNull() & F.col("p").isNotNull()).distinct()
    a = pairs(sales).withColumn("in_sales", F.lit(True))
    b = pairs(inv).withColumn("in_inv", F.lit(True))
    j = a.join(b, ["s", "p"], "full_outer")
    cov = F.when(F.col("in_sales") & F.col("in_inv"), "Both").when(F.col("in_sales"), "Sales Only") \
        .otherwise("Inventory Only")
    g = j.groupBy(cov.alias("coverage")).agg(F.count(F.lit(1)).alias("pairs"))
    total = g.agg(F.sum("pairs").alias("__t"))
    return g.crossJoin(total).select("coverage", "pairs",
                                     (F.lit(100.0) * F.col("pairs") / F.col("__t")).alias("share_pct"))


def dimension_coverage_from(sales: DataFrame, inv: DataFrame) -> DataFrame:
    dims = [("store", "store"), ("product", "product_no"), ("supplier", "supplier"), ("sales_channel", "sales_channel")]

    def one(df, dataset):
        a = df.agg(*[F.count_distinct(clean_id(c)).alias(d) for d, c in dims])
        return _stack(a, [(d, d) for d, _ in dims], ("dimension", "distinct_values")) \
            .select(F.lit(dataset).alias("dataset"), "dimension", "distinct_values")
    return one(sales, "sales").unionByName(one(inv, "inventory"))


# -------------------------------------------------------------- queries

def staging_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw input table."""
    return staging_row_counts_from(*_raw(spark, data_dir))


def staging_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven named staging checks as text values."""
    return staging_validation_summary_from(*_raw(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each raw table."""
    return dataset_overview_from(*_raw(spark, data_dir))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share per raw column, most missing first."""
    return column_null_profile_from(*_raw(spark, data_dir))


def date_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """First/last date, distinct dates and NULL dates per raw date column."""
    return date_range_profile_from(*_raw(spark, data_dir))


def interval_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-ended, one-day, reversed and valid closed stock intervals."""
    return interval_status_counts_from(read_inventory_raw(spark, data_dir))


def duplicate_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate groups and surplus rows per raw table."""
    return duplicate_row_profile_from(*_raw(spark, data_dir))


def quantity_sign_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative, zero, positive and missing quantities."""
    return quantity_sign_profile_from(*_raw(spark, data_dir))


def return_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales totals split by the return flag."""
    return return_totals_from(read_sales_raw(spark, data_dir))


def return_reason_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns without a reason and non-returns with one."""
    return return_reason_consistency_from(read_sales_raw(spark, data_dir))


def unit_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-positive unit selling and cost prices in stock intervals."""
    return unit_price_anomalies_from(read_inventory_raw(spark, data_dir))


def negative_amount_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative and missing sales amounts and costs."""
    return negative_amount_counts_from(read_sales_raw(spark, data_dir))


def valuation_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock intervals whose amounts differ from quantity × price by more than a cent."""
    return valuation_mismatch_rows_from(read_inventory_raw(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics with exact quartiles for every numeric raw column."""
    return numeric_summary_from(*_raw(spark, data_dir))


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics with approximate quartiles, for whole-table runs at scale."""
    return numeric_summary_approx_from(*_raw(spark, data_dir))


def quantity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """40-bin histograms of sold quantity and stock on hand, clipped to 1st–99th percentiles."""
    return quantity_histogram_from(*_raw(spark, data_dir))


def records_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per transaction date and per interval start date."""
    return records_by_date_from(*_raw(spark, data_dir))


def records_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per store in each table, busiest first."""
    return records_by_store_from(*_raw(spark, data_dir))


def product_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product hierarchy combinations in sales with row and product counts."""
    return product_structure_from(read_sales_raw(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 categories with the most sales rows."""
    return top_categories_from(read_sales_raw(spark, data_dir))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts with shares for categorical raw columns, NULL included."""
    return value_distribution_from(*_raw(spark, data_dir))


def store_product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store×Product pairs in sales only, stock only or both."""
    return store_product_coverage_from(*_raw(spark, data_dir))


def dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stores, products, suppliers and channels per raw table."""
    return dimension_coverage_from(*_raw(spark, data_dir))


# ------------------------------------------------- reference SQL (DuckDB)

SQL_STAGING_ROW_COUNTS = """
SELECT 'sales_raw' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sales_raw
UNION ALL SELECT 'inventory_raw', CAST(count(*) AS BIGINT) FROM inventory_raw"""

SQL_STAGING_VALIDATION_SUMMARY = """
WITH s AS (SELECT count(*) AS sales_rows, count(*) FILTER (WHERE qty_sold < 0) AS negative_qty_sales,
                  count(*) FILTER (WHERE is_return AND (reason_of_return IS NULL OR trim(reason_of_return) = ''))
                    AS returns_without_reason FROM sales_raw),
i AS (SELECT count(*) AS inventory_rows, count(*) FILTER (WHERE end_date = DATE '9999-12-31') AS open_ended_intervals,
             count(*) FILTER (WHERE end_date < start_date) AS intervals_end_before_start,
             count(*) FILTER (WHERE abs(stocks_selling_amount - qty_on_hand * stock_unit_selling_price) > 0.01)
               AS stock_valuation_mismatch FROM inventory_raw)
SELECT 'sales_rows' AS check_name, CAST(sales_rows AS VARCHAR) AS check_value FROM s
UNION ALL SELECT 'inventory_rows', CAST(inventory_rows AS VARCHAR) FROM i
UNION ALL SELECT 'open_ended_intervals', CAST(open_ended_intervals AS VARCHAR) FROM i
UNION ALL SELECT 'intervals_end_before_start', CAST(intervals_end_before_start AS VARCHAR) FROM i
UNION ALL SELECT 'negative_qty_sales', CAST(negative_qty_sales AS VARCHAR) FROM s
UNION ALL SELECT 'returns_without_reason', CAST(returns_without_reason AS VARCHAR) FROM s
UNION ALL SELECT 'stock_valuation_mismatch', CAST(stock_valuation_mismatch AS VARCHAR) FROM i"""

SQL_DATASET_OVERVIEW = """
SELECT 'sales' AS dataset, CAST(count(*) AS BIGINT) AS rows, 17 AS columns FROM sales_raw
UNION ALL SELECT 'inventory', CAST(count(*) AS BIGINT), 18 FROM inventory_raw"""


def _null_profile_sql() -> str:
    parts = []
    for dataset, table, schema in (("sales", "sales_raw", SALES_RAW_SCHEMA),
                                   ("inventory", "inventory_raw", INVENTORY_RAW_SCHEMA)):
        for f in schema.fields:
            parts.append(f"SELECT '{dataset}' AS dataset, '{f.name}' AS column_name, "
                         f"CAST(count(*) FILTER (WHERE {f.name} IS NULL) AS BIGINT) AS missing_count, "
                         f"CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {f.name} IS NULL) / count(*) "
                         f"ELSE 0.0 END AS missing_pct FROM {table}")
    return ("WITH p AS (" + "\nUNION ALL ".join(parts) + ")\nSELECT *, CAST(row_number() OVER "
            "(ORDER BY missing_count DESC, dataset, column_name) AS INTEGER) AS rank FROM p")


SQL_COLUMN_NULL_PROFILE = _null_profile_sql()

SQL_DATE_RANGE_PROFILE = """
SELECT 'transaction_date' AS date_column, min(transaction_date) AS min_date, max(transaction_date) AS max_date,
       CAST(count(DISTINCT transaction_date) AS BIGINT) AS distinct_dates,
       CAST(count(*) FILTER (WHERE transaction_date IS NULL) AS BIGINT) AS null_dates FROM sales_raw
UNION ALL SELECT 'start_date', min(start_date), max(start_date), count(DISTINCT start_date),
       count(*) FILTER (WHERE start_date IS NULL) FROM inventory_raw
UNION ALL SELECT 'end_date', min(end_date), max(end_date), count(DISTINCT end_date),
       count(*) FILTER (WHERE end_date IS NULL) FROM inventory_raw"""

SQL_INTERVAL_STATUS_COUNTS = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE end_date = DATE '9999-12-31') AS BIGINT) AS open_ended,
       CAST(count(*) FILTER (WHERE end_date = start_date) AS BIGINT) AS same_day,
       CAST(count(*) FILTER (WHERE end_date < start_date) AS BIGINT) AS end_before_start,
       CAST(count(*) FILTER (WHERE end_date > start_date AND end_date <> DATE '9999-12-31') AS BIGINT) AS valid_closed
FROM inventory_raw"""

SQL_DUPLICATE_ROW_PROFILE = """
WITH s AS (SELECT count(*) AS n FROM sales_raw GROUP BY ALL),
i AS (SELECT count(*) AS n FROM inventory_raw GROUP BY ALL),
a AS (SELECT 'sales' AS dataset, count(*) FILTER (WHERE n > 1) AS g, sum(n) AS t, count(*) AS d FROM s
      UNION ALL SELECT 'inventory', count(*) FILTER (WHERE n > 1), sum(n), count(*) FROM i)
SELECT dataset, CAST(g AS BIGINT) AS duplicate_groups, CAST(coalesce(t, 0) - d AS BIGINT) AS surplus_rows,
       CASE WHEN coalesce(t, 0) > 0 THEN 100.0 * (t - d) / t ELSE 0.0 END AS surplus_pct FROM a"""
SQL_DUPLICATE_ROW_PROFILE = SQL_DUPLICATE_ROW_PROFILE.replace(
    "SELECT count(*) AS n FROM sales_raw GROUP BY ALL",
    "SELECT count(*) AS n FROM sales_raw GROUP BY " + ", ".join(f.name for f in SALES_RAW_SCHEMA.fields)).replace(
    "SELECT count(*) AS n FROM inventory_raw GROUP BY ALL",
    "SELECT count(*) AS n FROM inventory_raw GROUP BY " + ", ".join(f.name for f in INVENTORY_RAW_SCHEMA.fields))

SQL_QUANTITY_SIGN_PROFILE = """
SELECT 'qty_sold' AS measure, CAST(count(*) FILTER (WHERE qty_sold < 0) AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE qty_sold = 0) AS BIGINT) AS zero,
       CAST(count(*) FILTER (WHERE qty_sold > 0) AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE qty_sold IS NULL) AS BIGINT) AS missing FROM sales_raw
UNION ALL SELECT 'qty_on_hand', count(*) FILTER (WHERE qty_on_hand < 0), count(*) FILTER (WHERE qty_on_hand = 0),
       count(*) FILTER (WHERE qty_on_hand > 0), count(*) FILTER (WHERE qty_on_hand IS NULL) FROM inventory_raw"""

SQL_RETURN_TOTALS = """
SELECT is_return, CAST(count(*) AS BIGINT) AS rows, CAST(sum(qty_sold) AS DECIMAL(28,4)) AS qty_total,
       CAST(sum(sales_amount) AS DECIMAL(28,2)) AS amount_total
FROM sales_raw GROUP BY is_return ORDER BY is_return NULLS LAST"""

SQL_RETURN_REASON_CONSISTENCY = """
SELECT CAST(count(*) FILTER (WHERE is_return) AS BIGINT) AS returns_total,
       CAST(count(*) FILTER (WHERE is_return AND (reason_of_return IS NULL OR trim(reason_of_return) = ''))
            AS BIGINT) AS returns_without_reason,
       CAST(count(*) FILTER (WHERE is_return = false AND reason_of_return IS NOT NULL AND trim(reason_of_return) <> '')
            AS BIGINT) AS non_returns_with_reason
FROM sales_raw"""

SQL_UNIT_PRICE_ANOMALIES = """
SELECT CAST(count(*) FILTER (WHERE stock_unit_selling_price < 0) AS BIGINT) AS negative_selling_price,
       CAST(count(*) FILTER (WHERE stock_unit_selling_price = 0) AS BIGINT) AS zero_selling_price,
       CAST(count(*) FILTER (WHERE stock_unit_cost_price < 0) AS BIGINT) AS negative_cost_price,
       CAST(count(*) FILTER (WHERE stock_unit_cost_price = 0) AS BIGINT) AS zero_cost_price
FROM inventory_raw"""

SQL_NEGATIVE_AMOUNT_COUNTS = """
SELECT CAST(count(*) FILTER (WHERE sales_amount < 0) AS BIGINT) AS negative_sales_amount,
       CAST(count(*) FILTER (WHERE cogs < 0) AS BIGINT) AS negative_cogs,
       CAST(count(*) FILTER (WHERE sales_amount IS NULL) AS BIGINT) AS null_sales_amount,
       CAST(count(*) FILTER (WHERE cogs IS NULL) AS BIGINT) AS null_cogs
FROM sales_raw"""

SQL_VALUATION_MISMATCH_ROWS = """
WITH d AS (SELECT nullif(trim(store), '') AS store, nullif(trim(product_no), '') AS product_no, start_date, end_date,
                  CAST(stocks_selling_amount - qty_on_hand * stock_unit_selling_price AS DECIMAL(38,6)) AS selling_diff,
                  CAST(cost_of_stocks - qty_on_hand * stock_unit_cost_price AS DECIMAL(38,6)) AS cost_diff
           FROM inventory_raw),
k AS (SELECT *, coalesce(abs(selling_diff) > 0.01, false) AS sb, coalesce(abs(cost_diff) > 0.01, false) AS cb FROM d)
SELECT store, product_no, start_date, end_date, selling_diff, cost_diff,
       CASE WHEN sb AND cb THEN 'BOTH' WHEN sb THEN 'SELLING' ELSE 'COST' END AS mismatch_kind
FROM k WHERE sb OR cb"""

_NUMERIC_LONG_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM sales_raw" for c in SALES_NUMERIC]
    + [f"SELECT '{c}', CAST({c} AS DOUBLE) FROM inventory_raw" for c in INVENTORY_NUMERIC])

SQL_NUMERIC_SUMMARY = f"""
WITH l AS ({_NUMERIC_LONG_SQL})
SELECT column_name, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM l GROUP BY column_name"""

SQL_QUANTITY_HISTOGRAM = """
WITH l AS (SELECT 'qty_sold' AS measure, CAST(qty_sold AS DOUBLE) AS value FROM sales_raw WHERE qty_sold IS NOT NULL
           UNION ALL SELECT 'qty_on_hand', CAST(qty_on_hand AS DOUBLE) FROM inventory_raw WHERE qty_on_hand IS NOT NULL),
b AS (SELECT measure, quantile_cont(value, 0.01) AS lo, quantile_cont(value, 0.99) AS hi FROM l GROUP BY measure),
c AS (SELECT l.measure, CASE WHEN hi = lo THEN 1
             ELSE least(CAST(floor((least(greatest(value, lo), hi) - lo) * 40 / (hi - lo)) AS BIGINT) + 1, 40) END AS bin,
             count(*) AS n
      FROM l JOIN b USING (measure) GROUP BY ALL),
g AS (SELECT measure, lo, hi, CAST(x.bin AS INTEGER) AS bin FROM b, range(1, 41) x(bin))
SELECT g.measure, g.bin, lo + (hi - lo) * (g.bin - 1) / 40 AS bin_low, lo + (hi - lo) * g.bin / 40 AS bin_high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM g LEFT JOIN c ON c.measure = g.measure AND c.bin = g.bin"""

SQL_RECORDS_BY_DATE = """
SELECT 'sales' AS dataset, transaction_date AS record_date, CAST(count(*) AS BIGINT) AS row_count
FROM sales_raw GROUP BY transaction_date
UNION ALL SELECT 'inventory', start_date, count(*) FROM inventory_raw GROUP BY start_date"""

SQL_RECORDS_BY_STORE = """
WITH g AS (SELECT 'sales' AS dataset, nullif(trim(store), '') AS store, CAST(count(*) AS BIGINT) AS row_count
           FROM sales_raw GROUP BY 2
           UNION ALL SELECT 'inventory', nullif(trim(store), ''), count(*) FROM inventory_raw GROUP BY 2)
SELECT *, CAST(row_number() OVER (PARTITION BY dataset ORDER BY row_count DESC, store NULLS FIRST) AS INTEGER) AS rank
FROM g"""

SQL_PRODUCT_STRUCTURE = """
SELECT product_division, product_category, product_subcategory, product_segment, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT nullif(trim(product_no), '')) AS BIGINT) AS product_count
FROM sales_raw GROUP BY ALL"""

SQL_TOP_CATEGORIES = """
WITH g AS (SELECT product_category, CAST(count(*) AS BIGINT) AS row_count FROM sales_raw GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, product_category NULLS FIRST) AS INTEGER) AS rank,
       product_category, row_count FROM g ORDER BY rank LIMIT 15"""


def _value_distribution_sql() -> str:
    parts = [f"SELECT 'sales' AS dataset, '{c}' AS column_name, {c} AS value, (SELECT count(*) FROM sales_raw) AS t "
             f"FROM sales_raw" for c in SALES_CATEGORICAL]
    parts += [f"SELECT 'inventory', '{c}', {c}, (SELECT count(*) FROM inventory_raw) FROM inventory_raw"
              for c in INVENTORY_CATEGORICAL]
    return ("WITH l AS (" + " UNION ALL ".join(parts) + "),\n"
            "g AS (SELECT dataset, column_name, value, CAST(count(*) AS BIGINT) AS row_count, "
            "100.0 * count(*) / max(t) AS share_pct FROM l GROUP BY ALL)\n"
            "SELECT *, CAST(row_number() OVER (PARTITION BY dataset, column_name ORDER BY row_count DESC, "
            "value NULLS FIRST) AS INTEGER) AS rank FROM g")


SQL_VALUE_DISTRIBUTION = _value_distribution_sql()

SQL_STORE_PRODUCT_COVERAGE = """
WITH a AS (SELECT DISTINCT nullif(trim(store), '') AS s, nullif(trim(product_no), '') AS p FROM sales_raw),
b AS (SELECT DISTINCT nullif(trim(store), '') AS s, nullif(trim(product_no), '') AS p FROM inventory_raw),
j AS (SELECT a.s AS as_, b.s AS bs FROM (SELECT * FROM a WHERE s IS NOT NULL AND p IS NOT NULL) a
      FULL OUTER JOIN (SELECT * FROM b WHERE s IS NOT NULL AND p IS NOT NULL) b ON a.s = b.s AND a.p = b.p),
g AS (SELECT CASE WHEN as_ IS NOT NULL AND bs IS NOT NULL THEN 'Both' WHEN as_ IS NOT NULL THEN 'Sales Only'
                  ELSE 'Inventory Only' END AS coverage, CAST(count(*) AS BIGINT) AS pairs FROM j GROUP BY 1)
SELECT coverage, pairs, 100.0 * pairs / sum(pairs) OVER () AS share_pct FROM g"""

SQL_DIMENSION_COVERAGE = """
WITH s AS (SELECT count(DISTINCT nullif(trim(store), '')) AS st, count(DISTINCT nullif(trim(product_no), '')) AS pr,
                  count(DISTINCT nullif(trim(supplier), '')) AS su, count(DISTINCT nullif(trim(sales_channel), '')) AS ch
           FROM sales_raw),
i AS (SELECT count(DISTINCT nullif(trim(store), '')) AS st, count(DISTINCT nullif(trim(product_no), '')) AS pr,
             count(DISTINCT nullif(trim(supplier), '')) AS su, count(DISTINCT nullif(trim(sales_channel), '')) AS ch
      FROM inventory_raw)
SELECT 'sales' AS dataset, 'store' AS dimension, CAST(st AS BIGINT) AS distinct_values FROM s
UNION ALL SELECT 'sales', 'product', pr FROM s UNION ALL SELECT 'sales', 'supplier', su FROM s
UNION ALL SELECT 'sales', 'sales_channel', ch FROM s UNION ALL SELECT 'inventory', 'store', st FROM i
UNION ALL SELECT 'inventory', 'product', pr FROM i UNION ALL SELECT 'inventory', 'supplier', su FROM i
UNION ALL SELECT 'inventory', 'sales_channel', ch FROM i"""
