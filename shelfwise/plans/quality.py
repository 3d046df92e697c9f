"""Data-quality assessment of the raw tables.

Repeated business keys, calendar gaps, stock-interval gaps, products seen on
one side only and conflicting product attributes.  Repeated keys are found
with a grouped count (partial aggregation absorbs a hot key) and joined back
to the rows with NULL-safe equality; AQE splits a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import OPEN_END_SENTINEL, clean_id
from shelfwise.plans import profiling
from shelfwise.session import workspace
from shelfwise.sources.tables import read_inventory_raw, read_sales_raw

SALE_KEY = ["store", "product_no", "transaction_date"]


def _sale_keys(sales: DataFrame) -> DataFrame:
    return sales.select(clean_id("store").alias("store"), clean_id("product_no").alias("product_no"),
                        "transaction_date", "qty_sold", "sales_amount", "is_return")


def repeated_sale_keys_top50_from(sales: DataFrame, k: int = 50) -> DataFrame:
    g = _sale_keys(sales).groupBy(*SALE_KEY).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
    order = [F.col("row_count").desc()] + [F.col(c).asc_nulls_first() for c in SALE_KEY]
    return g.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *SALE_KEY, "row_count")


def repeated_business_keys_from(sales: DataFrame) -> DataFrame:
    rows = _sale_keys(sales)
    repeated = rows.groupBy(*SALE_KEY).agg(F.count(F.lit(1)).alias("key_count")).where("key_count > 1") \
        .select(*[F.col(c).alias(f"__k_{c}") for c in SALE_KEY], "key_count")
    cond = None
    for c in SALE_KEY:
        e = F.col(c).eqNullSafe(F.col(f"__k_{c}"))
        cond = e if cond is None else cond & e
    return rows.join(repeated, cond).select(*SALE_KEY, "key_count", "qty_sold", "sales_amount", "is_return")


def missing_sales_dates_from(sales: DataFrame) -> DataFrame:
    dates = sales.where(F.col("transaction_date").isNotNull()).select("transaction_date").distinct()
    bounds = dates.agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("missing_date"))
    return spine.join(dates, spine["missing_date"] == dates["transaction_date"], "left_anti")


def stock_interval_gaps_from(inv: DataFrame) -> DataFrame:
    """Gaps between consecutive intervals of each Store×Product (an open end makes the gap unknown)."""
    df = inv.select(clean_id("store").alias("store"), clean_id("product_no").alias("product_no"),
                    "start_date", "end_date").where(F.col("store").isNotNull() & F.col("product_no").isNotNull())
    w = Window.partitionBy("store", "product_no").orderBy(F.col("start_date").asc_nulls_first(),
                                                          F.col("end_date").asc_nulls_first())
    prev = F.lag("end_date").over(w)
    df = df.withColumn("previous_end_date", prev)
    gap = F.when(F.col("previous_end_date") != F.lit(OPEN_END_SENTINEL).cast("date"),
                 F.datediff("start_date", "previous_end_date") - 1)
    return df.withColumn("gap_days", gap.cast("int")).where(F.col("gap_days") > 0) \
        .select("store", "product_no", "previous_end_date", "start_date", "gap_days")


def products_one_side_only_from(sales: DataFrame, inv: DataFrame) -> DataFrame:
    s = sales.select(clean_id("product_no").alias("product_no")).where("product_no IS NOT NULL").distinct() \
        .withColumn("in_s", F.lit(True))
    i = inv.select(clean_id("product_no").alias("product_no")).where("product_no IS NOT NULL").distinct() \
        .withColumn("in_i", F.lit(True))
    j = s.join(i, "product_no", "full_outer").where(F.col("in_s").isNull() | F.col("in_i").isNull())
    return j.select("product_no", F.when(F.col("in_s"), "SALES_ONLY").otherwise("INVENTORY_ONLY").alias("side"))


def product_attribute_conflicts_from(sales: DataFrame, inv: DataFrame) -> DataFrame:
    attrs = profiling.PRODUCT_ATTRIBUTES

    def one(df, dataset):
        base = df.select(clean_id("product_no").alias("product_no"), *attrs).where("product_no IS NOT NULL")
        long = base.selectExpr("product_no", "stack({}, {}) as (attribute, value)".format(
            len(attrs), ", ".join(f"'{a}', {a}" for a in attrs)))
        per = long.groupBy("attribute", "product_no", "value").agg(F.lit(1).alias("x")) \
            .groupBy("attribute", "product_no").agg(F.count(F.lit(1)).alias("values"))
        g = per.where("values > 1").groupBy("attribute").agg(F.count(F.lit(1)).alias("conflicting_products"))
        names = df.sparkSession.createDataFrame([(a,) for a in attrs], "attribute string")
        return names.join(g, "attribute", "left").select(
            F.lit(dataset).alias("dataset"), "attribute",
            F.coalesce("conflicting_products", F.lit(0)).cast("bigint").alias("conflicting_products"))
    return one(sales, "sales").unionByName(one(inv, "inventory"))


# -------------------------------------------------------------- queries

def repeated_sale_keys_top50(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most repeated Store×Product×Date keys among sales rows."""
    return repeated_sale_keys_top50_from(read_sales_raw(spark, data_dir))


def repeated_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows whose Store×Product×Date key occurs more than once."""
    return repeated_business_keys_from(read_sales_raw(spark, data_dir))


def missing_sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days between the first and last sale without any sale row."""
    return missing_sales_dates_from(read_sales_raw(spark, data_dir))


def stock_interval_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between consecutive stock intervals of each Store×Product."""
    return stock_interval_gaps_from(read_inventory_raw(spark, data_dir))


def products_one_side_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products seen only in sales or only in stock intervals."""
    return products_one_side_only_from(read_sales_raw(spark, data_dir), read_inventory_raw(spark, data_dir))


def product_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with more than one distinct value per attribute, per table."""
    return product_attribute_conflicts_from(read_sales_raw(spark, data_dir), read_inventory_raw(spark, data_dir))


def _write_sections(spark, folder: str, sections: dict) -> DataFrame:
    out = None
    for name, df in sections.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        one = spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("section"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def data_profiling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiling job: writes each profiling table and returns (section, row_count)."""
    s, i = read_sales_raw(spark, data_dir), read_inventory_raw(spark, data_dir)
    sections = {
        "dataset_overview": profiling.dataset_overview_from(s, i),
        "numeric_summary": profiling.numeric_summary_from(s, i),
        "column_null_profile": profiling.column_null_profile_from(s, i),
        "duplicate_row_profile": profiling.duplicate_row_profile_from(s, i),
        "date_range_profile": profiling.date_range_profile_from(s, i),
        "records_by_date": profiling.records_by_date_from(s, i),
        "dimension_coverage": profiling.dimension_coverage_from(s, i),
        "records_by_store": profiling.records_by_store_from(s, i),
        "product_structure": profiling.product_structure_from(s),
        "top_categories": profiling.top_categories_from(s),
        "quantity_histogram": profiling.quantity_histogram_from(s, i),
        "store_product_coverage": profiling.store_product_coverage_from(s, i),
        "value_distribution": profiling.value_distribution_from(s, i),
    }
    return _write_sections(spark, workspace(spark, data_dir, "profiling"), sections)


def data_quality_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality job: writes each assessment table and returns (section, row_count)."""
    s, i = read_sales_raw(spark, data_dir), read_inventory_raw(spark, data_dir)
    sections = {
        "column_null_profile": profiling.column_null_profile_from(s, i),
        "duplicate_row_profile": profiling.duplicate_row_profile_from(s, i),
        "repeated_business_keys": repeated_business_keys_from(s),
        "quantity_sign_profile": profiling.quantity_sign_profile_from(s, i),
        "missing_sales_dates": missing_sales_dates_from(s),
        "interval_status_counts": profiling.interval_status_counts_from(i),
        "stock_interval_gaps": stock_interval_gaps_from(i),
        "store_product_coverage": profiling.store_product_coverage_from(s, i),
        "products_one_side_only": products_one_side_only_from(s, i),
        "product_attribute_conflicts": product_attribute_conflicts_from(s, i),
        "valuation_mismatch_rows": profiling.valuation_mismatch_rows_from(i),
    }
    return _write_sections(spark, workspace(spark, data_dir, "quality"), sections)


# ------------------------------------------------- reference SQL (DuckDB)

SQL_REPEATED_SALE_KEYS_TOP50 = """
WITH g AS (SELECT nullif(trim(store), '') AS store, nullif(trim(product_no), '') AS product_no, transaction_date,
                  CAST(count(*) AS BIGINT) AS row_count FROM sales_raw GROUP BY ALL HAVING count(*) > 1)
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, store NULLS FIRST, product_no NULLS FIRST,
            transaction_date NULLS FIRST) AS INTEGER) AS rank, store, product_no, transaction_date, row_count
FROM g ORDER BY rank LIMIT 50"""

SQL_REPEATED_BUSINESS_KEYS = """
WITH r AS (SELECT nullif(trim(store), '') AS store, nullif(trim(product_no), '') AS product_no, transaction_date,
                  qty_sold, sales_amount, is_return FROM sales_raw),
k AS (SELECT store, product_no, transaction_date, CAST(count(*) AS BIGINT) AS key_count FROM r GROUP BY ALL
      HAVING count(*) > 1)
SELECT r.store, r.product_no, r.transaction_date, k.key_count, r.qty_sold, r.sales_amount, r.is_return
FROM r JOIN k ON r.store IS NOT DISTINCT FROM k.store AND r.product_no IS NOT DISTINCT FROM k.product_no
             AND r.transaction_date IS NOT DISTINCT FROM k.transaction_date"""

SQL_MISSING_SALES_DATES = """
WITH b AS (SELECT min(transaction_date) AS lo, max(transaction_date) AS hi FROM sales_raw),
s AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM b WHERE lo IS NOT NULL)
SELECT missing_date FROM s WHERE missing_date NOT IN (SELECT transaction_date FROM sales_raw
                                                      WHERE transaction_date IS NOT NULL)"""

SQL_STOCK_INTERVAL_GAPS = """
WITH r AS (SELECT nullif(trim(store), '') AS store, nullif(trim(product_no), '') AS product_no, start_date, end_date
           FROM inventory_raw),
l AS (SELECT *, lag(end_date) OVER (PARTITION BY store, product_no ORDER BY start_date NULLS FIRST,
                                    end_date NULLS FIRST) AS previous_end_date
      FROM r WHERE store IS NOT NULL AND product_no IS NOT NULL),
g AS (SELECT store, product_no, previous_end_date, start_date,
             CASE WHEN previous_end_date <> DATE '9999-12-31'
                  THEN CAST(datediff('day', previous_end_date, start_date) - 1 AS INTEGER) END AS gap_days FROM l)
SELECT * FROM g WHERE gap_days > 0"""

SQL_PRODUCTS_ONE_SIDE_ONLY = """
WITH s AS (SELECT DISTINCT nullif(trim(product_no), '') AS p FROM sales_raw),
i AS (SELECT DISTINCT nullif(trim(product_no), '') AS p FROM inventory_raw)
SELECT p AS product_no, 'SALES_ONLY' AS side FROM s WHERE p IS NOT NULL AND p NOT IN (SELECT p FROM i WHERE p IS NOT NULL)
UNION ALL
SELECT p, 'INVENTORY_ONLY' FROM i WHERE p IS NOT NULL AND p NOT IN (SELECT p FROM s WHERE p IS NOT NULL)"""


def _attribute_conflicts_sql() -> str:
    parts = []
    for dataset, table in (("sales", "sales_raw"), ("inventory", "inventory_raw")):
        for a in profiling.PRODUCT_ATTRIBUTES:
            parts.append(
                f"SELECT '{dataset}' AS dataset, '{a}' AS attribute, CAST(count(*) AS BIGINT) AS conflicting_products "
                f"FROM (SELECT nullif(trim(product_no), '') AS p, count(DISTINCT {a}) + max(CASE WHEN {a} IS NULL "
                f"THEN 1 ELSE 0 END) AS n FROM {table} WHERE nullif(trim(product_no), '') IS NOT NULL GROUP BY 1) "
                f"WHERE n > 1")
    return "\nUNION ALL ".join(parts)


SQL_PRODUCT_ATTRIBUTE_CONFLICTS = _attribute_conflicts_sql()
