"""Checks of the loaded star schema: counts, keys, orphans, calendar, intervals, grain, money.

A warehouse with declared keys enforces these on write; on Spark they are
audits that run as aggregates after the load.  Reference checks group the
fact by the referenced key first (a partial aggregate), so the join against
a dimension touches one row per distinct key, not one per fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import OPEN_END_SENTINEL, date_key
from shelfwise.plans.star import INVENTORY_FACT_COLUMNS, SALES_FACT_COLUMNS, CTE_STAR, StarSchema, load_star


def _one(df: DataFrame, label_col: str, label: str, *cols) -> DataFrame:
    return df.select(F.lit(label).alias(label_col), *cols)


def orphan_checks_from(star: StarSchema) -> DataFrame:
    """Per relation: fact rows whose non-NULL reference has no dimension row, distinct and matched keys."""
    relations = [
        ("sales_date", star.fact_sales, "transaction_date", star.dim_date, "full_date"),
        ("sales_store", star.fact_sales, "store_id", star.dim_store, "store_id"),
        ("sales_product", star.fact_sales, "product_no", star.dim_product, "product_no"),
        ("sales_supplier", star.fact_sales, "supplier_id", star.dim_supplier, "supplier_id"),
        ("inventory_store", star.fact_inventory, "store_id", star.dim_store, "store_id"),
        ("inventory_product", star.fact_inventory, "product_no", star.dim_product, "product_no"),
        ("inventory_supplier", star.fact_inventory, "supplier_id", star.dim_supplier, "supplier_id"),
        ("inventory_start_date", star.fact_inventory, "start_date", star.dim_date, "full_date"),
        ("inventory_end_date", star.fact_inventory, "end_date", star.dim_date, "full_date"),
    ]
    out = None
    for name, fact, ref, dim, key in relations:
        refs = fact.where(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("__ref")).agg(
            F.count(F.lit(1)).alias("__n"))
        keys = dim.select(F.col(key).alias("__ref")).distinct().withColumn("__hit", F.lit(True))
        j = refs.join(keys, "__ref", "left")
        row = j.agg(F.coalesce(F.sum(F.when(F.col("__hit").isNull(), F.col("__n"))), F.lit(0)).alias("orphan_rows"),
                    F.count(F.lit(1)).alias("distinct_keys"), F.count_if(F.col("__hit")).alias("matched_keys"))
        row = row.select(F.lit(name).alias("relation"), F.col("orphan_rows").cast("bigint"), "distinct_keys",
                         "matched_keys")
        out = row if out is None else out.unionByName(row)
    return out


KEY_CHECKS = [("dim_date", "date_key"), ("dim_store", "store_key"), ("dim_store", "store_id"),
              ("dim_supplier", "supplier_key"), ("dim_supplier", "supplier_id"), ("dim_product", "product_key"),
              ("dim_product", "product_no"), ("fact_sales", "sales_key"), ("fact_inventory", "inventory_key")]


def key_uniqueness_from(star: StarSchema) -> DataFrame:
    tables = star.tables()
    out = None
    for table, col in KEY_CHECKS:
        g = tables[table].groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        row = g.agg((F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.col(col))).alias("excess"),
                    F.count_if(F.col("n") > 1).alias("duplicate_values"))
        row = row.select(F.lit(f"{table}.{col}").alias("checked_key"), F.col("excess").cast("bigint"),
                         "duplicate_values")
        out = row if out is None else out.unionByName(row)
    return out


def date_continuity_from(dim_date: DataFrame) -> DataFrame:
    a = dim_date.agg(F.min("full_date").alias("min_date"), F.max("full_date").alias("max_date"),
                     F.count(F.lit(1)).alias("rows"), F.count_distinct("full_date").alias("d"),
                     F.count_if(F.col("date_key") != date_key("full_date")).alias("bad_date_keys"))
    expected = F.coalesce(F.datediff("max_date", "min_date") + 1, F.lit(0)).cast("bigint")
    a = a.withColumn("expected_rows", expected).withColumn("missing_days", F.col("expected_rows") - F.col("d"))
    return a.select("min_date", "max_date", "rows", "expected_rows", "missing_days", "bad_date_keys",
                    F.when((F.col("missing_days") == 0) & (F.col("bad_date_keys") == 0), "PASS")
                    .otherwise("FAIL").alias("status"))


def _grain(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return g.agg(F.count_if(F.col("n") > 1).alias("duplicate_groups"),
                 (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).alias("surplus_rows")) \
        .select(F.lit(label).alias("fact"), "duplicate_groups", F.col("surplus_rows").cast("bigint"))


def fact_grain_duplicates_from(star: StarSchema) -> DataFrame:
    return _grain(star.fact_sales, SALES_FACT_COLUMNS, "fact_sales").unionByName(
        _grain(star.fact_inventory, INVENTORY_FACT_COLUMNS, "fact_inventory"))


def _reconcile(raw: DataFrame, fact: DataFrame, metrics: list[str]) -> DataFrame:
    r = raw.agg(*[F.sum(m).cast("decimal(28,4)").alias(m) for m in metrics])
    f = fact.agg(*[F.sum(m).cast("decimal(28,4)").alias(f"f_{m}") for m in metrics])
    both = r.crossJoin(f)
    out = None
    for m in metrics:
        diff = (F.coalesce(F.col(m), F.lit(0)) - F.coalesce(F.col(f"f_{m}"), F.lit(0))).cast("decimal(29,4)")
        row = both.select(F.lit(m).alias("metric"), F.col(m).alias("staging_total"),
                          F.col(f"f_{m}").alias("fact_total"), diff.alias("difference"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("status", F.when(F.col("difference") == 0, "PASS").otherwise("FAIL"))


def sales_reconciliation_from(star: StarSchema) -> DataFrame:
    return _reconcile(star.sales_raw, star.fact_sales, ["sales_amount", "cogs", "qty_sold"])


def inventory_reconciliation_from(star: StarSchema) -> DataFrame:
    return _reconcile(star.inventory_raw, star.fact_inventory,
                      ["qty_on_hand", "stocks_selling_amount", "cost_of_stocks"])


ATTRIBUTE_CHECKS = [("dim_product", a) for a in ("product_description", "product_division", "product_category",
                                                 "product_subcategory", "product_segment", "supplier_key")] + \
    [("dim_store", "store_type"), ("dim_supplier", "supplier_name")]


def attribute_completeness_from(star: StarSchema) -> DataFrame:
    tables = star.tables()
    out = None
    for dim in ("dim_product", "dim_store", "dim_supplier"):
        attrs = [a for d, a in ATTRIBUTE_CHECKS if d == dim]
        a = tables[dim].agg(F.count(F.lit(1)).alias("total_rows"),
                            *[F.count_if(F.col(c).isNull()).alias(c) for c in attrs])
        for c in attrs:
            row = a.select(F.lit(dim).alias("dimension"), F.lit(c).alias("attribute"), "total_rows",
                           F.col(c).alias("null_count"))
            out = row if out is None else out.unionByName(row)
    return out


def staging_to_core_rows_from(star: StarSchema) -> DataFrame:
    def one(raw, fact, label):
        return raw.agg(F.count(F.lit(1)).alias("staging_rows")).crossJoin(
            fact.agg(F.count(F.lit(1)).alias("fact_rows"))).select(
            F.lit(label).alias("dataset"), "staging_rows", "fact_rows",
            (F.col("staging_rows") - F.col("fact_rows")).alias("dropped_rows"))
    return one(star.sales_raw, star.fact_sales, "sales").unionByName(
        one(star.inventory_raw, star.fact_inventory, "inventory"))


def core_interval_integrity_from(star: StarSchema) -> DataFrame:
    fi = star.fact_inventory
    days = star.dim_date.select(F.col("full_date").alias("__d")).withColumn("__hit", F.lit(True))
    starts = fi.groupBy(F.col("start_date").alias("__d")).agg(F.count(F.lit(1)).alias("__n")) \
        .join(days, "__d", "left").agg(F.coalesce(F.sum(F.when(F.col("__hit").isNull(), F.col("__n"))), F.lit(0))
                                       .cast("bigint").alias("start_not_in_calendar"))
    ends = fi.where(F.col("end_date").isNotNull()).groupBy(F.col("end_date").alias("__d")) \
        .agg(F.count(F.lit(1)).alias("__n")).join(days, "__d", "left") \
        .agg(F.coalesce(F.sum(F.when(F.col("__hit").isNull(), F.col("__n"))), F.lit(0)).cast("bigint")
             .alias("end_not_in_calendar"))
    flags = fi.agg(F.count_if(F.col("end_date") < F.col("start_date")).alias("end_before_start"),
                   F.count_if(F.col("is_open_ended") != F.col("end_date").isNull()).alias("open_flag_mismatch"),
                   F.count_if(F.col("is_open_ended")).alias("fact_open"))
    staging = star.inventory_raw.agg(F.count_if(F.col("end_date") == F.lit(OPEN_END_SENTINEL).cast("date"))
                                     .alias("staging_open"))
    return starts.crossJoin(ends).crossJoin(flags).crossJoin(staging).select(
        "start_not_in_calendar", "end_not_in_calendar", "end_before_start", "open_flag_mismatch", "staging_open",
        "fact_open", (F.col("staging_open") - F.col("fact_open")).alias("open_difference"))


def core_validation_summary_from(star: StarSchema) -> DataFrame:
    """PASS/FAIL summary of twelve star-schema checks, in a fixed order.

    Every check is a one-row aggregate; the twelve rows are one union, so the
    whole battery is a single Spark job over the tables.
    """
    counts = None
    for name, df in star.tables().items():
        c = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
        counts = c if counts is None else counts.unionByName(c)
    fs, fi = star.fact_sales, star.fact_inventory

    def check(no, name, failing: DataFrame, col: str):
        return failing.select(F.lit(no).alias("check_no"), F.lit(name).alias("check_name"),
                              F.when(F.col(col) == 0, "PASS").otherwise("FAIL").alias("result"),
                              F.col(col).cast("string").alias("detail"))

    keys = key_uniqueness_from(star).agg((F.sum("excess") + F.sum("duplicate_values")).alias("x"))
    orphans = orphan_checks_from(star).agg(F.sum("orphan_rows").alias("x"))
    cont = date_continuity_from(star.dim_date).select((F.col("missing_days") + F.col("bad_date_keys")).alias("x"))
    ints = core_interval_integrity_from(star)
    grain = fact_grain_duplicates_from(star)
    sales_money = fs.agg((F.count_if(F.col("sales_amount").isNull()) + F.count_if(F.col("cogs").isNull())).alias("x"))
    inv_money = fi.agg((F.count_if(F.col("stock_unit_selling_price") < 0)
                        + F.count_if(F.col("stock_unit_cost_price") < 0)).alias("x"))
    recon_s = sales_reconciliation_from(star).agg(F.count_if(F.col("status") == "FAIL").alias("x"))
    recon_i = inventory_reconciliation_from(star).agg(F.count_if(F.col("status") == "FAIL").alias("x"))
    rows = [
        check(1, "tables_not_empty", counts.agg(F.count_if(F.col("n") == 0).alias("x")), "x"),
        check(2, "key_uniqueness", keys, "x"),
        check(3, "no_orphan_references", orphans, "x"),
        check(4, "date_dimension_continuous", cont, "x"),
        check(5, "intervals_in_calendar", ints.select(
            (F.col("start_not_in_calendar") + F.col("end_not_in_calendar")).alias("x")), "x"),
        check(6, "interval_end_not_before_start", ints, "end_before_start"),
        check(7, "open_flag_consistent", ints.select(
            (F.col("open_flag_mismatch") + F.abs("open_difference")).alias("x")), "x"),
        check(8, "sales_grain_unique", grain.where("fact = 'fact_sales'"), "duplicate_groups"),
        check(9, "inventory_grain_unique", grain.where("fact = 'fact_inventory'"), "duplicate_groups"),
        check(10, "sales_amounts_present", sales_money, "x"),
        check(11, "inventory_unit_prices_not_negative", inv_money, "x"),
        check(12, "staging_core_reconciled", recon_s.crossJoin(recon_i.withColumnRenamed("x", "y")).select(
            (F.col("x") + F.col("y")).alias("x")), "x"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def fact_quality_from(star: StarSchema) -> DataFrame:
    """Rows of each fact with missing references, negative or missing amounts, and stated values that are not quantity × price.

    One aggregate per fact; an amount that is NULL is neither negative nor a mismatch.
    """
    def null(*columns):
        return {f"null_{c}": F.col(c).isNull() for c in columns}

    def negative(**columns):
        return {f"negative_{name}": F.col(c) < 0 for name, c in columns.items()}

    references = {"null_store_key": F.col("store_id").isNull(), "null_product_key": F.col("product_no").isNull(),
                  "null_supplier_key": F.col("supplier_id").isNull()}
    def mismatch(value, price):
        return F.abs(F.col(value) - F.col("qty_on_hand") * F.col(price)) > F.lit("0.01").cast("decimal(3,2)")

    sales = {"total_rows": F.lit(True), **null("date_key"), **references,
             **negative(qty="qty_sold", sales_amount="sales_amount", cogs="cogs"), **null("sales_amount", "cogs")}
    stock = {"total_rows": F.lit(True), **null("start_date_key", "end_date_key"), **references,
             **negative(qty_on_hand="qty_on_hand", selling_value="stocks_selling_amount", cost_value="cost_of_stocks",
                        selling_price="stock_unit_selling_price", cost_price="stock_unit_cost_price"),
             "selling_value_mismatches": mismatch("stocks_selling_amount", "stock_unit_selling_price"),
             "cost_value_mismatches": mismatch("cost_of_stocks", "stock_unit_cost_price")}
    out = None
    for name, fact, measures in (("fact_sales", star.fact_sales, sales), ("fact_inventory", star.fact_inventory, stock)):
        counts = fact.agg(*(F.count_if(F.coalesce(c, F.lit(False))).alias(m) for m, c in measures.items()))
        rows = counts.unpivot([], list(measures), "measure", "value").select(F.lit(name).alias("fact_table"), "measure", "value")
        out = rows if out is None else out.union(rows)
    return out


# -------------------------------------------------------------- queries

def fact_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing references, negative and missing amounts, and value mismatches of both facts."""
    return fact_quality_from(StarSchema.from_dir(spark, data_dir))


def _star(spark, data_dir) -> StarSchema:
    return StarSchema.from_dir(spark, data_dir)


def orphan_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact references without a dimension row, over the refreshed star schema."""
    return orphan_checks_from(load_star(spark, data_dir))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate surrogate and natural keys in the refreshed star schema."""
    return key_uniqueness_from(load_star(spark, data_dir))


def date_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the date dimension has one row for every day in its span."""
    return date_continuity_from(_star(spark, data_dir).dim_date)


def fact_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows at the grain of each fact table."""
    return fact_grain_duplicates_from(_star(spark, data_dir))


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging versus fact totals for sales amount, cost and quantity."""
    return sales_reconciliation_from(_star(spark, data_dir))


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging versus fact totals for stock quantity and values."""
    return inventory_reconciliation_from(_star(spark, data_dir))


def attribute_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing attribute counts in the product, store and supplier dimensions."""
    return attribute_completeness_from(_star(spark, data_dir))


def staging_to_core_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dropped between staging and each fact table."""
    return staging_to_core_rows_from(_star(spark, data_dir))


def core_interval_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval checks of the inventory fact against the calendar and staging."""
    return core_interval_integrity_from(_star(spark, data_dir))


def core_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """PASS/FAIL summary of twelve star-schema checks over the refreshed star schema."""
    return core_validation_summary_from(load_star(spark, data_dir))


# ------------------------------------------------- reference SQL (DuckDB)

def _orphans_sql() -> str:
    rel = [("sales_date", "sales_fact", "transaction_date", "dim_date", "full_date"),
           ("sales_store", "sales_fact", "store_id", "dim_store", "store_id"),
           ("sales_product", "sales_fact", "product_no", "dim_product", "product_no"),
           ("sales_supplier", "sales_fact", "supplier_id", "dim_supplier", "supplier_id"),
           ("inventory_store", "inventory_fact", "store_id", "dim_store", "store_id"),
           ("inventory_product", "inventory_fact", "product_no", "dim_product", "product_no"),
           ("inventory_supplier", "inventory_fact", "supplier_id", "dim_supplier", "supplier_id"),
           ("inventory_start_date", "inventory_fact", "start_date", "dim_date", "full_date"),
           ("inventory_end_date", "inventory_fact", "end_date", "dim_date", "full_date")]
    parts = [f"""SELECT '{n}' AS relation,
      CAST((SELECT count(*) FROM {f} WHERE {r} IS NOT NULL AND {r} NOT IN (SELECT {k} FROM {d})) AS BIGINT) AS orphan_rows,
      CAST((SELECT count(DISTINCT {r}) FROM {f}) AS BIGINT) AS distinct_keys,
      CAST((SELECT count(DISTINCT {r}) FROM {f} WHERE {r} IN (SELECT {k} FROM {d})) AS BIGINT) AS matched_keys"""
             for n, f, r, d, k in rel]
    return f"WITH {CTE_STAR}\n" + "\nUNION ALL ".join(parts)


SQL_ORPHAN_CHECKS = _orphans_sql()

SQL_DATE_CONTINUITY = f"""
WITH {CTE_STAR},
a AS (SELECT min(full_date) AS min_date, max(full_date) AS max_date, count(*) AS rows, count(DISTINCT full_date) AS d,
             count(*) FILTER (WHERE date_key <> CAST(strftime(full_date, '%Y%m%d') AS INTEGER)) AS bad FROM dim_date)
SELECT min_date, max_date, CAST(rows AS BIGINT) AS rows,
       CAST(coalesce(datediff('day', min_date, max_date) + 1, 0) AS BIGINT) AS expected_rows,
       CAST(coalesce(datediff('day', min_date, max_date) + 1, 0) - d AS BIGINT) AS missing_days,
       CAST(bad AS BIGINT) AS bad_date_keys,
       CASE WHEN coalesce(datediff('day', min_date, max_date) + 1, 0) - d = 0 AND bad = 0 THEN 'PASS' ELSE 'FAIL' END
         AS status
FROM a"""

SQL_FACT_GRAIN_DUPLICATES = f"""
WITH {CTE_STAR},
s AS (SELECT count(*) AS n FROM sales_fact GROUP BY {', '.join(SALES_FACT_COLUMNS)}),
i AS (SELECT count(*) AS n FROM inventory_fact GROUP BY {', '.join(INVENTORY_FACT_COLUMNS)})
SELECT 'fact_sales' AS fact, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_groups,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS surplus_rows FROM s
UNION ALL SELECT 'fact_inventory', count(*) FILTER (WHERE n > 1), coalesce(sum(n), 0) - count(*) FROM i"""


def _reconcile_sql(raw: str, fact: str, metrics: list[str]) -> str:
    parts = []
    for m in metrics:
        st = f"(SELECT CAST(sum({m}) AS DECIMAL(28,4)) FROM {raw})"
        ft = f"(SELECT CAST(sum({m}) AS DECIMAL(28,4)) FROM {fact})"
        parts.append(f"SELECT '{m}' AS metric, {st} AS staging_total, {ft} AS fact_total, "
                     f"CAST(coalesce({st}, 0) - coalesce({ft}, 0) AS DECIMAL(29,4)) AS difference, "
                     f"CASE WHEN coalesce({st}, 0) - coalesce({ft}, 0) = 0 THEN 'PASS' ELSE 'FAIL' END AS status")
    return f"WITH {CTE_STAR}\n" + "\nUNION ALL ".join(parts)


SQL_SALES_RECONCILIATION = _reconcile_sql("sales_raw", "sales_fact", ["sales_amount", "cogs", "qty_sold"])
SQL_INVENTORY_RECONCILIATION = _reconcile_sql("inventory_raw", "inventory_fact",
                                              ["qty_on_hand", "stocks_selling_amount", "cost_of_stocks"])

SQL_ATTRIBUTE_COMPLETENESS = f"WITH {CTE_STAR},\n" + """dp AS (SELECT p.*, s.supplier_key FROM dim_product p
            LEFT JOIN dim_supplier s ON s.supplier_id = p.main_supplier)
""" + "\nUNION ALL ".join(
    [f"SELECT 'dim_product' AS dimension, '{a}' AS attribute, CAST(count(*) AS BIGINT) AS total_rows, "
     f"CAST(count(*) FILTER (WHERE {a} IS NULL) AS BIGINT) AS null_count FROM dp"
     for a in ("product_description", "product_division", "product_category", "product_subcategory",
               "product_segment", "supplier_key")]
    + ["SELECT 'dim_store', 'store_type', count(*), count(*) FILTER (WHERE store_type IS NULL) FROM dim_store",
       "SELECT 'dim_supplier', 'supplier_name', count(*), count(*) FILTER (WHERE supplier_name IS NULL) FROM dim_supplier"])

SQL_STAGING_TO_CORE_ROWS = f"""
WITH {CTE_STAR}
SELECT 'sales' AS dataset, CAST((SELECT count(*) FROM sales_raw) AS BIGINT) AS staging_rows,
       CAST((SELECT count(*) FROM sales_fact) AS BIGINT) AS fact_rows,
       CAST((SELECT count(*) FROM sales_raw) - (SELECT count(*) FROM sales_fact) AS BIGINT) AS dropped_rows
UNION ALL
SELECT 'inventory', (SELECT count(*) FROM inventory_raw), (SELECT count(*) FROM inventory_fact),
       (SELECT count(*) FROM inventory_raw) - (SELECT count(*) FROM inventory_fact)"""

SQL_CORE_INTERVAL_INTEGRITY = f"""
WITH {CTE_STAR},
a AS (SELECT count(*) FILTER (WHERE start_date NOT IN (SELECT full_date FROM dim_date)) AS s,
             count(*) FILTER (WHERE end_date IS NOT NULL AND end_date NOT IN (SELECT full_date FROM dim_date)) AS e,
             count(*) FILTER (WHERE end_date < start_date) AS b,
             count(*) FILTER (WHERE is_open_ended <> (end_date IS NULL)) AS m,
             count(*) FILTER (WHERE is_open_ended) AS fo FROM inventory_fact),
st AS (SELECT count(*) FILTER (WHERE end_date = DATE '9999-12-31') AS so FROM inventory_raw)
SELECT CAST(s AS BIGINT) AS start_not_in_calendar, CAST(e AS BIGINT) AS end_not_in_calendar,
       CAST(b AS BIGINT) AS end_before_start, CAST(m AS BIGINT) AS open_flag_mismatch,
       CAST(so AS BIGINT) AS staging_open, CAST(fo AS BIGINT) AS fact_open, CAST(so - fo AS BIGINT) AS open_difference
FROM a, st"""

_FACT_MEASURES = {
    "sales_fact": {"total_rows": "true", "null_date_key": "date_key IS NULL", "null_store_key": "store_id IS NULL",
                   "null_product_key": "product_no IS NULL", "null_supplier_key": "supplier_id IS NULL", "negative_qty": "qty_sold < 0",
                   "negative_sales_amount": "sales_amount < 0", "negative_cogs": "cogs < 0", "null_sales_amount": "sales_amount IS NULL",
                   "null_cogs": "cogs IS NULL"},
    "inventory_fact": {"total_rows": "true", "null_start_date_key": "start_date_key IS NULL", "null_end_date_key": "end_date_key IS NULL",
                       "null_store_key": "store_id IS NULL", "null_product_key": "product_no IS NULL",
                       "null_supplier_key": "supplier_id IS NULL", "negative_qty_on_hand": "qty_on_hand < 0",
                       "negative_selling_value": "stocks_selling_amount < 0", "negative_cost_value": "cost_of_stocks < 0",
                       "negative_selling_price": "stock_unit_selling_price < 0", "negative_cost_price": "stock_unit_cost_price < 0",
                       "selling_value_mismatches": "abs(stocks_selling_amount - qty_on_hand * stock_unit_selling_price) > 0.01",
                       "cost_value_mismatches": "abs(cost_of_stocks - qty_on_hand * stock_unit_cost_price) > 0.01"},
}

SQL_FACT_QUALITY_REPORT = f"WITH {CTE_STAR}\n" + "\nUNION ALL ".join(
    f"SELECT '{'fact_' + fact.removesuffix('_fact')}' AS fact_table, '{name}' AS measure, count(*) FILTER (WHERE {test}) AS value FROM {fact}"
    for fact, measures in _FACT_MEASURES.items() for name, test in measures.items())
