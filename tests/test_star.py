import pytest
from pyspark.sql import functions as F

from shelfwise.plans import star
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_facts_and_dimensions_match_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(star.sales_fact(spark, d), d, star.SQL_SALES_FACT)
    assert_matches_sql(star.inventory_fact(spark, d), d, star.SQL_INVENTORY_FACT)
    assert_matches_sql(star.date_dimension(spark, d), d, star.SQL_DATE_DIMENSION)
    assert_matches_sql(star.supplier_dimension(spark, d), d, star.SQL_SUPPLIER_DIMENSION)
    assert_matches_sql(star.store_dimension(spark, d), d, star.SQL_STORE_DIMENSION)
    assert_matches_sql(star.product_dimension(spark, d), d, star.SQL_PRODUCT_DIMENSION)


def test_main_supplier_ties_go_to_smallest_name(spark):
    sales = spark.createDataFrame(
        [("P1", "Zeta"), ("P1", "Alpha"), ("P1", " Alpha "), ("P1", "Zeta"), ("P2", "  "), ("P2", None)],
        "product_no string, supplier string")
    sales = sales.select(F.lit("2025-01-01").cast("date").alias("transaction_date"), "product_no",
                         F.lit("S1").alias("store"), "supplier",
                         *[F.lit(None).cast("string").alias(a) for a in star.PRODUCT_ATTRIBUTES])
    inv = sales.select(F.col("transaction_date").alias("start_date"), "product_no", "store", "supplier",
                       F.lit(None).cast("string").alias("store_type"),
                       *[F.lit(None).cast("string").alias(a) for a in star.PRODUCT_ATTRIBUTES]).limit(0)
    sup = star.supplier_dimension_from(sales, inv)
    prod = {r.product_no: r.main_supplier for r in star.product_dimension_from(sales, inv, sup).collect()}
    assert prod == {"P1": "Alpha", "P2": None}


def test_surrogate_keys_are_dense_and_follow_natural_order(spark, odd_dir):
    dim = star.product_dimension(spark, odd_dir).orderBy("product_no").collect()
    assert [r.product_key for r in dim] == list(range(1, len(dim) + 1))


def test_attributes_without_keys_equal_the_numbered_dimensions(spark, odd_dir):
    schema = star.StarSchema.from_dir(spark, odd_dir)
    for plain, numbered in [(schema.supplier_names, schema.dim_supplier), (schema.store_attributes, schema.dim_store),
                            (schema.product_attributes, schema.dim_product)]:
        same = numbered.select(plain.columns)
        assert plain.count() > 0 and plain.exceptAll(same).isEmpty() and same.exceptAll(plain).isEmpty()


def test_attributes_combine_raw_rows_by_hashing(spark, tiny_dir):
    """A sort of all raw rows would come before the first aggregate, so none may stand below it."""
    schema = star.StarSchema.from_dir(spark, tiny_dir)
    for plain in (schema.store_attributes, schema.product_attributes):
        plan = plain._jdf.queryExecution().sparkPlan().toString().splitlines()
        assert "HashAggregate" in [line for line in plan if "Aggregate" in line][-1]
