import pytest

from shelfwise.plans import views
from tests.conftest import assert_matches_sql

CASES = [
    (views.daily_sales, views.SQL_DAILY_SALES),
    (views.monthly_sales, views.SQL_MONTHLY_SALES),
    (views.product_performance, views.SQL_PRODUCT_PERFORMANCE),
    (views.store_performance, views.SQL_STORE_PERFORMANCE),
    (views.supplier_performance, views.SQL_SUPPLIER_PERFORMANCE),
    (views.supplier_performance_fanout, views.SQL_SUPPLIER_PERFORMANCE_FANOUT),
    (views.inventory_position, views.SQL_INVENTORY_POSITION),
    (views.inventory_risk, views.SQL_INVENTORY_RISK),
    (views.slow_moving_products, views.SQL_SLOW_MOVING_PRODUCTS),
    (views.abc_classification, views.SQL_ABC_CLASSIFICATION),
    (views.demand_daily_view, views.SQL_DEMAND_DAILY_VIEW),
    (views.demand_rolling_view, views.SQL_DEMAND_ROLLING_VIEW),
    (views.demand_daily_net, views.SQL_DEMAND_DAILY_NET),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_view_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_abc_boundaries_are_inclusive(spark):
    from pyspark.sql import functions as F
    pair_day = spark.createDataFrame(
        [("P1", 80), ("P2", 15), ("P3", 5), ("P4", 0)], "product_no string, r int"
    ).select("product_no", F.col("r").cast("decimal(28,2)").alias("revenue"))
    dim = pair_day.select("product_no")
    got = {r.product_no: r.abc_class for r in views.abc_classification_from(pair_day, dim).collect()}
    assert got == {"P1": "A", "P2": "B", "P3": "C", "P4": "C"}


def test_abc_running_total_is_exact_across_many_slices(spark):
    from pyspark.sql import functions as F
    from shelfwise.operators.ordering import global_running
    df = spark.range(0, 5000).select(F.format_string("P%05d", "id").alias("k"),
                                     ((F.col("id") * 7919) % 1000).cast("decimal(28,2)").alias("v"))
    got = global_running(df, [F.col("v").desc(), F.col("k")], value="v", index_col="i",
                         running_col="c", partitions=16).orderBy("i").collect()
    rows = sorted(df.collect(), key=lambda r: (-r.v, r.k))
    running = 0
    for i, (g, r) in enumerate(zip(got, rows), start=1):
        running += r.v
        assert (g.i, g.k, g.c) == (i, r.k, running)
