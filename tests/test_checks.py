import pytest
from pyspark.sql import functions as F

from shelfwise.plans import core_checks, explore, star, view_checks
from tests.conftest import assert_matches_sql

CASES = [
    (core_checks.orphan_checks, core_checks.SQL_ORPHAN_CHECKS),
    (core_checks.date_continuity, core_checks.SQL_DATE_CONTINUITY),
    (core_checks.fact_grain_duplicates, core_checks.SQL_FACT_GRAIN_DUPLICATES),
    (core_checks.sales_reconciliation, core_checks.SQL_SALES_RECONCILIATION),
    (core_checks.inventory_reconciliation, core_checks.SQL_INVENTORY_RECONCILIATION),
    (core_checks.attribute_completeness, core_checks.SQL_ATTRIBUTE_COMPLETENESS),
    (core_checks.staging_to_core_rows, core_checks.SQL_STAGING_TO_CORE_ROWS),
    (core_checks.core_interval_integrity, core_checks.SQL_CORE_INTERVAL_INTEGRITY),
    (view_checks.position_quality, view_checks.SQL_POSITION_QUALITY),
    (view_checks.days_of_cover_quality, view_checks.SQL_DAYS_OF_COVER_QUALITY),
    (view_checks.slow_moving_summary, view_checks.SQL_SLOW_MOVING_SUMMARY),
    (view_checks.abc_distribution, view_checks.SQL_ABC_DISTRIBUTION),
    (view_checks.risk_rule_violations, view_checks.SQL_RISK_RULE_VIOLATIONS),
    (explore.kpi_snapshot, explore.SQL_KPI_SNAPSHOT),
    (explore.inventory_summary, explore.SQL_INVENTORY_SUMMARY),
    (explore.risk_summary, explore.SQL_RISK_SUMMARY),
    (explore.return_behaviour, explore.SQL_RETURN_BEHAVIOUR),
    (explore.demand_variability, explore.SQL_DEMAND_VARIABILITY),
    (explore.highest_risk_positions, explore.SQL_HIGHEST_RISK_POSITIONS),
    (explore.top_products_revenue, explore.SQL_TOP_PRODUCTS_REVENUE),
    (explore.top_stores_revenue, explore.SQL_TOP_STORES_REVENUE),
    (explore.category_performance, explore.SQL_CATEGORY_PERFORMANCE),
    (explore.table_sample, explore.SQL_TABLE_SAMPLE),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_reference_sql(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_refresh_writes_six_tables_and_a_clean_load_passes(spark, tiny_dir):
    counts = {r.table_name: r.row_count for r in star.star_schema_refresh(spark, tiny_dir).collect()}
    assert set(counts) == {"dim_date", "dim_store", "dim_supplier", "dim_product", "fact_sales", "fact_inventory"}
    assert counts["fact_sales"] == star.sales_fact(spark, tiny_dir).count()
    keys = core_checks.key_uniqueness(spark, tiny_dir).collect()
    assert len(keys) == 9 and all(r.excess == 0 and r.duplicate_values == 0 for r in keys)
    summary = core_checks.core_validation_summary(spark, tiny_dir).collect()
    assert [r.check_no for r in summary] == list(range(1, 13))
    assert {r.check_name: r.result for r in summary}["no_orphan_references"] == "PASS"


def test_faults_turn_checks_to_fail(spark, tiny_dir):
    s = star.StarSchema.from_dir(spark, tiny_dir)
    broken = star.StarSchema(s.sales_raw, s.inventory_raw)
    first_store = s.dim_store.orderBy("store_id").first().store_id
    broken._tables["dim_store"] = s.dim_store.where(F.col("store_id") != first_store)
    broken._tables["dim_date"] = s.dim_date.where(F.col("full_date") != s.dim_date.agg(F.min("full_date")).first()[0]
                                                  + __import__("datetime").timedelta(days=3))
    broken._tables["fact_sales"] = s.fact_sales.unionByName(s.fact_sales.limit(1))
    orphans = {r.relation: r.orphan_rows for r in core_checks.orphan_checks_from(broken).collect()}
    assert orphans["sales_store"] > 0
    assert core_checks.date_continuity_from(broken.dim_date).first().status == "FAIL"
    grain = {r.fact: r.duplicate_groups for r in core_checks.fact_grain_duplicates_from(broken).collect()}
    assert grain["fact_sales"] >= 1
    recon = {r.metric: r.status for r in core_checks.sales_reconciliation_from(broken).collect()}
    assert recon["sales_amount"] == "FAIL"


def test_view_refresh_publishes_ten_views(spark, tiny_dir):
    got = {r.view_name: r.row_count for r in view_checks.analytics_views_refresh(spark, tiny_dir).collect()}
    assert set(got) == set(view_checks.PUBLISHED_VIEWS)
    assert spark.table("daily_sales").count() == got["daily_sales"]
    summary = view_checks.analytics_validation_summary(spark, tiny_dir).collect()
    assert len(summary) == 9
    uniq = view_checks.view_uniqueness(spark, tiny_dir).collect()
    assert all(r.status == "PASS" for r in uniq)
    recon = {(r.view_name, r.metric): r.status for r in view_checks.view_reconciliation(spark, tiny_dir).collect()}
    assert recon[("daily_sales", "revenue")] == "PASS" and recon[("supplier_performance", "revenue")] == "PASS"


def test_relabelled_risk_is_caught(spark, tiny_dir):
    from shelfwise.plans.views import views_for
    risk = views_for(spark, tiny_dir).inventory_risk
    bad = risk.withColumn("inventory_risk", F.when(F.col("inventory_risk") == "OUT_OF_STOCK", "HEALTHY")
                          .otherwise(F.col("inventory_risk")))
    row = [r for r in view_checks.risk_rule_violations_from(bad).collect() if r.label == "ALL"][0]
    assert row.status == "FAIL" and row.violations > 0
