import pytest

from shelfwise.plans import profiling, quality
from tests.conftest import assert_matches_sql

CASES = [
    (profiling.staging_row_counts, profiling.SQL_STAGING_ROW_COUNTS),
    (profiling.staging_validation_summary, profiling.SQL_STAGING_VALIDATION_SUMMARY),
    (profiling.dataset_overview, profiling.SQL_DATASET_OVERVIEW),
    (profiling.column_null_profile, profiling.SQL_COLUMN_NULL_PROFILE),
    (profiling.date_range_profile, profiling.SQL_DATE_RANGE_PROFILE),
    (profiling.interval_status_counts, profiling.SQL_INTERVAL_STATUS_COUNTS),
    (profiling.duplicate_row_profile, profiling.SQL_DUPLICATE_ROW_PROFILE),
    (profiling.quantity_sign_profile, profiling.SQL_QUANTITY_SIGN_PROFILE),
    (profiling.return_totals, profiling.SQL_RETURN_TOTALS),
    (profiling.return_reason_consistency, profiling.SQL_RETURN_REASON_CONSISTENCY),
    (profiling.unit_price_anomalies, profiling.SQL_UNIT_PRICE_ANOMALIES),
    (profiling.negative_amount_counts, profiling.SQL_NEGATIVE_AMOUNT_COUNTS),
    (profiling.valuation_mismatch_rows, profiling.SQL_VALUATION_MISMATCH_ROWS),
    (profiling.numeric_summary, profiling.SQL_NUMERIC_SUMMARY),
    (profiling.quantity_histogram, profiling.SQL_QUANTITY_HISTOGRAM),
    (profiling.records_by_date, profiling.SQL_RECORDS_BY_DATE),
    (profiling.records_by_store, profiling.SQL_RECORDS_BY_STORE),
    (profiling.product_structure, profiling.SQL_PRODUCT_STRUCTURE),
    (profiling.top_categories, profiling.SQL_TOP_CATEGORIES),
    (profiling.value_distribution, profiling.SQL_VALUE_DISTRIBUTION),
    (profiling.store_product_coverage, profiling.SQL_STORE_PRODUCT_COVERAGE),
    (profiling.dimension_coverage, profiling.SQL_DIMENSION_COVERAGE),
    (quality.repeated_sale_keys_top50, quality.SQL_REPEATED_SALE_KEYS_TOP50),
    (quality.repeated_business_keys, quality.SQL_REPEATED_BUSINESS_KEYS),
    (quality.missing_sales_dates, quality.SQL_MISSING_SALES_DATES),
    (quality.stock_interval_gaps, quality.SQL_STOCK_INTERVAL_GAPS),
    (quality.products_one_side_only, quality.SQL_PRODUCTS_ONE_SIDE_ONLY),
    (quality.product_attribute_conflicts, quality.SQL_PRODUCT_ATTRIBUTE_CONFLICTS),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profiling_query_matches_reference_sql(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_approximate_quartiles_stay_within_one_percent_of_rank(spark, odd_dir):
    import duckdb
    exact = {r.column_name: r for r in profiling.numeric_summary(spark, odd_dir).collect()}
    approx = {r.column_name: r for r in profiling.numeric_summary_approx(spark, odd_dir).collect()}
    con = duckdb.connect()
    for name, table in [(c, "sales_raw") for c in profiling.SALES_NUMERIC] + \
            [(c, "inventory_raw") for c in profiling.INVENTORY_NUMERIC]:
        vals = sorted(v for (v,) in con.execute(
            f"SELECT CAST({name} AS DOUBLE) FROM '{odd_dir}/{table}.parquet' WHERE {name} IS NOT NULL").fetchall())
        n = len(vals)
        e, a = exact[name], approx[name]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        for p, q_exact, q_approx in ((0.25, e.p25, a.p25), (0.5, e.p50, a.p50), (0.75, e.p75, a.p75)):
            import bisect
            lo, hi = bisect.bisect_left(vals, q_approx), bisect.bisect_right(vals, q_approx)
            target = (n - 1) * p
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (name, p, q_exact, q_approx)


def test_composite_jobs_write_every_section(spark, tiny_dir):
    rows = {r.section: r.row_count for r in quality.data_profiling_report(spark, tiny_dir).collect()}
    assert rows["dataset_overview"] == 2 and rows["quantity_histogram"] == 80
    rows = {r.section: r.row_count for r in quality.data_quality_assessment(spark, tiny_dir).collect()}
    assert rows["product_attribute_conflicts"] == 10
