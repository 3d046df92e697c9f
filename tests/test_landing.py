"""Landing ingest: compared with a brute-force line parser, and replayed as a multi-batch stream."""

import csv
import datetime as dt
import os
import re
import tempfile
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfwise.sources import landing
from shelfwise.streaming import landing_stream
from shelfwise.sources.tables import FEED_LINES_SCHEMA

THOUSANDS = re.compile(r"^[-+]?\d{1,3}(,\d{3})+(\.\d+)?$")


def _num(v, places):
    t = (v or "").strip()
    if not t:
        return None
    if THOUSANDS.match(t):
        t = t.replace(",", "")
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    return d.quantize(Decimal(1).scaleb(-places)) if places is not None else int(d) if d == int(d) else None


def _date(v, formats):
    t = (v or "").strip()
    for fmt, pat in formats:
        if re.fullmatch(pat, t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                pass
    return None


ISO = ("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}")
DMY = ("%d/%m/%Y", r"\d{2}/\d{2}/\d{4}")


def brute_force(lines, kind):
    prefix = landing.SALES_PREFIX if kind == "sales" else landing.STOCK_PREFIX
    cols = landing.SALES_COLUMNS if kind == "sales" else landing.STOCK_COLUMNS
    first = {}
    for f, n, r, line in lines:
        if f.startswith(prefix):
            first[f] = min(first.get(f, r), r)
    files = defaultdict(dict)
    for f, n, r, line in lines:
        if f in first and r == first[f]:
            files[f][n] = line
    good, bad = {}, {}
    for f, ls in files.items():
        header = [h.replace('"', "").strip().lower() for h in ls[1].rstrip("\r").split(",")]
        pos = {c: next((header.index(a) for a in aliases if a in header), None) for c, aliases in cols.items()}
        for n, line in ls.items():
            if n == 1:
                continue
            text = line[:-1] if line.endswith("\r") else line
            if text.strip() == "":
                bad[(f, n)] = "empty"
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                bad[(f, n)] = "field_count"
                continue
            raw = {c: (fields[p] if p is not None else None) for c, p in pos.items()}
            txt = {c: ((v or "").strip() or None) for c, v in raw.items()}
            if kind == "sales":
                row = dict(transaction_date=_date(raw["transaction_date"], [ISO, DMY]), store=txt["store"],
                           product_no=txt["product_no"], supplier=txt["supplier"], sales_type=txt["sales_type"],
                           is_return={"TRUE": True, "Y": True, "FALSE": False, "N": False}.get(
                               (txt["is_return"] or "").upper()),
                           reason_of_return=txt["reason_of_return"], sales_channel=txt["sales_channel"],
                           qty_sold=_num(raw["qty_sold"], 4), sales_amount=_num(raw["sales_amount"], 2),
                           cogs=_num(raw["cogs"], 2), number_of_transactions=_num(raw["number_of_transactions"], None))
                if row["transaction_date"] is None:
                    bad[(f, n)] = "bad_date"
                elif row["qty_sold"] is None or row["sales_amount"] is None:
                    bad[(f, n)] = "bad_number"
                else:
                    good[(f, n)] = row
            else:
                row = dict(start_date=_date(raw["start_date"], [ISO]), end_date=_date(raw["end_date"], [ISO]),
                           stock_status=txt["stock_status"], store=txt["store"], store_type=txt["store_type"],
                           product_no=txt["product_no"], supplier=txt["supplier"],
                           qty_on_hand=_num(raw["qty_on_hand"], 4),
                           stocks_selling_amount=_num(raw["stocks_selling_amount"], 2),
                           cost_of_stocks=_num(raw["cost_of_stocks"], 2),
                           stock_unit_selling_price=_num(raw["stock_unit_selling_price"], 2),
                           stock_unit_cost_price=_num(raw["stock_unit_cost_price"], 2))
                if row["start_date"] is None or row["end_date"] is None:
                    bad[(f, n)] = "bad_date"
                elif row["qty_on_hand"] is None:
                    bad[(f, n)] = "bad_number"
                else:
                    good[(f, n)] = row
    return good, bad


def _feed(path):
    return duckdb.connect().execute(
        f"SELECT feed_file, line_no, received_at, line FROM '{path}/feed_lines.parquet'").fetchall()


def _made_up_lines():
    # Invented feed lines for the test: two header layouts, a re-delivery, quoted commas and broken rows.
    t0, t1 = dt.datetime(2026, 6, 1, 6, 0), dt.datetime(2026, 6, 1, 9, 0)
    a = "landing/sales/2026/05/31/a.csv"
    b = "landing/sales/2026/05/31/b.csv"
    s = "landing/stock/2026/05/31/s.csv"
    hdr_a = "Transaction Date,Store,Product No,Supplier,Sales Type,Is Return,Reason of Return,Sales Channel," \
            "Qty Sold,Sales Amount,Cogs,Number of Transactions"
    hdr_b = "Date,Store,Product,Supplier,Category,Sales Channel,Sales Type,Is Return,Reason of Return,Qty Sold," \
            "Sales Amount,Cogs,Number of Transactions"
    hdr_s = "Start Date,End Date,Stock Status,Store,Store Type,Product No,Supplier,Qty on hand," \
            "Stocks Selling Amount,Cost of Stocks,Stock Unit Selling Price,Stock Unit Cost Price"
    rows = [
        (a, 1, t0, hdr_a),
        (a, 2, t0, '2026-05-31, S1 ,SKU-1,"Acme, Ltd",REGULAR,FALSE,,IN-STORE,2,"1,234.50",3.10,1\r'),
        (a, 3, t0, "2026-02-30,S1,SKU-1,Acme,REGULAR,FALSE,,IN-STORE,2,4.00,3.10,1"),
        (a, 4, t0, "2026-05-31,S1,SKU-1,Acme,REGULAR,TRUE,DAMAGED,IN-STORE,n/a,4.00,3.10,"),
        (a, 5, t0, "   "),
        (a, 6, t0, "2026-05-31,S1,SKU-1"),
        (a, 7, t0, '2026-05-31,S2,SKU-2,,REGULAR,TRUE,,ONLINE,"1,5",#VALUE!,1.00,1'),
        (a, 8, t0, "2026-05-31,S2,SKU-2,,REGULAR,TRUE,,ONLINE,-1,-4.00,#VALUE!,2"),
        (a, 1, t1, hdr_a),
        (a, 2, t1, "2026-05-31,S9,SKU-9,Acme,REGULAR,FALSE,,IN-STORE,99,99.00,1.00,1"),
        (b, 1, t0, hdr_b),
        (b, 2, t0, "31/05/2026,S3,SKU-3,Beta,FOOD,IN-STORE,PROMOTION,Y,,1,2.50,1.00,1"),
        (b, 3, t0, "N/A,S3,SKU-3,Beta,FOOD,IN-STORE,PROMOTION,N,,1,2.50,1.00,1"),
        (s, 1, t0, hdr_s),
        (s, 2, t0, "2026-05-01,9999-12-31, in stock ,S1,HYPERMARKET,SKU-1,Acme,5,45.50,26.50,9.10,5.30"),
        (s, 3, t0, "2026-05-01,9999-12-31,IN STOCK,S1,HYPERMARKET,SKU-1,Acme,NaN,45.50,26.50,9.10,5.30"),
        (s, 4, t0, "2026-05-01,2026-13-01,IN STOCK,S1,HYPERMARKET,SKU-1,Acme,5,45.50,26.50,9.10,5.30"),
    ]
    return rows


def _check(spark, lines, kind):
    df = spark.createDataFrame(lines, FEED_LINES_SCHEMA)
    parse = landing.parse_sales_lines if kind == "sales" else landing.parse_stock_lines
    output = landing.SALES_OUTPUT if kind == "sales" else landing.STOCK_OUTPUT
    parsed = parse(df)
    got_good = {(r.feed_file, r.line_no): r.asDict() for r in landing.good_rows(parsed, output).collect()}
    got_bad = {(r.feed_file, r.line_no): r.reason for r in landing.quarantine_rows(parsed).collect()}
    want_good, want_bad = brute_force(lines, kind)
    assert got_bad == want_bad
    assert set(got_good) == set(want_good)
    for k, row in want_good.items():
        for c, v in row.items():
            assert got_good[k][c] == v, (k, c, got_good[k][c], v)
    return got_good, got_bad


@pytest.mark.parametrize("kind", ["sales", "stock"])
def test_parser_matches_brute_force_on_made_up_lines(spark, kind):
    good, bad = _check(spark, _made_up_lines(), kind)
    if kind == "sales":
        assert good[("landing/sales/2026/05/31/a.csv", 2)]["sales_amount"] == Decimal("1234.50")
        assert ("landing/sales/2026/05/31/a.csv", 2) in good and len([k for k in good if k[0].endswith("a.csv")]) == 2
        assert bad[("landing/sales/2026/05/31/a.csv", 7)] == "bad_number"


def test_lines_with_very_many_quotes_and_fields(spark):
    """Made-up lines: one field of 50,000 quotes, 50,000 quoted fields, and a quote that is never closed."""
    name, at = "landing/sales/2026/05/31/q.csv", dt.datetime(2026, 6, 1)
    header = "Date,Store,Product,Supplier,Qty Sold,Sales Amount"
    lines = [(name, 1, at, header), (name, 2, at, "2026-05-31,S1,P1,\"" + '""' * 25_000 + "\",1,2.00"),
             (name, 3, at, '"a",' * 50_000), (name, 4, at, '2026-05-31,S1,P1,"Acme,1,2.00'), (name, 5, at, ',' * 5)]
    good, bad = _check(spark, lines, "sales")
    assert good[(name, 2)]["supplier"] == '"' * 25_000
    assert bad == {(name, 3): "field_count", (name, 4): "field_count", (name, 5): "bad_date"}


def _newest(lines):
    """Positions that are out of stock, by plain comparison of all good lines."""
    newest = {}
    for row in brute_force(lines, "stock")[0].values():
        if row["store"] and row["product_no"]:
            key, own = (row["store"], row["product_no"]), (row["start_date"], row["end_date"], row["qty_on_hand"])
            newest[key] = max(newest.get(key, own), own)
    return {(*key, *own) for key, own in newest.items() if own[2] <= 0}


def test_alerts_do_not_depend_on_the_order_of_arrival(spark, odd_dir):
    lines = [x for x in _feed(odd_dir) if x[0].startswith(landing.STOCK_PREFIX)]
    files = sorted({x[0] for x in lines})
    for order in (files, files[::-1]):
        work = tempfile.mkdtemp(prefix="alerts-test-")
        for part in range(3):  # each part is a run of its own, so the stream stops and resumes
            own = set(order[part::3] if order is files else order[part * len(order) // 3:(part + 1) * len(order) // 3])
            spark.createDataFrame([x for x in lines if x[0] in own], FEED_LINES_SCHEMA).coalesce(1).write.parquet(f"{work}/src/part{part}")
            landing_stream.run_ingest(spark, f"{work}/src/*", f"{work}/stock", "stock")
            landing_stream.run_stock_positions(spark, f"{work}/stock/rows", f"{work}/alerts")
        assert {tuple(r) for r in landing_stream.current_alerts(spark, f"{work}/alerts").collect()} == _newest(lines) != set()


def test_star_schema_from_landed_rows(spark, odd_dir):
    found = {r.table_name: r for r in landing_stream.landed_star_schema_load(spark, odd_dir).collect()}
    lines = _feed(odd_dir)
    sales, stock = (list(brute_force(lines, kind)[0].values()) for kind in ("sales", "stock"))
    keyed = [r for r in sales + stock if r["store"] and r["product_no"]]
    assert found["fact_sales"].row_count + found["fact_inventory"].row_count == len(keyed)
    for table, column in (("dim_store", "store"), ("dim_product", "product_no"), ("dim_supplier", "supplier")):
        assert found[table].row_count == len({r[column] for r in sales + stock if r[column]})
    dates = {r["transaction_date"] for r in sales} | {r[c] for r in stock for c in ("start_date", "end_date")} - {dt.date(9999, 12, 31)}
    assert found["dim_date"].row_count == found["dim_date"].complete_rows == (max(dates) - min(dates)).days + 1
    whole = [r for r in sales if all(r[c] is not None for c in ("store", "product_no", "supplier", "sales_type", "is_return", "reason_of_return",
                                                                "sales_channel", "cogs", "number_of_transactions"))]
    assert found["fact_sales"].complete_rows == len(whole)
    assert found["dim_product"].complete_rows > 0  # the attributes are staged, too


@pytest.mark.parametrize("kind", ["sales", "stock"])
def test_parser_matches_brute_force_on_odd_feed(spark, odd_dir, kind):
    _check(spark, _feed(odd_dir), kind)


def test_stream_in_several_batches_with_restart_equals_one_pass(spark, odd_dir):
    lines = _feed(odd_dir) + [(f, n, r + dt.timedelta(hours=8), l) for f, n, r, l in _feed(odd_dir)
                              if f.startswith(landing.SALES_PREFIX)]
    df = spark.createDataFrame(lines, FEED_LINES_SCHEMA)
    work = tempfile.mkdtemp(prefix="landing-test-")
    src = os.path.join(work, "src")
    # Arrival order: each delivered file lands whole; the re-delivery lands last, after a restart.
    original = df.where(F.hour("received_at") < 12)
    original.where(~F.col("feed_file").startswith(landing.SALES_PREFIX)).coalesce(1).write.parquet(f"{src}/part1")
    original.where(F.col("feed_file").startswith(landing.SALES_PREFIX)).coalesce(1).write.parquet(f"{src}/part2")
    root = os.path.join(work, "sales")
    landing_stream.run_ingest(spark, f"{src}/*", root, "sales", max_files_per_trigger=1)
    df.where(F.hour("received_at") >= 12).coalesce(1).write.parquet(f"{src}/part3")
    landing_stream.run_ingest(spark, f"{src}/*", root, "sales", max_files_per_trigger=1)
    commits = [n for n in os.listdir(f"{root}/_checkpoint/commits") if n.isdigit()]
    assert len(commits) == 3
    rows = spark.read.parquet(f"{root}/rows").select(*landing.SALES_OUTPUT)
    one_pass = landing.good_rows(landing.parse_sales_lines(spark.createDataFrame(_feed(odd_dir), FEED_LINES_SCHEMA)),
                                 landing.SALES_OUTPUT)
    assert rows.count() == one_pass.count()
    assert rows.exceptAll(one_pass).count() == 0 and one_pass.exceptAll(rows).count() == 0


@pytest.mark.parametrize("kind", ["sales", "stock"])
def test_files_delivered_in_parts_lose_no_line(spark, odd_dir, kind):
    """Some parts come before their file's header, and one file's header never comes."""
    parse, output = landing_stream.KINDS[kind]
    prefix = landing.SALES_PREFIX if kind == "sales" else landing.STOCK_PREFIX
    lines = [x for x in _feed(odd_dir) if x[0].startswith(prefix)]
    lines += [(f"{prefix}no-header.csv", *x[1:]) for x in lines[:30] if x[1] > 1]
    df = spark.createDataFrame(lines, FEED_LINES_SCHEMA)
    work = tempfile.mkdtemp(prefix="landing-test-")
    for part, rows in enumerate(("line_no between 6 and 20", "line_no <= 5", "line_no > 20")):
        df.where(rows).coalesce(1).write.parquet(f"{work}/src/part{part}")
        landing_stream.run_ingest(spark, f"{work}/src/*", f"{work}/{kind}", kind)
    parsed = parse(df)
    for found, expected in ((spark.read.parquet(f"{work}/{kind}/rows").select(*output), landing.good_rows(parsed, output)),
                            (landing_stream.quarantined_lines(spark, f"{work}/{kind}", kind), landing.quarantine_rows(parsed))):
        assert found.count() == expected.count() > 0
        assert found.exceptAll(expected).count() == 0


def test_daily_store_sales_stream_counts_each_row_once(spark, odd_dir):
    got = landing_stream.daily_store_sales_stream(spark, odd_dir)
    rows = landing_stream.landing_sales_ingest(spark, odd_dir)
    want = rows.groupBy("transaction_date", "store").agg(F.count(F.lit(1)).alias("rows"),
                                                         F.sum("qty_sold").alias("units"))
    assert got.count() == want.count()
    j = got.join(want, ["transaction_date", "store"], "full_outer")
    assert j.where(~got["rows"].eqNullSafe(want["rows"]) | ~got["units"].eqNullSafe(want["units"])).count() == 0
    again = landing_stream.daily_store_sales_stream(spark, odd_dir)
    assert again.count() == got.count()
