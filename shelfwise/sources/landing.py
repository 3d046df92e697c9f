"""Parsing of delivered CSV files that arrive as lines (file, line number, delivery time, text).

Every step is a built-in column expression, so parsing runs inside Spark's
generated code with no Python per row:

* each file is taken once — its earliest delivery; a re-delivered file
  (same name, later time) is ignored;
* line 1 of a file is its header; columns are mapped by header name (case
  and surrounding blanks ignored), so either sales layout parses;
* fields are taken one by one, so that commas inside double quotes don't
  end them; quotes are removed and doubled quotes unescaped;
* a bad line goes to quarantine with the first failing reason among
  ``empty``, ``field_count``, ``bad_date``, ``bad_number``.

The per-file header table (one row per file) is joined to the lines; when a
single file is huge, AQE's skew-join handling splits its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALES_PREFIX = "landing/sales/"
STOCK_PREFIX = "landing/stock/"

# Header names (lower-case) accepted for each staged sales column.
SALES_COLUMNS = {
    "transaction_date": ["transaction date", "date"],
    "store": ["store"],
    "product_no": ["product no", "product"],
    "supplier": ["supplier"],
    "sales_type": ["sales type"],
    "is_return": ["is return"],
    "reason_of_return": ["reason of return"],
    "sales_channel": ["sales channel"],
    "qty_sold": ["qty sold"],
    "sales_amount": ["sales amount"],
    "cogs": ["cogs"],
    "number_of_transactions": ["number of transactions"],
    "product_description": ["product description"],
    "product_division": ["product division"],
    "product_category": ["product category", "category"],
    "product_subcategory": ["product subcategory"],
    "product_segment": ["product segment"],
}

# Header names (lower-case) accepted for each staged stock-interval column.
STOCK_COLUMNS = {
    "start_date": ["start date"],
    "end_date": ["end date"],
    "stock_status": ["stock status"],
    "supplier": ["supplier"],
    "product_no": ["product no", "product"],
    "product_description": ["product description"],
    "product_division": ["product division"],
    "product_category": ["product category", "category"],
    "product_subcategory": ["product subcategory"],
    "product_segment": ["product segment"],
    "store": ["store"],
    "store_type": ["store type"],
    "sales_channel": ["sales channel"],
    "qty_on_hand": ["qty on hand"],
    "stocks_selling_amount": ["stocks selling amount"],
    "cost_of_stocks": ["cost of stocks"],
    "stock_unit_selling_price": ["stock unit selling price"],
    "stock_unit_cost_price": ["stock unit cost price"],
}

SALES_OUTPUT = ["feed_file", "line_no", "transaction_date", "store", "product_no", "supplier", "sales_type",
                "is_return", "reason_of_return", "sales_channel", "qty_sold", "sales_amount", "cogs",
                "number_of_transactions"]
STOCK_OUTPUT = ["feed_file", "line_no", "start_date", "end_date", "stock_status", "store", "store_type",
                "product_no", "supplier", "qty_on_hand", "stocks_selling_amount", "cost_of_stocks",
                "stock_unit_selling_price", "stock_unit_cost_price"]
# Everything that the headers name, as it is staged.
SALES_STAGED = ["feed_file", "line_no", *SALES_COLUMNS]
STOCK_STAGED = ["feed_file", "line_no", *STOCK_COLUMNS]
QUARANTINE_OUTPUT = ["feed_file", "line_no", "received_at", "reason", "line"]

REASONS = ["empty", "field_count", "bad_date", "bad_number"]

# A comma and the field after it.  The repeats never give back what they took, so
# a line needs no more stack or time the more quotes it has.  A quote that is not
# closed holds the rest of the line.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'
_THOUSANDS = r"^[-+]?\d{1,3}(,\d{3})+(\.\d+)?$"


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each file's earliest delivery (a re-delivered file counts once)."""
    first = lines.groupBy("feed_file").agg(F.min("received_at").alias("__first"))
    return lines.join(first, (lines["feed_file"] == first["feed_file"])
                      & (lines["received_at"] == first["__first"]), "left_semi")


def _split_fields(line: Column) -> Column:
    parts = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    return F.transform(parts, lambda f: F.regexp_replace(
        F.regexp_replace(f, r'^\s*"(.*)"\s*$', "$1"), '""', '"'))


def _text(v: Column) -> Column:
    t = F.trim(v)
    return F.when(t != "", t)


def _number(v: Column, data_type: str) -> Column:
    t = F.trim(v)
    plain = F.when(t.rlike(_THOUSANDS), F.regexp_replace(t, ",", "")).otherwise(t)
    return F.when(t != "", plain).try_cast(data_type)


def _sales_date(v: Column) -> Column:
    t = F.trim(v)
    return F.coalesce(F.try_to_date(t, "yyyy-MM-dd"), F.try_to_date(t, "dd/MM/yyyy"))


def _iso_date(v: Column) -> Column:
    return F.try_to_date(F.trim(v), "yyyy-MM-dd")


def _flag(v: Column) -> Column:
    u = F.upper(F.trim(v))
    return F.when(u.isin("TRUE", "Y"), F.lit(True)).when(u.isin("FALSE", "N"), F.lit(False))


def _with_header(lines: DataFrame, columns: dict) -> DataFrame:
    """Attach each file's header positions (1-based, 0 when absent) to its data lines."""
    cleaned = lines.withColumn("__text", F.regexp_replace("line", "\r$", ""))
    headers = cleaned.where(F.col("line_no") == 1).select(
        F.col("feed_file").alias("__hf"),
        F.transform(F.split("__text", ","), lambda h: F.lower(F.trim(F.regexp_replace(h, '"', "")))).alias("__h"))
    pos = [F.greatest(*[F.array_position("__h", a) for a in aliases], F.lit(0)).cast("int").alias(f"__i_{c}")
           for c, aliases in columns.items()]
    headers = headers.select("__hf", F.size("__h").alias("__n"), *pos)
    data = cleaned.where(F.col("line_no") > 1)
    return data.join(headers, data["feed_file"] == headers["__hf"], "left").drop("__hf")


def _field(c: str) -> Column:
    idx = F.col(f"__i_{c}")
    return F.when(idx > 0, F.try_element_at("__f", idx))


def _parse(lines: DataFrame, columns: dict, typed: dict, dates: list[str], numbers: list[str]) -> DataFrame:
    df = _with_header(lines, columns).withColumn("__f", _split_fields(F.col("__text")))
    df = df.select("*", *[typed.get(c, _text)(_field(c)).alias(c) for c in columns])
    empty = F.trim("__text") == ""
    bad_count = F.col("__n").isNull() | (F.size("__f") != F.col("__n"))
    bad_date = None
    for c in dates:
        cond = F.col(c).isNull()
        bad_date = cond if bad_date is None else bad_date | cond
    bad_num = None
    for c in numbers:
        cond = F.col(c).isNull()
        bad_num = cond if bad_num is None else bad_num | cond
    reason = F.when(empty, REASONS[0]).when(bad_count, REASONS[1]).when(bad_date, REASONS[2]) \
        .when(bad_num, REASONS[3])
    return df.withColumn("reason", reason)


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Parsed sales lines of first deliveries; ``reason`` is NULL for good lines."""
    sales = first_deliveries(lines.where(F.col("feed_file").startswith(SALES_PREFIX)))
    typed = {"transaction_date": _sales_date, "is_return": _flag,
             "qty_sold": lambda v: _number(v, "decimal(18,4)"), "sales_amount": lambda v: _number(v, "decimal(18,2)"),
             "cogs": lambda v: _number(v, "decimal(18,2)"), "number_of_transactions": lambda v: _number(v, "int")}
    return _parse(sales, SALES_COLUMNS, typed, ["transaction_date"], ["qty_sold", "sales_amount"])


def parse_stock_lines(lines: DataFrame) -> DataFrame:
    """Parsed stock-interval lines of first deliveries; ``reason`` is NULL for good lines."""
    stock = first_deliveries(lines.where(F.col("feed_file").startswith(STOCK_PREFIX)))
    def money(v):
        return _number(v, "decimal(18,2)")

    typed = {"start_date": _iso_date, "end_date": _iso_date, "qty_on_hand": lambda v: _number(v, "decimal(18,4)"),
             "stocks_selling_amount": money, "cost_of_stocks": money, "stock_unit_selling_price": money,
             "stock_unit_cost_price": money}
    return _parse(stock, STOCK_COLUMNS, typed, ["start_date", "end_date"], ["qty_on_hand"])


def good_rows(parsed: DataFrame, output: list[str]) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*output)


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_OUTPUT)
