"""Raw input tables and their fixed schemas.

Raw sales rows and stock intervals arrive either as Parquet tables
(``sales_raw``, ``inventory_raw``) or as CSV extracts.  Schemas are fixed
here, never inferred: a wrong guess at scale costs a full extra scan and can
silently turn decimals into doubles.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QTY = T.DecimalType(18, 4)
MONEY = T.DecimalType(18, 2)

SALES_RAW_SCHEMA = T.StructType([
    T.StructField("transaction_date", T.DateType()),
    T.StructField("sales_type", T.StringType()),
    T.StructField("is_return", T.BooleanType()),
    T.StructField("reason_of_return", T.StringType()),
    T.StructField("supplier", T.StringType()),
    T.StructField("product_no", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("product_division", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("product_subcategory", T.StringType()),
    T.StructField("product_segment", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("sales_channel", T.StringType()),
    T.StructField("qty_sold", QTY),
    T.StructField("sales_amount", MONEY),
    T.StructField("cogs", MONEY),
    T.StructField("number_of_transactions", T.IntegerType()),
])

INVENTORY_RAW_SCHEMA = T.StructType([
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("stock_status", T.StringType()),
    T.StructField("supplier", T.StringType()),
    T.StructField("product_no", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("product_division", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("product_subcategory", T.StringType()),
    T.StructField("product_segment", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("store_type", T.StringType()),
    T.StructField("sales_channel", T.StringType()),
    T.StructField("qty_on_hand", QTY),
    T.StructField("stocks_selling_amount", MONEY),
    T.StructField("cost_of_stocks", MONEY),
    T.StructField("stock_unit_selling_price", MONEY),
    T.StructField("stock_unit_cost_price", MONEY),
])

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

# Header names used by the raw CSV extracts, lower-cased, mapped to the
# staging column they fill.  Two sales layouts exist in the field:
# "Transaction Date, ..., Product No" and "Date, Store, Product, ..., Category".
SALES_HEADER_MAP = {
    "transaction date": "transaction_date",
    "date": "transaction_date",
    "sales type": "sales_type",
    "is return": "is_return",
    "reason of return": "reason_of_return",
    "supplier": "supplier",
    "product no": "product_no",
    "product": "product_no",
    "product description": "product_description",
    "product division": "product_division",
    "product category": "product_category",
    "category": "product_category",
    "product subcategory": "product_subcategory",
    "product segment": "product_segment",
    "store": "store",
    "sales channel": "sales_channel",
    "qty sold": "qty_sold",
    "sales amount": "sales_amount",
    "cogs": "cogs",
    "number of transactions": "number_of_transactions",
}

# Header names of the stock-interval extract, lower-cased.
INVENTORY_HEADER_MAP = {
    "start date": "start_date",
    "end date": "end_date",
    "stock status": "stock_status",
    "supplier": "supplier",
    "product no": "product_no",
    "product": "product_no",
    "product description": "product_description",
    "product division": "product_division",
    "product category": "product_category",
    "category": "product_category",
    "product subcategory": "product_subcategory",
    "product segment": "product_segment",
    "store": "store",
    "store type": "store_type",
    "sales channel": "sales_channel",
    "qty on hand": "qty_on_hand",
    "stocks selling amount": "stocks_selling_amount",
    "cost of stocks": "cost_of_stocks",
    "stock unit selling price": "stock_unit_selling_price",
    "stock unit cost price": "stock_unit_cost_price",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet input table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sales_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging sales rows with the fixed 17-column schema."""
    return _conform(read_table(spark, data_dir, "sales_raw"), SALES_RAW_SCHEMA)


def read_inventory_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging stock intervals with the fixed 18-column schema."""
    return _conform(read_table(spark, data_dir, "inventory_raw"), INVENTORY_RAW_SCHEMA)


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of delivered CSV files (file, line number, delivery time, text)."""
    df = read_table(spark, data_dir, "feed_lines")
    return df.select("feed_file", F.col("line_no").cast("bigint").alias("line_no"),
                     F.col("received_at").cast("timestamp_ntz").alias("received_at"), "line")


def _header_key(name: str) -> str:
    return " ".join(name.strip().lower().replace("_", " ").split())


# How the extracts are written: quotes are doubled, backslashes mean themselves, blanks count.
CSV_FORMAT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8"}


def csv_layouts(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """``(header names, files)`` for each header found in the CSV files at ``path``; columns may differ from file to file."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"))
    first = (lines.where("at = 0").withColumn("place", F.monotonically_increasing_id())
             .groupBy("file").agg(F.min_by("value", "place").alias("header")))
    layouts = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()
    return [([_header_key(name) for name in next(csv.reader([r.header.lstrip("\ufeff")]), [])], r.files) for r in layouts]


def read_raw_csv(spark: SparkSession, path: str, header_map: dict, schema: T.StructType) -> DataFrame:
    """Read CSV extracts with a header row into the staging schema.

    Columns are found by name, whatever their order, letter case and blanks around them, in
    each file by its own header.  A missing column is an error that names it.  Text stays as it
    is, line breaks included; only empty text becomes NULL.  Cells of other types become NULL
    when they can't be converted.  Since line breaks may be part of a text, one task reads one file.
    """
    out = None
    for names, files in csv_layouts(spark, path):
        targets = [header_map.get(name) for name in names]
        missing = [f.name for f in schema.fields if f.name not in targets]
        if missing:
            raise ValueError(f"{files[0]} and {len(files) - 1} more files lack these columns: {', '.join(missing)}")
        cells = T.StructType([T.StructField(f"c{k}", T.StringType()) for k in range(len(names))])
        text = spark.read.schema(cells).options(header=True, multiLine=True, **CSV_FORMAT).csv(files)
        rows = text.select(*(_typed(F.col(f"c{targets.index(f.name)}"), f.dataType).alias(f.name) for f in schema.fields))
        out = rows if out is None else out.union(rows)
    return spark.createDataFrame([], schema) if out is None else out


def _typed(raw, data_type):
    """Tolerant conversion of a text cell to ``data_type`` (NULL when unparseable); text is kept as it is."""
    if isinstance(data_type, T.StringType):
        return F.when(raw != "", raw)
    raw = F.trim(raw)
    if isinstance(data_type, T.DateType):
        return F.coalesce(F.try_to_date(raw, "yyyy-MM-dd"), F.try_to_date(raw, "dd/MM/yyyy"))
    if isinstance(data_type, T.BooleanType):
        up = F.upper(raw)
        return F.when(up.isin("TRUE", "Y", "YES", "1"), F.lit(True)) \
            .when(up.isin("FALSE", "N", "NO", "0"), F.lit(False))
    if isinstance(data_type, (T.DecimalType, T.IntegerType, T.LongType, T.DoubleType)):
        return raw.try_cast(data_type)
    raise TypeError(f"no conversion from text to {data_type}")


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw sales CSV extract (either header layout) → staging sales rows."""
    return read_raw_csv(spark, path, SALES_HEADER_MAP, SALES_RAW_SCHEMA)


def read_inventory_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw stock-interval CSV extract → staging inventory rows."""
    return read_raw_csv(spark, path, INVENTORY_HEADER_MAP, INVENTORY_RAW_SCHEMA)


def stage_csv(rows: DataFrame, staging: str) -> DataFrame:
    """Write loaded rows to the staging table at ``staging``, replacing its contents, and read it back."""
    rows.write.mode("overwrite").parquet(staging)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging)
