"""Restartable ingest of landed CSV lines, and running daily sales per store.

The ingest reads line files as they arrive (``readStream`` over the landing
folder) and processes each micro-batch with ``foreachBatch``:

* the first delivery of a file that arrives is the accepted one.  Its lines may
  come in several batches; lines of any other delivery are skipped, so a
  re-delivered file counts once;
* lines that arrive before their file's header wait until it comes;
* good rows, quarantined lines and the list of ingested files are written
  to folders named after the batch id, with overwrite.  A replayed batch
  (after a failure, Spark re-runs the last uncommitted batch id) rewrites
  exactly its own folders, so the staged tables see no loss and no repeat.

The checkpoint folder records which source files each batch id consumed, so
a stopped stream resumes where it left off.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.core_checks import orphan_checks_from
from shelfwise.plans.star import INVENTORY_FACT_COLUMNS, PRODUCT_ATTRIBUTES, SALES_FACT_COLUMNS, StarSchema, write_star_schema
from shelfwise.session import parquet_exists, workspace
from shelfwise.sources import landing
from shelfwise.sources.tables import FEED_LINES_SCHEMA

FILES_LOG = "feed_file string, accepted_at timestamp, header string, batch_id int"

KINDS = {
    "sales": (landing.parse_sales_lines, landing.SALES_OUTPUT),
    "stock": (landing.parse_stock_lines, landing.STOCK_OUTPUT),
}


STAGED = {"sales": landing.SALES_STAGED, "stock": landing.STOCK_STAGED}


def _files_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """``feed_file, accepted_at, header`` of the files that earlier batches have seen."""
    path = f"{root}/files"
    log = (spark.read.schema(FILES_LOG).parquet(path) if parquet_exists(spark, path)
           else spark.createDataFrame([], FILES_LOG)).where(F.col("batch_id") < batch_id)
    return log.groupBy("feed_file").agg(F.min("accepted_at").alias("accepted_at"), F.max("header").alias("header"))


def waiting_lines(spark: SparkSession, root: str, before_batch: int = 1 << 62) -> DataFrame:
    """Lines of accepted deliveries whose header had not arrived before this batch."""
    path = f"{root}/waiting"
    if not parquet_exists(spark, path):
        return spark.createDataFrame([], FEED_LINES_SCHEMA)
    headed = _files_before(spark, root, before_batch).where("header is not null").select("feed_file")
    return (spark.read.parquet(path).where(F.col("batch_id") < before_batch)
            .join(headed, "feed_file", "left_anti").select(*FEED_LINES_SCHEMA.fieldNames()))


def quarantined_lines(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Rejected lines with a reason, those without a header so far included."""
    parse, _ = KINDS[kind]
    stored = spark.read.parquet(f"{root}/quarantine").select(*landing.QUARANTINE_OUTPUT)
    return stored.unionByName(landing.quarantine_rows(parse(waiting_lines(spark, root))))


def _ingest_batch(spark: SparkSession, root: str, kind: str):
    parse, _ = KINDS[kind]
    prefix = landing.SALES_PREFIX if kind == "sales" else landing.STOCK_PREFIX

    def run(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("feed_file").startswith(prefix)).persist(StorageLevel.MEMORY_AND_DISK)
        before = _files_before(spark, root, batch_id)
        now = new.groupBy("feed_file").agg(F.min("received_at").alias("first_at"))
        accepted = now.join(before, "feed_file", "left").withColumn("accepted_at", F.coalesce("accepted_at", "first_at"))
        new = new.join(accepted.select("feed_file", "accepted_at", F.col("header").alias("known")), "feed_file")
        new = new.where(F.col("received_at") == F.col("accepted_at"))
        headers = new.where("line_no = 1").groupBy("feed_file").agg(F.max("line").alias("header"))
        files = (accepted.select("feed_file", "accepted_at").join(headers, "feed_file", "left")
                 .persist(StorageLevel.MEMORY_AND_DISK))
        headed = headers.select("feed_file").union(before.where("header is not null").select("feed_file")).distinct()
        lines = new.select(*FEED_LINES_SCHEMA.fieldNames())
        # A header of an earlier batch goes with the lines that need it.
        known = (accepted.where("header is not null").join(headers.select("feed_file"), "feed_file", "left_anti")
                 .select("feed_file", F.lit(1).cast("bigint").alias("line_no"), F.col("accepted_at").alias("received_at"),
                         F.col("header").alias("line")))
        ready = (lines.unionByName(waiting_lines(spark, root, batch_id)).join(headed, "feed_file", "left_semi")
                 .unionByName(known))
        parsed = parse(ready).persist(StorageLevel.MEMORY_AND_DISK)
        landing.good_rows(parsed, STAGED[kind]).write.mode("overwrite").parquet(f"{root}/rows/batch_id={batch_id}")
        landing.quarantine_rows(parsed).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
        lines.join(headed, "feed_file", "left_anti").write.mode("overwrite").parquet(f"{root}/waiting/batch_id={batch_id}")
        files.write.mode("overwrite").parquet(f"{root}/files/batch_id={batch_id}")
        for kept in (parsed, files, batch):
            kept.unpersist()

    return run


def run_ingest(spark: SparkSession, source: str, root: str, kind: str, max_files_per_trigger: int | None = None):
    """Process every line file available under ``source`` and stop (restartable).

    ``source`` is the landing location of line files (Parquet with the feed
    line schema); ``root`` receives ``rows/``, ``quarantine/``, ``files/`` and
    the stream checkpoint.
    """
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    query = (stream.writeStream.foreachBatch(_ingest_batch(spark, root, kind))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).queryName(f"ingest_{kind}_{abs(hash(root)) % 10**8}").start())
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"landing ingest failed: {exc}")


def ingest_root(spark: SparkSession, data_dir: str, kind: str) -> str:
    return workspace(spark, data_dir, "landed", kind, durable=True)


def exact_path_pattern(path: str) -> str:
    """A glob pattern that matches exactly ``path``, whether it is one file or a folder.

    The streaming file source only accepts folders or glob patterns; writing
    the last character as a one-letter class turns a plain path into a
    pattern without widening what it matches.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def ingest_feed(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Run the ingest of ``kind`` over the feed lines of ``data_dir``; returns its staging folder."""
    root = ingest_root(spark, data_dir, kind)
    run_ingest(spark, exact_path_pattern(f"{data_dir.rstrip('/')}/feed_lines.parquet"), root, kind)
    return root


# ------------------------------------------------------------ daily sales

def _upsert_batch(root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/updates/batch_id={batch_id}")
    return run


def run_daily_store_sales(spark: SparkSession, staged_rows: str, root: str) -> None:
    """Running sales per (transaction_date, store) over the staged sales rows as they arrive.

    A streaming aggregation in update mode: each trigger emits only the
    (date, store) groups that changed, appended to ``updates/`` by batch id.
    Rows that arrive days late update their own date's group; there is no
    watermark because late rows must still count (state is one row per date
    and store, bounded by the calendar and the store count).
    """
    schema = spark.read.parquet(staged_rows).schema
    rows = spark.readStream.schema(schema).parquet(staged_rows)
    agg = rows.groupBy("transaction_date", "store").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("qty_sold").alias("units"), F.sum("sales_amount").alias("revenue"))
    query = (agg.writeStream.outputMode("update").foreachBatch(_upsert_batch(root))
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"daily store sales stream failed: {exc}")


def latest_daily_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Current value of every (date, store) group: its update from the latest batch."""
    updates = spark.read.parquet(f"{root}/updates")
    latest = updates.groupBy("transaction_date", "store").agg(
        F.max(F.struct("batch_id", "rows", "units", "revenue")).alias("u"))
    return latest.select("transaction_date", "store", F.col("u.rows").cast("bigint").alias("rows"),
                         F.coalesce(F.col("u.units"), F.lit(0)).cast("decimal(28,4)").alias("units"),
                         F.coalesce(F.col("u.revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))


# ------------------------------------------------------------ stock alerts

def run_stock_positions(spark: SparkSession, staged_rows: str, root: str) -> None:
    """Newest stock figure of every Store×Product over the staged stock rows as they arrive.

    The state of a position is its newest interval so far: the latest start, then the latest
    end, then the largest quantity.  An older interval that comes late doesn't change it, and
    a position that changes is appended to ``updates/`` by batch id.  The state has one row
    per position.
    """
    rows = spark.readStream.schema(spark.read.parquet(staged_rows).schema).parquet(staged_rows)
    newest = (rows.where("store is not null and product_no is not null").groupBy("store", "product_no")
              .agg(F.max(F.struct("start_date", "end_date", "qty_on_hand")).alias("newest")))
    query = (newest.writeStream.outputMode("update").foreachBatch(_upsert_batch(root))
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stock position stream failed: {exc}")


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Positions whose newest stock figure is zero or below; a newer interval with stock withdraws an alert."""
    latest = spark.read.parquet(f"{root}/updates").groupBy("store", "product_no").agg(F.max("newest").alias("newest"))
    return latest.select("store", "product_no", "newest.*").where("qty_on_hand <= 0")


# ------------------------------------------------------------ star schema

# Columns in which a complete row of each table has a value.
STAR_COLUMNS = {
    "dim_date": ["date_key", "full_date", "year", "quarter", "month_number", "month_name", "month_short", "week_of_year",
                 "day_of_month", "day_of_week", "day_name", "is_weekend"],
    "dim_store": ["store_key", "store_id", "store_type", "first_seen_date", "last_seen_date"],
    "dim_supplier": ["supplier_key", "supplier_id", "supplier_name"],
    "dim_product": ["product_key", "product_no", *PRODUCT_ATTRIBUTES, "main_supplier", "first_seen_date", "last_seen_date"],
    "fact_sales": SALES_FACT_COLUMNS,
    "fact_inventory": INVENTORY_FACT_COLUMNS,
}


def load_landed_star(sales: DataFrame, stock: DataFrame, folder: str) -> DataFrame:
    """Write the star schema of staged rows below ``folder``, audit its references, and count rows and complete rows."""
    spark = sales.sparkSession
    write_star_schema(StarSchema(sales, stock), folder)
    loaded = StarSchema.load(spark, folder, sales, stock)
    orphan_checks_from(loaded).write.mode("overwrite").parquet(f"{folder}/_orphan_audit")
    out = None
    for name, table in loaded.tables().items():
        complete = reduce(and_, (F.col(c).isNotNull() for c in STAR_COLUMNS[name]))
        one = table.agg(F.count("*").alias("row_count"), F.count_if(complete).alias("complete_rows")).select(
            F.lit(name).alias("table_name"), "row_count", "complete_rows")
        out = one if out is None else out.union(one)
    return out


# -------------------------------------------------------------- queries

def stockout_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions that have run out of stock, by the newest interval in the landed stock files."""
    staged_root = ingest_feed(spark, data_dir, "stock")
    root = workspace(spark, data_dir, "streams", "stock_positions", durable=True)
    run_stock_positions(spark, f"{staged_root}/rows", root)
    return current_alerts(spark, root)


def landed_star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star schema from the landed files instead of the extracts; returns rows and complete rows by table."""
    sales, stock = (spark.read.parquet(f"{ingest_feed(spark, data_dir, kind)}/rows") for kind in ("sales", "stock"))
    return load_landed_star(sales, stock, workspace(spark, data_dir, "landed_star"))


def landing_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales rows parsed from delivered sales files (restartable stream ingest)."""
    root = ingest_feed(spark, data_dir, "sales")
    return spark.read.parquet(f"{root}/rows").select(*landing.SALES_OUTPUT)


def landing_stock_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed stock-interval rows parsed from delivered stock files (restartable stream ingest)."""
    root = ingest_feed(spark, data_dir, "stock")
    return spark.read.parquet(f"{root}/rows").select(*landing.STOCK_OUTPUT)


def landing_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landing lines per file and reason, over both ingests."""
    out = None
    for kind in ("sales", "stock"):
        root = ingest_feed(spark, data_dir, kind)
        q = quarantined_lines(spark, root, kind).select("feed_file", "reason")
        out = q if out is None else out.unionByName(q)
    return out.groupBy("feed_file", "reason").agg(F.count(F.lit(1)).alias("bad_lines"))


def daily_store_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily sales per store from landed sales files, late rows included."""
    staged_root = ingest_feed(spark, data_dir, "sales")
    root = workspace(spark, data_dir, "streams", "landed_store_sales", durable=True)
    run_daily_store_sales(spark, f"{staged_root}/rows", root)
    return latest_daily_store_sales(spark, root)
