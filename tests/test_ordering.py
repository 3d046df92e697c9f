"""Global numbering of many rows with columns that the numbering does not need."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.ordering import dense_keys, global_running


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_numbers_are_unique_and_follow_the_order(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        n = 150_000
        rows = spark.range(n).select(F.sha2(F.col("id").cast("string"), 256).alias("name"), "id", F.repeat(F.lit("x"), 30).alias("extra"))
        keyed = dense_keys(rows, ["name"], "key")
        assert keyed.agg(F.count("*"), F.countDistinct("key"), F.min("key"), F.max("key")).first()[:] == (n, n, 1, n)
        running = global_running(rows, [F.col("id").desc()], value="id", index_col="place", running_col="total")
        wrong = running.where("place != 150000 - id or total != (id + 149999) * place / 2")
        assert wrong.count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
