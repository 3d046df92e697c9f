"""The whole batch as one restartable job.

Stages run in order — staging checks, star schema, star-schema checks,
analytics views, features, training, optimisation, recommendations — and
each writes its tables below the run's work folder.  A stage is marked done
only after its outputs are complete; a rerun with the same ``run_id`` (for
example after the application was stopped or lost) skips the stages marked
done and carries on from the first unfinished one, reading the earlier
stages' tables from the same folder.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans import core_checks, features, forecast, profiling, recommend, star, view_checks
from shelfwise.session import RUN_ID_CONF, parquet_exists, workspace


def _recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = spark.read.parquet(workspace(spark, data_dir, "plan", "inventory_optimization"))
    return recommend.publish_recommendations(spark, data_dir, plan=plan, plan_name="learned")


def stages(config: forecast.ForecastConfig | None = None
           ) -> list[tuple[str, Callable[[SparkSession, str], DataFrame]]]:
    """The batch stages in run order, each a function of (spark, data_dir) returning a report."""
    return [
        ("staging_checks", profiling.staging_validation_summary),
        ("star_schema", star.star_schema_refresh),
        ("core_checks", core_checks.core_validation_summary),
        ("analytics_views", view_checks.analytics_views_refresh),
        ("features", features.demand_feature_build),
        ("training", lambda spark, d: forecast.train_and_select(spark, d, config)),
        ("optimisation", lambda spark, d: forecast.write_learned_plan(spark, d, config)),
        ("recommendations", _recommendations),
    ]


def run_batch(spark: SparkSession, data_dir: str, run_id: str | None = None,
              config: forecast.ForecastConfig | None = None) -> DataFrame:
    """Run (or resume) every stage; returns one row per stage.

    Columns: stage_no, stage, status ('ran' now or 'done' earlier), seconds
    spent now, report_rows (rows of the stage's report table).  With no
    ``run_id`` the run belongs to the current Spark application.  ``config``
    sets the candidate models of the training stage.
    """
    previous = spark.conf.get(RUN_ID_CONF, None)
    if run_id:
        spark.conf.set(RUN_ID_CONF, run_id)
    try:
        root = workspace(spark, data_dir, "batch")
        records = []
        for no, (name, stage) in enumerate(stages(config), start=1):
            report, marker = f"{root}/reports/{name}", f"{root}/_done/{name}"
            if parquet_exists(spark, marker):
                records.append((no, name, "done", 0.0))
                continue
            t0 = time.perf_counter()
            stage(spark, data_dir).write.mode("overwrite").parquet(report)
            seconds = round(time.perf_counter() - t0, 3)
            spark.createDataFrame([(name, seconds)], "stage string, seconds double") \
                .withColumn("finished_at", F.current_timestamp()).write.mode("overwrite").parquet(marker)
            records.append((no, name, "ran", seconds))
        out = spark.createDataFrame(records, "stage_no int, stage string, status string, seconds double")
        sizes = None
        for _, name, _, _ in records:
            n = spark.read.parquet(f"{root}/reports/{name}").agg(F.count(F.lit(1)).alias("report_rows")) \
                .select(F.lit(name).alias("stage"), "report_rows")
            sizes = n if sizes is None else sizes.unionByName(n)
        summary = out.join(sizes, "stage").select("stage_no", "stage", "status", "seconds", "report_rows")
        summary.write.mode("overwrite").parquet(f"{root}/summary")
        return spark.read.parquet(f"{root}/summary").orderBy("stage_no")
    finally:
        if run_id:
            if previous is None:
                spark.conf.unset(RUN_ID_CONF)
            else:
                spark.conf.set(RUN_ID_CONF, previous)


def end_to_end_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry point running the whole batch for the current application (see :func:`run_batch`)."""
    return run_batch(spark, data_dir)
