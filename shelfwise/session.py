"""Session settings and the shared work folder.

Jobs that persist tables (the star schema, feature tables, models, plans,
streaming state) write below one shared folder: the checkpoint folder that
the cluster names in ``spark.checkpoint.dir``.  It must be storage that every
executor can reach (HDFS, S3, ABFS, ...); jobs never fall back to a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings a session for these jobs should carry.  AQE re-plans joins and
# partition counts from real shuffle sizes; skew-join splitting protects
# joins on hot keys (one store or product may hold a large share of rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Session setting naming the run whose derived tables jobs read and write; by
# default each Spark application is its own run.  A restartable batch sets it
# so that a later application resumes the same run.
RUN_ID_CONF = "shelfwise.run.id"


def build_session(app_name: str = "shelfwise", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or a folder set with
    ``SparkContext.setCheckpointDir``).  Raises when neither is set, because
    persisted tables and stream state need storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(e.g. hdfs:///shelfwise or s3a://bucket/shelfwise)")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, data_dir: str, *parts: str, durable: bool = False) -> str:
    """Folder for the persisted outputs that belong to one input folder.

    The input folder is hashed into the path, so runs over different inputs
    never share tables.  Derived batch tables (star schema, features, models,
    plans) are scoped to the Spark application as well: one application
    builds each of them once and reuses it, and a new application rebuilds
    from the current input instead of trusting tables an earlier run left
    behind.  ``durable=True`` drops the application scope, for state that
    must outlive the application: stream checkpoints and the staged tables
    they feed, which a restarted stream resumes.
    """
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12] \
        if "://" not in data_dir else hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    run_id = spark.conf.get(RUN_ID_CONF, None) or spark.sparkContext.applicationId
    scope = [] if durable else ["runs", run_id]
    return "/".join([checkpoint_root(spark), "shelfwise", tag, *scope, *parts])


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back, so that every use sees the same rows."""
    path = f"{checkpoint_root(df.sparkSession)}/shelfwise/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parquet_exists(spark: SparkSession, path: str) -> bool:
    """True when a complete parquet table can be read at ``path``; errors other than its absence are raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
