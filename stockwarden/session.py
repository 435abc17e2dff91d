"""Spark session configuration and the shared directory for checkpoints and scratch output."""

import tempfile
import threading
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_LOCK = threading.Lock()

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, microsecond timestamps have statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams run the same plans for every micro-batch; these settings reduce planning overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the default settings, extended or overridden by `settings`."""
    builder = SparkSession.builder.appName("stockwarden")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if unset.

    On a cluster, it must be configured in `spark.checkpoint.dir`. Only local sessions fall back
    to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="stockwarden-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{ensure_shared_folder(spark).rstrip('/')}/stockwarden-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so the result survives executor loss.

    The upstream shuffle files are never read again, so Spark is told to clean them up immediately.
    """
    spark = df.sparkSession
    ensure_shared_folder(spark)
    with _SETTING_LOCK:
        original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        # A plan captures the setting on creation, so the session value can be restored right away.
        df_with_cleanup = df.select("*")
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)
    return df_with_cleanup.checkpoint()


def materialize_iteration(df: DataFrame) -> DataFrame:
    """Checkpoint `df` between loop iterations and discard its plan statistics.

    A checkpoint inherits its plan's size estimate, and each join multiplies these estimates. If
    kept, they reach millions of digits after a dozen iterations and planning takes minutes.
    """
    spark, jdf = df.sparkSession, materialize(df)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )
