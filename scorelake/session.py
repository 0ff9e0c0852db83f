"""Spark session setup and helpers for materializing intermediate results in shared storage."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Batch loads and streams run many short queries repeatedly. These settings reduce per-query overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# IDs and timestamps are mostly increasing, so they compress well with Parquet v2 delta encoding.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with adaptive query execution enabled. Cluster sizing is left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_DEFAULT_SPARK_CONF | dict(conf or {}))
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may do without the setting.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="scorelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/scorelake-{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_scratch_table(df: DataFrame, **options: str) -> DataFrame:
    """Like :func:`checkpoint`, but materialize as Parquet so that the optimizer sees the actual size.

    Iterative jobs need this: a checkpoint inherits its plan's size estimate, and estimates multiply
    with every join. Upstream shuffle files are cleaned up as soon as the table is written, so a
    multi-step job only needs enough local disk for its largest step. ``options`` are passed to the writer.
    """
    return _write_and_read_back(
        df, new_scratch_path(df.sparkSession, "table"), **options
    )


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`write_scratch_table`, but delete the table's directory when the context exits."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "temporary")
    materialized_df = _write_and_read_back(df, path)
    try:
        yield materialized_df
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config. Threads that concurrently set the same value never leak the override."""
    previous_value = spark.conf.get(key)
    if previous_value == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def _write_and_read_back(df: DataFrame, path: str, **options: str) -> DataFrame:
    spark = df.sparkSession
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
