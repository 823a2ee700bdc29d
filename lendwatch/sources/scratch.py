"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lendwatch.sources import filesystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="lendwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/lendwatch-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    temp_dir = new_scratch_path(spark, "staging")
    fs, hadoop_path = filesystem.resolve_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint so downstream steps do not recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to a temporary Parquet table and reads it back.

    Use this for results too large for a checkpoint, which has no compression or column pruning.
    A step's shuffle files are cleaned up as soon as its table is written. The tables are deleted
    on exit, so any DataFrame used after the `with` block must be materialized first.
    """
    with temporary_folder(spark) as staging_dir:

        def stage(df: DataFrame) -> DataFrame:
            path = f"{staging_dir}/{uuid.uuid4().hex}"
            previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            try:
                df.write.parquet(path)
            finally:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
            return spark.read.schema(df.schema).parquet(path)

        yield stage
