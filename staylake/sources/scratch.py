"""Materialization of intermediate results to shared storage, so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from staylake.sources.files import FileSystemClient


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="staylake-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under `spark.checkpoint.dir`. It is removed when the application ends."""
    scratch_dir = f"{_get_checkpoint_dir(spark).rstrip('/')}/staylake-{purpose}-{uuid.uuid4().hex}"
    FileSystemClient(spark).create_temporary_folder(scratch_dir)
    return scratch_dir


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back to avoid recomputation.

    Unlike a cache or an RDD checkpoint, Parquet gives readers column pruning and a known result
    size. `compression` defaults to the session's codec.
    """
    spark = rows.sparkSession
    path = f"{new_scratch_dir(spark, purpose)}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)
