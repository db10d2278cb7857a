"""Scratch storage in the directory shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from airtally.sources.location import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# For large spot tables: compresses names and transcripts much better than the default codec.
COMPACT_CODEC = "zstd"

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airtally-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Write `df` to the shared directory and return a DataFrame that reads it back.

    Unlike a cache, the result survives executor loss. Parquet lets later reads prune columns, and Spark
    decides whether to broadcast the result from its actual size. The files are kept until the application
    or the enclosing `short_lived` block exits.
    """
    spark = df.sparkSession
    scratch_dir = _scoped_folder.get() or _application_folder(
        spark, shared_folder(spark)
    )
    path = f"{scratch_dir.path}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so it doesn't accumulate in a long-running application."""
    scratch_dir = TemporaryFolder(spark, shared_folder(spark))
    token = _scoped_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        scratch_dir.discard()


@lru_cache(maxsize=8)
def _application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)
