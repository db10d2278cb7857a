"""Entry points that run the streaming jobs on a data directory's input tables until all available data is processed.

Each job writes to the warehouse at `target`, or by default to a new warehouse in the cluster's shared directory.
When rerun on the same warehouse, a job resumes from its checkpoint and reads only new files. If `every` is set to a
trigger interval such as `"5 minutes"`, it keeps polling for new files instead of stopping. Deliveries loaded
into the warehouse, by batch or streaming jobs, are included as raw rows.
"""

from pyspark.sql import DataFrame, SparkSession

from airtally import models
from airtally.sources.workspace import Workspace
from airtally.streaming import hourly, ingest, mart, retractions
from airtally.streaming.runner import inbox_stream, raw_streams


def stream_audit_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load both markets' deliveries as a stream, appending each line to its raw table exactly once."""
    workspace = Workspace.open(spark, data_dir, target)
    ingest.start(
        inbox_stream(spark, workspace.data_dir), workspace.warehouse, every
    ).awaitTermination()
    return ingest.loaded_lines(workspace.warehouse)


def stream_retractions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track retracted spots per market and cycle as audit files stream in."""
    workspace = Workspace.open(spark, data_dir, target)
    retractions.start(
        raw_streams(spark, workspace.data_dir), workspace.warehouse, every
    ).awaitTermination()
    return retractions.read_retractions(workspace.warehouse)


def stream_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Refresh the published mart as raw rows stream in."""
    workspace = Workspace.open(spark, data_dir, target)
    mart.start(
        raw_streams(spark, workspace.data_dir), workspace, every
    ).awaitTermination()
    return models.MART.read(workspace.warehouse)


def stream_hourly_spots(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain an exact count of distinct spots per market and airing hour as raw rows stream in."""
    workspace = Workspace.open(spark, data_dir, target)
    hourly.start(
        raw_streams(spark, workspace.data_dir), workspace.warehouse, every
    ).awaitTermination()
    return hourly.counts_table(workspace.warehouse).read()
