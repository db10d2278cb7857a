"""Helpers for reading input tables as streams and processing each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, size
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airtally.markets import MARKETS, Market, RawTables
from airtally.operators.joins import stack
from airtally.plans import cycles
from airtally.schemas import INBOX_LINES
from airtally.sources.inputs import table_path
from airtally.sources.location import Location
from airtally.sources.raw_store import RawStore
from airtally.sources.scratch import short_lived
from airtally.sources.table import Table
from airtally.sources.warehouse import Warehouse

# Maximum bytes read from each source per micro-batch, unless `files_per_batch` is set.
BYTES_PER_BATCH = 256 * 1024**3


def raw_streams(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> RawTables:
    """Read a data directory's raw tables as streams."""
    return {
        market: _read_parquet_stream(
            spark,
            table_path(data_dir, market.raw_table),
            market.raw_schema,
            files_per_batch,
        )
        for market in MARKETS
    }


def inbox_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a data directory's inbox table as a stream."""
    return _read_parquet_stream(
        spark, table_path(data_dir, "inbox_lines"), INBOX_LINES, files_per_batch
    )


def restore_empty_file_ids(table: Table) -> DataFrame:
    """Read a table partitioned by `archivo_fuente`, restoring the empty ids that partitioning stores as null."""
    return table.read().fillna({"archivo_fuente": ""})


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Call `handler(batch_df, batch_label)` for each micro-batch. A replayed batch has the same rows and label.

    If `every` is a trigger interval such as `"5 minutes"`, the query keeps running; otherwise it stops after processing
    all available data. The checkpoint is stored in the warehouse, alongside the tables whose progress it tracks.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived(warehouse.spark):
            handler(batch_df, f"{name}-{batch_id}")

    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", warehouse.path("checkpoints", name)
    ).start()


def start_raw(
    raw: RawTables,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Run `start` on the spot keys (`cycles.extract_spot_keys`) of the `raw` streams and the warehouse's deliveries.

    A load is committed once its manifest exists, so the manifests are streamed instead of the data files. Each identifies
    the load it added, so the checkpoint alone determines which loads belong to a batch, even on replay.
    """
    store = RawStore(warehouse)
    keys_df = cycles.extract_spot_keys(raw)
    for market in raw:
        manifests_df = warehouse.spark.readStream.text(
            f"{store.table(market).path}/_manifests/*.json"
        )
        load_index = (
            size(from_json("value", "folders map<string, string>")["folders"]) - 1
        )
        loads_df = manifests_df.select(
            lit(market.name).alias("mercado"), load_index.alias("load")
        )
        keys_df = keys_df.unionByName(loads_df, allowMissingColumns=True)

    def process_with_loads(batch_df: DataFrame, batch_label: str) -> None:
        batch_keys_df = batch_df.filter("load IS NULL").drop("load")
        if loaded_tables := _read_loaded_lines(store, batch_df):
            empty_tables = {
                market: warehouse.spark.createDataFrame([], market.raw_schema)
                for market in MARKETS
            }
            batch_keys_df = batch_keys_df.unionByName(
                cycles.extract_spot_keys(empty_tables | loaded_tables)
            )
        handler(batch_keys_df, batch_label)

    return start(keys_df, warehouse, name, process_with_loads, every)


def _read_loaded_lines(store: RawStore, batch_df: DataFrame) -> RawTables:
    """Read the valid lines of the loads referenced in `batch_df`. Scans the batch once, unless the store has no loads."""
    if not any(store.table(market).exists() for market in MARKETS):
        return {}
    load_refs = batch_df.filter("load IS NOT NULL").select("mercado", "load").collect()
    loads = {
        market: {load for name, load in load_refs if name == market.name}
        for market in MARKETS
    }
    return {
        market: stack(
            store.loaded_lines(market, load_range)
            for load_range in _consecutive_ranges(ids)
        )
        for market, ids in loads.items()
        if ids
    }


def _consecutive_ranges(indices: set[int]) -> list[slice]:
    """Group consecutive `indices` into slices, so that a backlog of loads is read in a single scan."""
    successors = {index + 1 for index in indices}
    return [
        slice(first, stop)
        for first, stop in zip(
            sorted(indices - successors), sorted(successors - indices)
        )
    ]


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    reader = spark.readStream.schema(schema).options(**rate_limit)
    location = Location(spark, path)
    if location.exists() and not location.is_folder():
        # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
