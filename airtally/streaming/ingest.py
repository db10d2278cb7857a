"""Streaming ingestion of deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airtally.jobs.ingest import load_deliveries
from airtally.markets import MARKETS
from airtally.operators.joins import stack
from airtally.sources import drop_folder
from airtally.sources.raw_store import RawStore
from airtally.sources.warehouse import Warehouse
from airtally.streaming import runner


def start(
    lines_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each streamed inbox line to its market's raw table, or quarantine it, exactly once.

    Lines that are already stored are skipped, whether they came from a replayed micro-batch or the batch job.
    """
    return runner.start(
        lines_df,
        warehouse,
        "ingest",
        lambda batch_df, _: load_deliveries(batch_df, warehouse),
        every,
    )


def watch_folder(
    folder: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest the provider's CSV files as they arrive in a drop folder; see `start`."""

    def load_batch(batch_df: DataFrame, _: str) -> None:
        load_deliveries(drop_folder.as_inbox_lines(batch_df), warehouse)

    return runner.start(
        drop_folder.scan_lines(warehouse.spark.readStream, folder),
        warehouse,
        "watch",
        load_batch,
        every,
    )


def loaded_lines(warehouse: Warehouse) -> DataFrame:
    """Union the stored valid lines of all markets, with common names for the columns that identify a spot."""
    store = RawStore(warehouse)
    return stack(
        store.loaded_lines(market).selectExpr(
            "line_id",
            "mercado",
            "archivo_fuente",
            "updated_at",
            f"{market.raw_names['canal_raw']} AS canal",
            "marca",
            "version",
            f"{market.raw_names[market.key_duration]} AS duracion",
        )
        for market in MARKETS
    )
