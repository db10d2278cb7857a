"""Streaming detection of retracted spots."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airtally.jobs import incremental
from airtally.markets import MARKETS, RawTables
from airtally.plans import cycles
from airtally.plans.audit_files import AuditFile, FileRowCounts
from airtally.sources.inputs import count_files_per_partition
from airtally.sources.table import Table
from airtally.sources.warehouse import Warehouse
from airtally.streaming import runner

_QUERY_NAME = "retractions"


def start(
    raw: RawTables, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Reconcile each file with its predecessor as `raw` rows stream in.

    The state table holds the keys seen so far per file. New rows for a file, or an out-of-order file, recompute
    only the two adjacent cycles, which also clears any retraction flags that the new data invalidates.
    """
    state_table = warehouse.table(
        "streaming", "keys_per_file", "mercado", "archivo_fuente"
    )
    output_table = incremental.get_cycle_table(warehouse, _QUERY_NAME)

    def reconcile_batch(keys_df: DataFrame, batch_label: str) -> None:
        state_table.append(keys_df, batch_label)
        incremental.update_cycles(
            runner.restore_empty_file_ids(state_table),
            output_table,
            [cycles.RETRACTED],
            sizes=_partition_file_counts(state_table),
        )

    return runner.start_raw(raw, warehouse, _QUERY_NAME, reconcile_batch, every)


def read_retractions(warehouse: Warehouse) -> DataFrame:
    """Read the stored retractions, one row per cycle and retracted spot key."""
    return (
        incremental.get_cycle_table(warehouse, _QUERY_NAME)
        .read()
        .drop("status", "is_valid")
    )


def _partition_file_counts(state_table: Table) -> FileRowCounts | None:
    """Count data files per audit file from partition paths, without a scan. Return None if a path has no numeric id."""
    data_files = state_table.read().inputFiles()
    sizes = {}
    for market in MARKETS:
        file_counts = count_files_per_partition(
            file for file in data_files if f"/mercado={market.name}/" in file
        )
        if file_counts is None:
            return None
        sizes |= {
            AuditFile(market.name, file_id): size
            for file_id, size in file_counts.items()
        }
    return sizes
