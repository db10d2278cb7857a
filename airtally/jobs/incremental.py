"""Incrementally updated tables that retain history beyond the two-file window.

Raw tables are append-only, so a file's row count shows whether it has changed; see `Workspace.audit_files`. Each table
commits its input row counts atomically with its data. A run processes only the delta, whether that is today's file,
a late-arriving file, late rows for an old file or the remainder of an interrupted run.
"""

from collections.abc import Mapping, Sequence
from itertools import batched, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airtally.markets import RawTables
from airtally.operators.joins import stack
from airtally.plans import cycles, history, staging
from airtally.plans.audit_files import (
    AuditFile,
    FileRowCounts,
    count_rows_per_file,
    in_files,
    latest_files_per_market,
    airing_date_filter,
)
from airtally.plans.mart import repartition_if_small
from airtally.sources.table import Table
from airtally.sources.warehouse import Warehouse
from airtally.sources.workspace import Workspace

# Batch size for backfills. Each batch is committed separately, so it survives a later failure.
CYCLES_PER_BATCH = 16


def get_cycle_table(warehouse: Warehouse, name: str = "cycle_flags") -> Table:
    """Return a table partitioned by market and cycle."""
    return warehouse.table("history", name, "mercado", "archivo_dia2")


def get_history_table(warehouse: Warehouse) -> Table:
    """Return the history table, which holds every spot ever reported."""
    return warehouse.table("history", "spots", "fecha_emision")


def update_cycles(
    keys_df: DataFrame,
    table: Table,
    statuses: Sequence[str] = cycles.STATUSES,
    redo: Sequence[AuditFile] = (),
    cycles_per_step: int = CYCLES_PER_BATCH,
    sizes: FileRowCounts | None = None,
) -> list[AuditFile]:
    """Compute and store flags for missing or stale cycles, and return the newer file of each.

    Cycles whose newer file is in `redo` are always recomputed. Only rows with one of the `statuses` are stored.
    Other cycles' partitions are not rewritten, and are only scanned to count rows if `sizes` is omitted.
    """
    cycle_inputs = _get_cycle_inputs(
        count_rows_per_file(keys_df) if sizes is None else sizes
    )
    stored_inputs = table.manifest().notes.get("cycles", [])
    pending_cycles = [
        newer
        for newer in cycle_inputs
        if cycle_inputs[newer] not in stored_inputs or newer in redo
    ]
    processed_inputs = [
        cycle_inputs[newer] for newer in cycle_inputs if newer not in pending_cycles
    ]
    if table.exists() and not pending_cycles:
        return []

    # If there are no cycles, run one empty batch to create the table.
    for batch in list(batched(pending_cycles, cycles_per_step)) or [()]:
        flags_df = _compute_cycle_flags(
            keys_df, {newer: cycle_inputs[newer] for newer in batch}
        )
        processed_inputs += map(cycle_inputs.get, batch)
        table.replace_partitions(
            flags_df.filter(col("status").isin(*statuses)),
            cleared=batch,
            notes={"cycles": processed_inputs},
        )
    return pending_cycles


def get_current_flags(work: Workspace, newest_only: bool = False) -> DataFrame:
    """Return flags for all cycles, or each market's latest. Reuse up-to-date stored flags and compute the rest."""
    table = get_cycle_table(work.warehouse)
    cycle_inputs = _get_cycle_inputs(work.audit_files())
    requested_cycles = (
        latest_files_per_market(cycle_inputs) if newest_only else list(cycle_inputs)
    )
    stored_inputs = table.manifest().notes.get("cycles", [])
    pending_inputs = {
        newer: cycle_inputs[newer]
        for newer in requested_cycles
        if cycle_inputs[newer] not in stored_inputs
    }
    flag_dfs = (
        [
            table.read().filter(
                in_files(set(requested_cycles) - set(pending_inputs), "archivo_dia2")
            )
        ]
        if table.exists()
        else []
    )
    if pending_inputs or not flag_dfs:
        flag_dfs.append(
            _compute_cycle_flags(cycles.extract_spot_keys(work.raw()), pending_inputs)
        )
    return stack(flag_dfs)


def update_history(
    raw_tables: RawTables, table: Table, sizes: FileRowCounts | None = None
) -> list[AuditFile]:
    """Upsert new or changed files into the spot history, and return those files.

    New spots are inserted, re-reported spots updated and retracted spots flagged; nothing is deleted. Only the
    affected airing date partitions are rewritten.
    """
    keys_df = cycles.extract_spot_keys(raw_tables)
    sizes = count_rows_per_file(keys_df) if sizes is None else sizes
    merged_row_counts = {
        AuditFile(*file): n_rows
        for file, n_rows in table.manifest().notes.get("files", [])
    }
    pending_files = [
        file for file in sizes if sizes[file] != merged_row_counts.get(file)
    ]

    existing_df = table.read() if table.exists() else None
    if existing_df is not None:
        if not pending_files:
            return []
        # Spots from the latest merged files can become invalid without appearing in a pending file.
        recheck_dates_df = existing_df.filter(
            in_files(latest_files_per_market(merged_row_counts))
        ).select("fecha_emision")
        existing_df = existing_df.filter(
            airing_date_filter(
                recheck_dates_df.union(
                    keys_df.filter(in_files(pending_files)).select("fecha_emision")
                )
            )
        )
    file_ids_by_market = {
        market: [file.file_id for file in pending_files if file.market == market.name]
        for market in raw_tables
    }
    spots_df = history.build_history(
        staging.filter_by_files(raw_tables, file_ids_by_market), existing_df
    )

    merged_row_counts |= sizes
    flagged_df = repartition_if_small(
        spots_df.withColumn("is_valid", history.still_valid(merged_row_counts))
    )
    table.replace_partitions(
        flagged_df, notes={"files": sorted(merged_row_counts.items())}
    )
    return pending_files


def _get_cycle_inputs(sizes: FileRowCounts) -> dict[AuditFile, list]:
    """Map each cycle's newer file to its inputs: the market, and both file ids with their row counts."""
    return {
        newer: [*older, sizes[older], newer.file_id, sizes[newer]]
        for older, newer in pairwise(sorted(sizes))
        if older.market == newer.market
    }


def _compute_cycle_flags(
    keys_df: DataFrame, cycle_inputs: Mapping[AuditFile, list]
) -> DataFrame:
    older_files = [
        AuditFile(market, file_id) for market, file_id, *_ in cycle_inputs.values()
    ]
    return cycles.cycle_flags(
        keys_df.filter(in_files([*cycle_inputs, *older_files]))
    ).filter(in_files(cycle_inputs, "archivo_dia2"))
