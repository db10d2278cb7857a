"""A daily incremental mart that retains the last published version of each spot.

Each audit date defines a run, which builds the mart from each market's two latest files as of that date. The table has
one row per spot ever reported, taken from the latest run that contained it. The manifest records each run's input
files, so a run is reprocessed only if late-arriving files or rows change it.
"""

from collections.abc import Container, Mapping, Sequence
from functools import partial, reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from airtally.concurrency import run_concurrently
from airtally.jobs import incremental
from airtally.markets import MARKETS
from airtally.operators.dedup import first_per_key
from airtally.operators.joins import stack
from airtally.operators.sieve import TAGS_COLUMN, DedupCandidates, pre_deduplicate
from airtally.plans import cycles, mart, staging
from airtally.plans.audit_files import (
    AuditFile,
    FileRowCounts,
    in_files,
    latest_files_per_market,
    airing_date_filter,
)
from airtally.plans.costs import impute_costs
from airtally.plans.names import normalize_names
from airtally.plans.reconcile import SPOT_KEY, flagged_spot_rows
from airtally.sources.scratch import COMPACT_CODEC, materialize, short_lived
from airtally.sources.table import Table
from airtally.sources.warehouse import Warehouse
from airtally.sources.workspace import Workspace

# Batch size for backfills. Each batch is committed separately, so it survives a later failure.
RUNS_PER_BATCH = 8

FilesByRun = Mapping[str, list[AuditFile]]


def get_incremental_mart_table(warehouse: Warehouse) -> Table:
    """Return the incremental mart table: the mart columns, `key_duration` and the `last_run` containing each spot."""
    return warehouse.table("history", "mart", "fecha_emision")


def update_incremental_mart(work: Workspace) -> list[str]:
    """Apply and return new or changed runs. If the latest run is new, it is applied last in its own batch."""
    table = get_incremental_mart_table(work.warehouse)
    row_counts = work.audit_files()
    incremental.update_cycles(
        cycles.extract_spot_keys(work.raw()),
        incremental.get_cycle_table(work.warehouse),
        sizes=row_counts,
    )
    runs = _group_files_by_run(row_counts)
    run_inputs = {
        run: [[*file, row_counts[file]] for file in files]
        for run, files in runs.items()
    }
    applied_runs = table.manifest().notes.get("runs", {})
    changed_runs = {run for run in runs if run_inputs[run] != applied_runs.get(run)}
    # A late file can displace another from a run. The displaced file's spots fall back to the last run that includes it.
    last_run_by_file = {file: run for run, files in runs.items() for file in files}
    for run in list(changed_runs):
        changed_runs.update(
            last_run_by_file[market, file_id]
            for market, file_id, _ in applied_runs.get(run, [])
        )

    pending_runs = sorted(changed_runs)
    if pending_runs or not table.exists():
        for batch in _batch_pending_runs(pending_runs, applied_runs):
            applied_runs |= {run: run_inputs[run] for run in batch}
            with short_lived(work.warehouse.spark):
                # If there are no files, apply one empty run to create the table.
                _upsert_runs(
                    work,
                    {run: runs[run] for run in batch} or {"": []},
                    {"runs": applied_runs},
                )
    return pending_runs


def _group_files_by_run(row_counts: FileRowCounts) -> FilesByRun:
    runs, latest_files = {}, []
    for file in sorted(row_counts, key=lambda file: file.file_id):
        runs[file.file_id] = latest_files = latest_files_per_market(
            [*latest_files, file], staging.FILES_PER_CYCLE
        )
    return runs


def _batch_pending_runs(
    pending_runs: list[str], applied_runs: Container[str]
) -> list[Sequence[str]]:
    """Split pending runs into batches.

    Reprocessed runs share one batch with all earlier pending runs, so readers never see a spot temporarily disappear.
    """
    reprocess_end = max(
        (index + 1 for index, run in enumerate(pending_runs) if run in applied_runs),
        default=0,
    )
    new_runs = pending_runs[reprocess_end:]
    return [
        batch
        for batch in (
            pending_runs[:reprocess_end],
            *batched(new_runs[:-1], RUNS_PER_BATCH),
            new_runs[-1:],
        )
        if batch
    ] or [[]]


def _upsert_runs(work: Workspace, runs: FilesByRun, metadata: dict) -> None:
    """Upsert the rows of `runs`, reading and rewriting only the affected airing date partitions."""
    table = get_incremental_mart_table(work.warehouse)
    source_dfs = run_concurrently(
        work.warehouse.spark,
        *(partial(_build_run_rows, work, run, runs) for run in runs)
    )
    if table.exists():
        is_retained = ~col("last_run").isin(*runs) & ~_is_superseded(runs)
        source_dfs.append(
            table.read().filter(airing_date_filter(stack(source_dfs)) & is_retained)
        )
    dedup_key = [
        expr("coalesce(version, '')") if name == "version" else name
        for name in SPOT_KEY
    ]
    unique_df, candidates_df = map(
        stack,
        zip(
            *pre_deduplicate(
                *(DedupCandidates(df, dedup_key, col("last_run")) for df in source_dfs)
            )
        ),
    )
    deduplicated_df = stack(
        [
            unique_df.drop(TAGS_COLUMN),
            first_per_key(candidates_df, dedup_key, [desc("last_run")]),
        ]
    )
    table.replace_partitions(mart.cluster_for_storage(deduplicated_df), notes=metadata)


def _is_superseded(runs: FilesByRun) -> Column:
    """Return a predicate for rows whose source file, and therefore spot, is also in a later run in `runs`."""
    return reduce(
        or_, (in_files(files) & (col("last_run") < run) for run, files in runs.items())
    )


def _build_run_rows(work: Workspace, run: str, runs: FilesByRun) -> DataFrame:
    """Build the mart rows for `run`, taking validity from the stored cycle flags and excluding superseded rows."""
    files = runs[run]
    file_ids_by_market = {
        market: [file.file_id for file in files if file.market == market.name]
        for market in MARKETS
    }
    flags_df = (
        incremental.get_cycle_table(work.warehouse)
        .read()
        .filter(in_files(latest_files_per_market(files), "archivo_dia2"))
    )
    retracted_keys_df = flags_df.filter("NOT is_valid").select(*SPOT_KEY)
    spots_df = flagged_spot_rows(
        staging.filter_by_files(work.raw(), file_ids_by_market),
        retracted_keys_df,
        mart.SOURCE_COLUMNS,
    )
    normalized_df = normalize_names(
        impute_costs(mart.assign_daypart(spots_df)), work.dictionaries()
    )
    run_df = normalized_df.select(
        *mart.MART_COLUMNS, "key_duration", lit(run).alias("last_run")
    )
    return materialize(run_df.filter(~_is_superseded(runs)), COMPACT_CODEC)
