"""Spot history: the latest record of every spot ever reported.

A history row is a unified row plus `files`, the ids of the files that contain the spot, and `on_edge`, whether it
aired on the earliest date of its source file. These two columns make merging files idempotent and
order-independent.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    flatten,
    sort_array,
)

from airtally.markets import Market, RawTables
from airtally.operators.dedup import min_row_per_key
from airtally.operators.joins import lookup, stack
from airtally.operators.sieve import TAGS_COLUMN, DedupCandidates, pre_deduplicate
from airtally.plans import cycles, staging
from airtally.plans.audit_files import AuditFile, in_files, latest_files_per_market
from airtally.plans.cycles import AUDIT_FILE_KEY
from airtally.plans.reconcile import (
    build_dedup_candidates,
    unify_resolved_spots,
    spot_key,
)
from airtally.plans.unify import UNIFIED_COLUMNS, unify
from airtally.sources.scratch import materialize


def build_history(
    raw: RawTables,
    stored_history: DataFrame | None = None,
    columns: Sequence[str] = UNIFIED_COLUMNS,
) -> DataFrame:
    """Build the history of the `raw` files and upsert it into `stored_history`, if given. Files must be complete.

    The row with the highest file id is kept; merging a file again replaces its earlier rows. For large tables, full
    rows are shuffled only for spots with duplicates in their latest file: once by raw key, then once by spot key
    together with the stored rows.
    """
    stored_dfs = (
        []
        if stored_history is None
        else [
            stored_history.selectExpr(
                *columns, "files", "on_edge", "true AS was_stored"
            )
        ]
    )
    calendar = materialize(
        cycles.build_file_calendar(stack([cycles.extract_spot_keys(raw), *stored_dfs]))
    )
    file_ranks = calendar.select(*AUDIT_FILE_KEY, "file_rank")

    dedup_results = pre_deduplicate(
        *(
            build_dedup_candidates(table, market, tags=array("archivo_fuente"))
            for market, table in raw.items()
        ),
        *(
            DedupCandidates(df, spot_key(), col("archivo_fuente"), tags=col("files"))
            for df in stored_dfs
        ),
    )
    results_by_market = dict(zip(raw, dedup_results))
    stored_results = dedup_results[len(raw) :]
    on_edge_expr = "coalesce(fecha_emision = edge_date, false) AS on_edge"
    incoming_resolved = lookup(
        unify_resolved_spots(results_by_market), calendar, AUDIT_FILE_KEY
    ).selectExpr(*columns, on_edge_expr, TAGS_COLUMN)
    resolved = stack(
        [incoming_resolved, *(result.settled for result in stored_results)]
    ).withColumn("files", col(TAGS_COLUMN))

    latest_dfs = (
        _latest_per_raw_key(result.contested, market, file_ranks)
        for market, result in results_by_market.items()
    )
    incoming_unresolved = lookup(
        unify(latest_dfs, also=["files"]), calendar, AUDIT_FILE_KEY
    ).selectExpr("file_rank", "false AS was_stored", *columns, on_edge_expr, "files")
    unresolved = stack(
        [
            incoming_unresolved,
            *(
                lookup(result.contested, file_ranks, AUDIT_FILE_KEY)
                for result in stored_results
            ),
        ]
    )
    all_files = sort_array(array_distinct(flatten(collect_set("files"))))
    return stack(
        [resolved, min_row_per_key(unresolved, spot_key(), files=all_files)]
    ).select(*columns, "files", "on_edge")


def still_valid(files: Iterable[AuditFile]) -> Column:
    """Return a predicate for valid history rows: in their market's latest of `files`, or aged out of coverage."""
    return in_files(latest_files_per_market(files)) | col("on_edge")


def project_history(history: DataFrame) -> DataFrame:
    """Select a flagged history's published columns, replacing the merge metadata with `first_file` and `n_files`."""
    return history.selectExpr(
        *UNIFIED_COLUMNS,
        "is_valid",
        "files[0] AS first_file",
        "bigint(size(files)) AS n_files",
    )


def _latest_per_raw_key(
    table: DataFrame, market: Market, file_ranks: DataFrame
) -> DataFrame:
    """Deduplicate like `staging.deduplicate_across_files` and parse, adding the `files` that contain each raw key."""
    market_ranks = file_ranks.filter(col("mercado") == market.name)
    ranked = lookup(table, market_ranks, ["archivo_fuente"]).selectExpr(
        "file_rank", *market.raw_schema.names
    )
    latest = min_row_per_key(
        ranked, market.repeat_key, files=sort_array(collect_set("archivo_fuente"))
    )
    return staging.parse(latest, market, also=["files"])
