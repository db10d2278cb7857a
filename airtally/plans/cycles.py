"""Audit cycles: compare every file with its predecessor, not just the latest two files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    explode,
    lag,
    lead,
    row_number,
    sort_array,
    xxhash64,
)

from airtally.markets import RawTables
from airtally.operators.joins import lookup
from airtally.operators.sieve import TAGS_COLUMN, DedupCandidates, pre_deduplicate
from airtally.plans import staging
from airtally.plans.reconcile import SPOT_KEY, with_spot_key
from airtally.plans.unify import unify
from airtally.sources.scratch import materialize

AUDIT_FILE_KEY = ("mercado", "archivo_fuente")
CYCLE_KEY = ("mercado", "archivo_dia1", "archivo_dia2")

# An audit file covers this many days before its date.
COVERAGE_DAYS = 14

# A spot's status in a cycle: in both files, only in the newer, or only in the older (out of coverage or retracted).
CONFIRMED = "confirmed"
ADDED = "added"
SLID_OUT = "slid_out"
RETRACTED = "retracted"
STATUSES = (CONFIRMED, ADDED, SLID_OUT, RETRACTED)


def extract_spot_keys(raw: RawTables, also: Sequence[str] = ()) -> DataFrame:
    """Select each raw row's source file, spot key and the unified columns in `also`. Supports streaming input."""
    unified = unify(staging.parse(table, market) for market, table in raw.items())
    return with_spot_key(unified).selectExpr("archivo_fuente", *SPOT_KEY, *also)


def collect_files_per_spot(keys: DataFrame) -> DataFrame:
    """Return one row per spot key, with the distinct ids of the daily files that report it in `files`."""
    file_id = col("archivo_fuente")
    ((resolved, unresolved),) = pre_deduplicate(
        DedupCandidates(
            keys.select(file_id, *SPOT_KEY), SPOT_KEY, file_id, array(file_id)
        )
    )
    # collect_set sorts by the grouping columns; a leading hash column makes that sort much cheaper.
    grouped = unresolved.groupBy(xxhash64(*SPOT_KEY).alias("_hash"), *SPOT_KEY)
    collected = grouped.agg(sort_array(collect_set(file_id)).alias("files")).drop(
        "_hash"
    )
    return collected.unionByName(
        resolved.selectExpr(*SPOT_KEY, f"{TAGS_COLUMN} AS files")
    )


def build_file_calendar(keys: DataFrame) -> DataFrame:
    """Return each audit file's earliest airing date, previous and next file, and `file_rank` (1 is the latest)."""
    latest_first_window = Window.partitionBy("mercado").orderBy(desc("archivo_fuente"))
    return keys.groupBy(*AUDIT_FILE_KEY).agg(
        F.min("fecha_emision").alias("edge_date"),
        lead("archivo_fuente").over(latest_first_window).alias("previous_file"),
        lag("archivo_fuente").over(latest_first_window).alias("next_file"),
        row_number().over(latest_first_window).alias("file_rank"),
    )


def cycle_flags(keys: DataFrame) -> DataFrame:
    """Return one row per cycle and spot key in either of its files, with `status` and `is_valid`.

    The keys are shuffled once regardless of the number of cycles, since a spot's file list determines all of its
    statuses. Each file in the list is evaluated as the older file of one cycle and as the newer file of another.
    """
    older_status_expr = f"""CASE WHEN next_file IS NULL THEN NULL
                        WHEN array_contains(files, next_file) THEN '{CONFIRMED}'
                        WHEN fecha_emision = edge_date THEN '{SLID_OUT}'
                        ELSE '{RETRACTED}' END"""
    newer_status_expr = f"IF(NOT array_contains(files, previous_file), '{ADDED}', NULL)"
    unpivot_expr = f"""stack(2, archivo_fuente, next_file, {older_status_expr}, previous_file, archivo_fuente, {newer_status_expr})
                   AS (archivo_dia1, archivo_dia2, status)"""
    return (
        collect_files_per_spot(keys)
        .withColumn("archivo_fuente", explode("files"))
        .transform(lookup, materialize(build_file_calendar(keys)), AUDIT_FILE_KEY)
        .selectExpr(*SPOT_KEY, unpivot_expr)
        .filter("status IS NOT NULL")
        .selectExpr(
            *CYCLE_KEY, *SPOT_KEY[1:], "status", f"status <> '{RETRACTED}' AS is_valid"
        )
    )
