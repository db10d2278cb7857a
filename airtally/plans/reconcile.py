"""Reconciliation: deduplicate spots across a market's two audit files and flag whether each is still valid.

The older file is `dia1` and the newer `dia2`. Their coverage differs by one day, so a spot found only in `dia1`
has either aged out of coverage, if it aired on that file's earliest date (the edge date), or been retracted by
the provider as a false positive.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, lit, min_by, struct

from airtally.markets import MARKETS, Market, RawTables
from airtally.operators.dedup import first_per_key, tie_break_order
from airtally.operators.joins import lookup, stack
from airtally.operators.sieve import (
    TAGS_COLUMN,
    DedupCandidates,
    DedupResult,
    pre_deduplicate,
)
from airtally.plans import staging
from airtally.plans.unify import UNIFIED_COLUMNS, unify
from airtally.sources.scratch import materialize

# Identifies a spot across files. City and medium are excluded: an airing detected in two cities is one spot.
SPOT_KEY = (
    "mercado",
    "fecha_emision",
    "hora_emision",
    "canal_raw",
    "marca_raw",
    "version",
    "key_duration",
)


def spot_key() -> list[Column | str]:
    """Return the spot key expressions for unified rows. A null version is treated as an empty string."""
    derived = _derived_key_parts()
    return [derived.get(name, name) for name in SPOT_KEY]


def with_spot_key(unified: DataFrame) -> DataFrame:
    """Set the derived `SPOT_KEY` columns on unified rows."""
    return unified.withColumns(_derived_key_parts())


def build_dedup_candidates(
    table: DataFrame, market: Market, tags: Column | None = None
) -> DedupCandidates:
    """Prepare a market's raw rows for deduplication by `spot_key`, ranked by source file."""
    staged_exprs = {
        "mercado": lit(market.name),
        **_derived_key_parts(),
        **market.raw_names,
        **market.derived(),
    }
    staged_exprs["key_duration"] = staged_exprs[market.key_duration]
    return DedupCandidates(
        table, [staged_exprs[name] for name in SPOT_KEY], col("archivo_fuente"), tags
    )


def unify_resolved_spots(results_by_market: Mapping[Market, DedupResult]) -> DataFrame:
    """Parse and unify the resolved rows, which are unique in their spot's latest file, keeping `TAGS_COLUMN`."""
    return unify(
        (
            staging.parse(result.settled, market, also=[TAGS_COLUMN])
            for market, result in results_by_market.items()
        ),
        also=[TAGS_COLUMN],
    )


def deduplicate_spots(unified: DataFrame) -> DataFrame:
    """Keep one row per spot from the latest file that contains it, breaking ties on the remaining columns."""
    return first_per_key(
        unified, spot_key(), [desc("archivo_fuente"), *_tiebreak_order(unified)]
    )


def deduplicate_spots_per_file(unified: DataFrame) -> DataFrame:
    """Keep one row per file and spot, breaking ties on the remaining columns."""
    return first_per_key(
        unified, ["archivo_fuente", *spot_key()], _tiebreak_order(unified)
    )


def get_audit_cycle(unified: DataFrame) -> DataFrame:
    """Return one row per market with its older and newer file ids and the older file's earliest airing date."""
    files = unified.groupBy("mercado", "archivo_fuente").agg(
        F.min("fecha_emision").alias("first_date")
    )
    return files.groupBy("mercado").agg(
        F.min("archivo_fuente").alias("archivo_dia1"),
        F.max("archivo_fuente").alias("archivo_dia2"),
        min_by("first_date", "archivo_fuente").alias("edge_date"),
    )


def flag_validity(spots: DataFrame, cycle: DataFrame) -> DataFrame:
    """Add a non-null `is_valid` flag, true if the spot is in the newer file or aired on the edge date."""
    is_valid_expr = "coalesce(archivo_fuente = archivo_dia2 OR fecha_emision = edge_date, false) AS is_valid"
    # Safe to broadcast: the cycle has one row per entry of MARKETS.
    return spots.join(broadcast(cycle), "mercado", "left").selectExpr(
        *spots.columns, is_valid_expr
    )


def reconcile(unified: DataFrame) -> DataFrame:
    """Reconcile a unified table that contains at most two files per market."""
    ((resolved, unresolved),) = pre_deduplicate(
        DedupCandidates(unified, spot_key(), col("archivo_fuente"))
    )
    return flag_validity(
        stack([resolved.drop(TAGS_COLUMN), deduplicate_spots(unresolved)]),
        get_audit_cycle(unified),
    )


def latest_spot_rows(
    raw: RawTables, columns: Sequence[str] = UNIFIED_COLUMNS
) -> DataFrame:
    """Compute the result of `deduplicate_spots` directly from any number of raw files.

    For large files, full rows are shuffled only for spots with duplicates in their latest file. Ties are broken
    in column order, so omitting trailing `columns` doesn't affect the values of the others.
    """
    results_by_market = dict(
        zip(
            raw,
            pre_deduplicate(
                *(
                    build_dedup_candidates(table, market)
                    for market, table in raw.items()
                )
            ),
        )
    )
    return stack(
        [
            unify_resolved_spots(results_by_market).selectExpr(*columns),
            _deduplicate_unresolved_spots(results_by_market, columns),
        ]
    )


def flagged_spot_rows(
    raw: RawTables, retracted_keys: DataFrame, columns: Sequence[str] = UNIFIED_COLUMNS
) -> DataFrame:
    """Return `latest_spot_rows` with `key_duration` and an `is_valid` flag that is false for `retracted_keys`.

    The result can be read repeatedly without shuffling the spots again.
    """
    retraction_candidates = DedupCandidates(
        materialize(retracted_keys),
        SPOT_KEY,
        lit(None).cast("string"),
        array(lit("retracted")),
    )
    retractions, *dedup_results = pre_deduplicate(
        retraction_candidates,
        *(build_dedup_candidates(table, market) for market, table in raw.items()),
    )
    results_by_market = dict(zip(raw, dedup_results))
    resolved = unify_resolved_spots(results_by_market).selectExpr(
        *columns, f"size({TAGS_COLUMN}) = 0 AS is_valid"
    )

    key_exprs = {name: col(name) for name in SPOT_KEY} | _derived_key_parts()
    join_key = struct(*(expr.alias(name) for name, expr in key_exprs.items()))
    invalid_keys = retractions.contested.select(
        struct(*SPOT_KEY).alias("key"), lit(False).alias("is_valid")
    )
    deduplicated = lookup(
        _deduplicate_unresolved_spots(results_by_market, columns).withColumn(
            "key", join_key
        ),
        invalid_keys,
        ["key"],
    ).drop("key")
    spots = stack([resolved, materialize(deduplicated.fillna({"is_valid": True}))])
    return spots.withColumn("key_duration", key_exprs["key_duration"])


def reconcile_raw(
    raw: RawTables, columns: Sequence[str] = UNIFIED_COLUMNS
) -> DataFrame:
    """Reconcile raw tables. Equivalent to running staging, `unify` and `reconcile`, but with less shuffling."""
    file_ids = staging.get_latest_file_ids(raw)
    spots = latest_spot_rows(staging.filter_by_files(raw, file_ids), columns)
    return flag_validity(spots, _audit_cycle_from_files(raw, file_ids))


def _deduplicate_unresolved_spots(
    results_by_market: Mapping[Market, DedupResult], columns: Sequence[str]
) -> DataFrame:
    """Drop duplicate and superseded rows in one shuffle, then merge the raw variants of each spot key in a second."""
    latest_dfs = (
        staging.parse(
            staging.deduplicate_across_files(result.contested, market), market
        )
        for market, result in results_by_market.items()
    )
    return deduplicate_spots(unify(latest_dfs).selectExpr(*columns))


def _audit_cycle_from_files(raw: RawTables, file_ids: staging.FileIds) -> DataFrame:
    """Build the cycle for `flag_validity` from known file ids, reading only the older file's dates."""
    older_tables = staging.filter_by_files(
        raw, {market: ids[1:] for market, ids in file_ids.items()}
    )
    return stack(
        table.agg(
            lit(market.name).alias("mercado"),
            lit(max(file_ids[market], default="")).alias("archivo_dia2"),
            F.min(market.derived()["fecha_emision"]).alias("edge_date"),
        )
        for market, table in older_tables.items()
    )


def _derived_key_parts() -> dict[str, Column]:
    duration_cases = " ".join(
        f"WHEN '{market.name}' THEN {market.key_duration}" for market in MARKETS
    )
    return {
        "version": F.expr("coalesce(version, '')"),
        "key_duration": F.expr(f"CASE mercado {duration_cases} END"),
    }


def _tiebreak_order(unified: DataFrame) -> list[Column]:
    equal_within_file = {"archivo_fuente", *SPOT_KEY} - {"version"}
    return tie_break_order(
        name for name in unified.columns if name not in equal_within_file
    )
