"""Staging: select a market's current audit files, deduplicate rows and cast columns to their types."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from airtally.markets import Market, RawTables
from airtally.operators.dedup import first_per_key, tie_break_order
from airtally.operators.joins import stack
from airtally.operators.sieve import TAGS_COLUMN, DedupCandidates, pre_deduplicate

FILES_PER_CYCLE = 2

FileIds = Mapping[Market, Sequence[str]]


def get_latest_file_ids(raw: RawTables, count: int = FILES_PER_CYCLE) -> FileIds:
    """Return each market's `count` latest file ids, newest first. Files are ordered by id, not by load time."""
    latest_files = stack(
        table.groupBy("archivo_fuente")
        .agg(lit(market.name).alias("mercado"))
        .orderBy(desc("archivo_fuente"))
        .limit(count)
        for market, table in raw.items()
    ).collect()
    return {
        market: sorted(
            (row.archivo_fuente for row in latest_files if row.mercado == market.name),
            reverse=True,
        )
        for market in raw
    }


def filter_by_files(raw: RawTables, file_ids: FileIds) -> RawTables:
    """Keep the rows of the given files. The ids are literals, so the scan can prune the rest of the history."""
    return {
        market: table.filter(col("archivo_fuente").isin(*file_ids[market]))
        for market, table in raw.items()
    }


def filter_current_files(raw: RawTables) -> RawTables:
    """Keep the rows of each market's two latest files."""
    return filter_by_files(raw, get_latest_file_ids(raw))


def deduplicate_within_files(table: DataFrame, market: Market) -> DataFrame:
    """Keep one raw row per file and `market.repeat_key`, breaking ties on the remaining columns."""
    dedup_key = ["archivo_fuente", *market.repeat_key]
    ((resolved, unresolved),) = pre_deduplicate(
        DedupCandidates(table, dedup_key, col("archivo_fuente"))
    )
    return stack(
        [
            resolved.drop(TAGS_COLUMN),
            first_per_key(unresolved, dedup_key, _raw_tiebreak_order(market)),
        ]
    )


def deduplicate_across_files(table: DataFrame, market: Market) -> DataFrame:
    """Keep the latest file's row per `market.repeat_key`, breaking ties as in `deduplicate_within_files`."""
    return first_per_key(
        table, market.repeat_key, [desc("archivo_fuente"), *_raw_tiebreak_order(market)]
    )


def parse(table: DataFrame, market: Market, also: Sequence[str] = ()) -> DataFrame:
    """Rename and cast a market's raw columns, keeping `also`. Unparseable values become null; no rows are dropped."""
    staged_exprs = [
        f"{market.raw_names.get(name, name)} AS {name}"
        for name in market.staged_columns
    ]
    return table.withColumns(
        {"mercado": lit(market.name), **market.derived()}
    ).selectExpr(*staged_exprs, *also)


def stage(raw: RawTables) -> dict[Market, DataFrame]:
    """Build each market's staging model by deduplicating and parsing its two latest files."""
    return {
        market: parse(deduplicate_within_files(table, market), market)
        for market, table in filter_current_files(raw).items()
    }


def _raw_tiebreak_order(market: Market) -> list[Column]:
    return tie_break_order(
        name for name in market.raw_schema.names[1:] if name not in market.repeat_key
    )
