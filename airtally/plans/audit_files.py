"""Helpers to identify and filter audit files in tables with `mercado` and `archivo_fuente` columns."""

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit


class AuditFile(NamedTuple):
    """An audit file, identified by market and file ID."""

    market: str
    file_id: str


# A count per file that increases whenever the file grows.
FileRowCounts = dict[AuditFile, int]


def count_rows_per_file(df: DataFrame) -> FileRowCounts:
    """Return row counts sorted by file. Only one entry per market and day is collected, regardless of file size."""
    counts = df.groupBy("mercado", "archivo_fuente").count().collect()
    return {
        AuditFile(market, file_id): n_rows for market, file_id, n_rows in sorted(counts)
    }


def latest_files_per_market(files: Iterable[AuditFile], n: int = 1) -> list[AuditFile]:
    """Return the latest `n` files for each market, by file ID."""
    return [
        AuditFile(market, file_id)
        for market, ids in _group_ids_by_market(files).items()
        for file_id in ids[-n:]
    ]


def in_files(files: Iterable[AuditFile], column: str = "archivo_fuente") -> Column:
    """Build a predicate that matches rows from `files`. The IDs are literals, which enables partition pruning."""
    filters = [
        (col("mercado") == market) & col(column).isin(*ids)
        for market, ids in _group_ids_by_market(files).items()
    ]
    return reduce(or_, filters, lit(False))


def airing_date_filter(df: DataFrame) -> Column:
    """Build a partition filter for the airing dates in `df`. Dates have low cardinality, so collecting them is safe."""
    dates = [
        day
        for (day,) in df.select("fecha_emision")
        .distinct()
        .selectExpr("string(fecha_emision)")
        .collect()
    ]
    in_dates = col("fecha_emision").isin(
        *(lit(day).cast("date") for day in dates if day)
    )
    return in_dates | isnull("fecha_emision") if None in dates else in_dates


def _group_ids_by_market(files: Iterable[AuditFile]) -> dict[str, list[str]]:
    ids_by_market = defaultdict(list)
    for market, file_id in sorted(set(files)):
        ids_by_market[market].append(file_id)
    return ids_by_market
