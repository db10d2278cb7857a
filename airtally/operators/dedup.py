"""Keeping one row per key. Nulls in a key match each other.

Both operators reduce before they shuffle, so a task sends on one row per key however many copies it holds. Both
sort by the key. Sorts compare a prefix of their first column before whole rows; leading with the key's hash lets
that prefix settle nearly every comparison, while the key itself keeps the result exact.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, expr, row_number, xxhash64


def first_per_key(
    rows: DataFrame, key: Sequence[Column | str], order: Sequence[Column]
) -> DataFrame:
    """The first row, whole, of each `key` in the given order."""
    copies = Window.partitionBy(xxhash64(*key), *key).orderBy(*order)
    return (
        rows.withColumn("_place", row_number().over(copies))
        .filter("_place = 1")
        .drop("_place")
    )


def tie_break_order(columns: Iterable[str]) -> list[Column]:
    """A tie-break that doesn't depend on row order: column by column, ascending, nulls last."""
    return [asc_nulls_last(name) for name in columns]


def min_row_per_key(
    rows: DataFrame, key: Sequence[Column | str], **aggregates: Column
) -> DataFrame:
    """The first row of each `key` by `least_first` over all columns, with `aggregates` over all the key's rows.

    An aggregate replaces a column of its name, which then plays no part in the order.
    """
    grouped = [part for part in key if isinstance(part, str)]
    compared = [
        name for name in rows.columns if name not in grouped and name not in aggregates
    ]
    least = expr(
        f"min(struct({', '.join(f'{name} IS NULL, {name}' for name in compared)})) AS _least"
    )
    groups = rows.groupBy(xxhash64(*key), *key).agg(
        least, *(value.alias(name) for name, value in aggregates.items())
    )
    return groups.selectExpr(
        *grouped, *(f"_least.{name}" for name in compared), *aggregates
    )
