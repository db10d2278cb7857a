"""Shared aggregate expressions that define "spots" and "spend" consistently across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, count, lit


def total(column: Column | str) -> Column:
    """Sum a column, treating nulls as 0 and returning 0 for empty input."""
    return coalesce(F.sum(column), lit(0))


def spot_count() -> Column:
    """Count airings, aliased as `spots`."""
    return count("*").alias("spots")


def spend() -> Column:
    """Sum actual and imputed costs in USD, aliased as `spend`."""
    return total("costo_usd_final").alias("spend")


def spend_desc_order(tiebreaker: str) -> list[Column]:
    """Order by `spend` descending, then `tiebreaker`. Round to cents so floating-point error doesn't affect ranks."""
    return [F.round("spend", 2).desc(), asc(tiebreaker)]
