"""Null-check predicates."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all `columns` are non-null. Unlike `dropna`, it supports predicate pushdown."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
