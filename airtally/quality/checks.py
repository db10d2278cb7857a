"""Declarative data quality checks. All checks on a table are evaluated in a single pass."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
)

from airtally.operators.joins import stack


@dataclass(frozen=True)
class Check(ABC):
    """An expectation about one column. Subclass it to add a new check type."""

    name: ClassVar[str]
    column: str

    @abstractmethod
    def failures(self) -> Column:
        """Return an aggregate expression for the failure count, which is 0 if the check passes."""


@dataclass(frozen=True)
class NotNull(Check):
    """Counts one failure per null value. Empty strings pass."""

    name = "not_null"

    def failures(self) -> Column:
        return count_if(isnull(self.column))


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts one failure per row whose value is not in `values`. Nulls pass."""

    name = "accepted_values"
    values: tuple[str, ...]

    def unlisted(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def failures(self) -> Column:
        return count_if(self.unlisted())


@dataclass(frozen=True)
class MaxDistinctValues(Check):
    """Counts a single failure if the column has more than `limit` distinct non-null values."""

    name = "max_distinct_values"
    limit: int

    def failures(self) -> Column:
        return (count_distinct(self.column) > self.limit).cast("long")


Suite = Mapping[str, Sequence[Check]]


def run_suite(tables: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Return one row per check, with its `failures` and whether it `passed`. All checks run even if some fail."""
    results = stack(
        _count_failures(model, tables[model], checks) for model, checks in suite.items()
    )
    return results.withColumn("passed", col("failures") == 0)


def find_null_rows(
    df: DataFrame, checks: Iterable[Check], output_columns: Sequence[str]
) -> DataFrame:
    """Return `column_name` and `output_columns` for each row, once for every `NotNull` check that it fails."""
    checked_columns = [check.column for check in checks if isinstance(check, NotNull)]
    null_names_sql = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in checked_columns
    )
    failing_rows = df.filter(" OR ".join(f"{name} IS NULL" for name in checked_columns))
    return failing_rows.selectExpr(
        f"explode(array({null_names_sql})) AS column_name", *output_columns
    ).filter("column_name IS NOT NULL")


def find_rejected_values(tables: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Return each value rejected by an `AcceptedValues` check in the suite, with its row count."""
    rejected = stack(
        tables[model]
        .filter(check.unlisted())
        .select(*_check_id_columns(model, check), col(check.column).alias("bad_value"))
        for model, check in _checks_of_type(suite, AcceptedValues)
    )
    return rejected.groupBy(*rejected.columns).agg(count("*").alias("n_rows"))


def _checks_of_type(suite: Suite, check_type: type[Check]) -> list[tuple[str, Check]]:
    return [
        (model, check)
        for model, checks in suite.items()
        for check in checks
        if isinstance(check, check_type)
    ]


def _check_id_columns(model: str, check: Check) -> list[Column]:
    return [lit(model).alias("model"), lit(check.column).alias("column_name")]


def _count_failures(model: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    failure_counts = df.agg(
        lit(model).alias("model"),
        lit([check.column for check in checks]).alias("column_name"),
        lit([check.name for check in checks]).alias("check_name"),
        array(*(check.failures() for check in checks)).alias("failures"),
    )
    return failure_counts.selectExpr(
        "model", "inline(arrays_zip(column_name, check_name, failures))"
    )
