"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    expr,
    percentile_approx,
    raise_error,
    when,
)

from airtally.operators.joins import lookup
from airtally.sources.scratch import materialize


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute each group's row count `n` and exact `median`, averaging the two middle values if `n` is even.

    The group and value columns must not contain nulls.

    Spark's built-in `median` holds all of a group's values in one task. Here a mergeable quantile sketch first bounds
    the median, with a margin of three times its rank error of 1/`accuracy`. A second pass only counts the values
    below the lower bound, so just the few distinct values within the bounds are sorted.
    """
    margin = min(3 / accuracy, 0.5)
    bounds = percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    # Materialize because the sketch depends on merge order, and a retried task must see the same bounds.
    bounds_df = materialize(
        df.groupBy(*group_cols).agg(count("*").alias("n"), bounds.alias("bracket"))
    )

    candidate = when(col(value_col) >= col("bracket")[0], col(value_col)).alias(
        "candidate"
    )
    window = Window.partitionBy(*group_cols).orderBy(asc_nulls_first("candidate"))
    candidates_df = (
        lookup(df, bounds_df, group_cols)
        .filter(col(value_col) <= col("bracket")[1])
        .groupBy(*group_cols, "n", candidate)
        .agg(count("*").alias("copies"))
        .withColumn("last_rank", F.sum("copies").over(window))
    )
    median = (_value_at_rank("(n + 1) DIV 2") + _value_at_rank("n DIV 2 + 1")) / 2
    median_or_error = coalesce(
        median, raise_error("The quantile sketch did not bracket the median")
    )
    return candidates_df.groupBy(*group_cols, "n").agg(median_or_error.alias("median"))


def _value_at_rank(rank: str) -> Column:
    return expr(
        f"max(candidate) FILTER (WHERE last_rank - copies < {rank} AND {rank} <= last_rank)"
    )
