"""Ranks, shares and running sums that avoid moving a whole table into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from airtally.sources.scratch import materialize


def top_rows(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the top `n` rows with `rank_no` as the first column. Each task emits only its local top `n`."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def with_totals(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add table-wide aggregates to every row using a single scalar subquery."""
    totals = df.agg(
        struct(*(expr.alias(name) for name, expr in aggregates.items()))
    ).scalar()
    return df.withColumn("_totals", totals).select(*df.columns, "_totals.*")


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    block_col: str,
    order_by: Sequence[Column],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add running `sums` per group, up to and including the current row.

    `block_col` must split each group into contiguous ranges of the sort order. Each block is summed independently
    and then offset by the total of the preceding blocks, so a task sees at most one block of a group, or one row
    per block. The group and block columns must not contain nulls.
    """
    block_key = [*group_cols, block_col]
    within_block = (
        Window.partitionBy(*block_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = df.groupBy(*block_key).agg(
        struct(
            *(
                F.sum(F.sum(expr)).over(prior_blocks).alias(name)
                for name, expr in sums.items()
            )
        ).alias("_offset")
    )
    totals = {
        name: F.sum(expr).over(within_block) + zeroifnull(f"_offset.{name}")
        for name, expr in sums.items()
    }
    return df.join(offsets_df, block_key).withColumns(totals).drop("_offset")


def add_global_rank(
    df: DataFrame, order_by: Sequence[Column], **sums: Column
) -> DataFrame:
    """Add a global row number `rank_no` and any running `sums`, following the total order `order_by`."""
    # Materialize because range boundaries are sampled, and both downstream reads must see the same blocks.
    blocks_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_block", spark_partition_id())
    )
    ranked_df = running_sums(
        blocks_df, [], "_block", order_by, {"rank_no": lit(1), **sums}
    )
    return ranked_df.select(col("rank_no").cast("int"), *df.columns, *sums)
