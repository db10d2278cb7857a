"""Operators on half-open intervals with integer `start` and `end` columns, grouped by a non-null key.

Intervals are never compared pairwise. Equal positions are aggregated first, and each group's timeline is split into
blocks that are processed independently and then combined using one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, explode, expr, floor, lit

from airtally.operators.joins import lookup
from airtally.operators.ranking import running_sums
from airtally.sources.scratch import materialize


def label_runs(
    df: DataFrame, group_cols: Sequence[str], max_gap: int, block_length: int
) -> DataFrame:
    """Sessionize intervals into runs and add `run_start`, the start of each row's run.

    An interval begins a new run if it starts more than `max_gap` after the maximum end of all that start earlier.
    """
    starts_df = df.groupBy(*group_cols, "start").agg(F.max("end").alias("end"))
    runs_df = label_sparse_runs(starts_df, group_cols, max_gap, block_length)
    return lookup(df, runs_df.drop("end"), [*group_cols, "start"])


def label_sparse_runs(
    df: DataFrame, group_cols: Sequence[str], max_gap: int, block_length: int
) -> DataFrame:
    """Like `label_runs`, but skip the join back. Use for pre-aggregated intervals where few share a start."""
    block_key = [*group_cols, "block"]
    by_start = Window.partitionBy(*block_key).orderBy("start")
    prior_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def start_if_new_run(start: str, max_end: str) -> Column:
        return expr(
            f"IF({max_end} IS NULL OR {start} - {max_gap} > {max_end}, {start}, NULL)"
        )

    # Find the runs within each block, ignoring earlier blocks.
    local_runs_df = materialize(
        df.withColumn("block", floor(col("start") / block_length))
        .withColumn(
            "reach",
            F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("opened", F.max(start_if_new_run("start", "reach")).over(by_start))
        .drop("reach")
    )
    # Carry over the maximum end and the last actual run start from earlier blocks.
    carryover_df = (
        local_runs_df.groupBy(*block_key)
        .agg(
            F.max("opened").alias("opened"),
            F.max(F.max("end")).over(prior_blocks).alias("reach"),
        )
        .select(
            *block_key,
            "reach",
            F.max(start_if_new_run("opened", "reach"))
            .over(prior_blocks)
            .alias("ongoing"),
        )
    )
    return lookup(local_runs_df, materialize(carryover_df), block_key).select(
        *df.columns,
        coalesce(start_if_new_run("opened", "reach"), "ongoing").alias("run_start"),
    )


def find_overlaps(
    df: DataFrame, group_cols: Sequence[str], block_length: int
) -> DataFrame:
    """Return the rows that overlap others in their group, with the number of those others as `n_overlaps`.

    An interval overlaps all intervals that start before its end, minus those that end at or before its start. Both
    numbers are running counts along the timeline.
    """
    interval_key = [*group_cols, "start", "end"]
    endpoints_df = (
        df.groupBy(*interval_key)
        .agg(count("*").alias("copies"))
        .withColumn("opens", explode(lit([True, False])))
        .withColumn("position", expr("IF(opens, start, end)"))
        .withColumn("block", floor(col("position") / block_length))
    )
    ends_first = [asc("position"), asc("opens")]
    counts = {
        "started": expr("IF(opens, copies, 0)"),
        "ended": expr("IF(opens, 0, copies)"),
    }
    overlaps_df = (
        running_sums(endpoints_df, group_cols, "block", ends_first, counts)
        .groupBy(*interval_key)
        .agg(expr("sum(IF(opens, -ended, started)) - 1 AS n_overlaps"))
        .filter("n_overlaps > 0")
    )
    return lookup(df, materialize(overlaps_df), interval_key, "inner")
