"""Allocate exact block quotas to shards with the distribution of a full random shuffle, without running the shuffle.

Each tree node holds a range of shards and a block count per source. The left child's share of the blocks is sampled
without replacement, so its counts follow the multivariate hypergeometric distribution. The right child gets the
remainder. All randomness comes from hashing the node's position, so task retries are deterministic.

A node is stored as one row per source group (the `family` column). High-cardinality sources, such as the hosts of a
crawl, are split into several groups. The groups are allocated first, as if each were a single source, and each group's
sources are then allocated within the capacity it received. This gives the same distribution and keeps row size
independent of the number of sources.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from airtally.llm.corpus import end_phase
from airtally.operators.joins import repartition_for_explode

SOURCES_PER_GROUP = 256

_LEVELS_PER_PHASE = 6
# Counts more than this many times (standard deviation + 1) from the mean have probability below 2 ** -53.
_MAX_STD_DEVIATIONS = 16
_PRECISION = 1 << 53


def split_quotas(
    quotas: DataFrame,
    n_shards: int,
    seed: int = 0,
    family_sources: int = SOURCES_PER_GROUP,
) -> DataFrame:
    """Allocate each `source_key`'s `n_blocks` across `n_shards` shards whose sizes differ by at most one block.

    Each output row assigns `n_blocks` blocks of a source, starting at `first_block`, to a `shard`. A source's ranges
    are disjoint and sum to its quota. `family_sources` is the target number of sources per tree row (minimum 2).
    """
    if family_sources < 2:
        raise ValueError("A family must have room for two sources")
    n_groups = max(math.ceil(quotas.count() / family_sources), 1)
    quotas = quotas.withColumn("family", pmod(xxhash64("source_key"), lit(n_groups)))
    capacities = None
    if n_groups > 1:
        totals = quotas.groupBy(col("family").alias("source_key")).agg(
            F.sum("n_blocks").alias("n_blocks")
        )
        capacities = end_phase(
            split_quotas(end_phase(totals), n_shards, seed + 1, family_sources)
        )

    shares = sort_array(
        collect_list(expr("struct(source_key, 0L AS first_block, n_blocks)"))
    )
    root = [
        lit(value).cast("long").alias(name)
        for name, value in {"low": 0, "high": n_shards, "seed": seed}.items()
    ]
    nodes = quotas.groupBy("family").agg(*root, shares.alias("shares"))
    height = (n_shards - 1).bit_length()
    for level in range(height):
        if level and level % _LEVELS_PER_PHASE == 0:
            nodes = repartition_for_explode(end_phase(nodes), ["family", "low"])
        nodes = _split_nodes(
            _with_left_split(nodes, 1 << height - level - 1, capacities)
        )
    return nodes.select(col("low").alias("shard"), inline("shares")).filter(
        "n_blocks > 0"
    )


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the success count in `draws` draws without replacement from a `population` containing `successes`.

    Uses weighted reservoir sampling over the possible counts: each replaces the current choice with probability equal
    to its share of the cumulative probability mass. This only requires the ratio of consecutive probabilities.
    """
    rate = successes / greatest(population, lit(1))
    mean = draws * rate
    margin = _MAX_STD_DEVIATIONS * (sqrt(draws * rate * (1 - rate)) + 1)
    min_count = greatest(lit(0), draws - (population - successes), floor(mean - margin))
    max_count = least(successes, draws, ceil(mean + margin))

    def update_reservoir(state: Column, count: Column) -> Column:
        uniform = pmod(xxhash64(seed, count), lit(_PRECISION)) / _PRECISION
        odds = state["share"] * (successes - count) / (count + 1) * (draws - count)
        odds /= population - successes - draws + count + 1
        chosen = when(uniform < state["share"], count).otherwise(state["chosen"])
        return struct((odds / (1 + odds)).alias("share"), chosen.alias("chosen"))

    initial_state = struct(lit(1.0).alias("share"), min_count.alias("chosen"))
    return aggregate(
        sequence(min_count, max_count),
        initial_state,
        update_reservoir,
        lambda state: state["chosen"],
    )


def _with_left_split(
    nodes: DataFrame, width: int, capacities: DataFrame | None
) -> DataFrame:
    """Add each node's split point after `width` shards (`middle`) and its left child's block count (`draws`).

    `draws` is the group's total in `capacities` for those shards or, with a single group, a proportional share of the
    node's blocks.
    """
    nodes = nodes.withColumns(
        {
            "middle": least(col("low") + width, "high"),
            "total": expr(
                "aggregate(shares, 0L, (total, share) -> total + share.n_blocks)"
            ),
        }
    )
    if capacities is None:
        return nodes.withColumn(
            "draws", expr("total * (middle - low) DIV (high - low)")
        )
    child_capacities = capacities.selectExpr(
        "source_key AS family", f"shard - shard % {width} AS low", "n_blocks"
    )
    draws = child_capacities.groupBy("family", "low").agg(
        F.sum("n_blocks").alias("draws")
    )
    return nodes.join(draws, ["family", "low"], "left").fillna({"draws": 0})


def _split_nodes(nodes: DataFrame) -> DataFrame:
    """Split each node into its two children, omitting the right child if all shards fall in the left."""
    split_expr = """inline(array(
        struct(low, middle AS high, zip_with(shares, drawn, (share, drawn) ->
            struct(share.source_key, share.first_block, drawn AS n_blocks)) AS shares),
        struct(middle AS low, high, zip_with(shares, drawn, (share, drawn) ->
            struct(share.source_key, share.first_block + drawn AS first_block, share.n_blocks - drawn AS n_blocks)
        ) AS shares)
    ))"""
    children = (
        nodes.withColumn("drawn", _sample_left_split())
        .selectExpr("family", "seed", split_expr)
        .filter("low < high")
    )
    children = children.withColumn(
        "shares", F.filter("shares", lambda share: share["n_blocks"] > 0)
    )
    return children.filter("size(shares) > 0")


def _sample_left_split() -> Column:
    """Sample the left child's block count for each source against the remaining sources, given the earlier draws."""

    def make_state(population: Column, draws: Column, drawn: Column) -> Column:
        return struct(
            population.alias("population"), draws.alias("draws"), drawn.alias("drawn")
        )

    def sample_source(state: Column, share: Column) -> Column:
        seed = xxhash64("seed", "low", "high", share["source_key"])
        count = sample_hypergeometric(
            state["population"], share["n_blocks"], state["draws"], seed
        )
        remaining = state["population"] - share["n_blocks"]
        drawn = state["drawn"]
        # Bind the count to a lambda variable so it is evaluated once, although it is used twice.
        return transform(
            array(count),
            lambda n: make_state(remaining, state["draws"] - n, array_append(drawn, n)),
        )[0]

    initial_state = make_state(col("total"), col("draws"), array().cast("array<long>"))
    return aggregate(
        "shares", initial_state, sample_source, lambda state: state["drawn"]
    )
