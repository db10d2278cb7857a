"""Weighted mixing of corpus sources into shards that are each representative of the whole mix.

Each source's documents are randomly ordered, repeated up to the allowed number of epochs, and split into blocks of
roughly equal size. The source's target sets its block quota, `splitting_tree` distributes the quotas across shards, and
each shard's documents are randomly ordered. Only ids and sizes are shuffled until the output is assembled. Uses only
Spark built-in functions, and all randomness is hash-based, so results are deterministic regardless of partitioning.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from airtally.llm.corpus import end_phase, deduplicate_by_doc_id, sanitize_text
from airtally.llm.splitting_tree import split_quotas
from airtally.operators.joins import lookup
from airtally.operators.ranking import add_global_rank, running_sums

_DOCS_PER_RANGE = 1 << 16
_MIN_RANGE_BITS = 10


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `volume` times the corpus word count, using each document at most `max_repeats` times."""

    volume: float = 1.0
    max_repeats: int = 3
    block_words: int = 4096
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for `docs`.

    `sizes` holds each document's `size` in words, plus the `source_size` and `target` of its source. `draws` has one
    row each time a document is sampled, with its `shard` and a random sort key, `place`, within that shard.
    """

    docs: DataFrame
    sizes: DataFrame
    draws: DataFrame

    def summary(self) -> DataFrame:
        """Return each document's `size`, `source_size`, `target`, sampled word count (`taken`) and `shards`."""
        doc_shards = self.draws.groupBy("doc_id").agg(
            sort_array(collect_list("shard")).alias("shards")
        )
        joined = self.sizes.join(doc_shards, "doc_id", "left").withColumn(
            "shards", coalesce("shards", array())
        )
        return joined.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * size(shards) AS taken",
            "shards",
        )

    def documents(self) -> DataFrame:
        """Return one row per draw, ordered by shard, with all document columns unchanged."""
        return self.by_shard().select("document.*")

    def by_shard(self) -> DataFrame:
        """Return the same rows as `documents`, each as a `shard` and a `document` struct."""
        sampled = self.docs.select("doc_id", struct("*").alias("document")).join(
            self.draws, "doc_id"
        )
        return sampled.orderBy("shard", "place").select("shard", "document")


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    sources = add_global_rank(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return sources.select(
        "source", weights[(col("rank_no") - 1) % len(weight_cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of `docs` (`doc_id`, `text`, `source`) according to `weights` (`source`, `weight`).

    The word budget is split across sources by weight. Each target is capped at `max_repeats` times the source size, and
    the excess is redistributed to the other sources. Documents are sampled whole, and none repeats until its source is
    exhausted, so a source misses its target by at most half a document.

    Words are split on ASCII whitespace. Null text has no words, and documents without words are never sampled. A null
    source is treated like any other. Sources without a positive weight are not sampled, and duplicate weights are
    summed. Ids are handled as in `deduplicate_by_doc_id`, other columns pass through, and empty input gives an empty mix.
    """
    docs = deduplicate_by_doc_id(docs)
    source_key = xxhash64(col("source").cast("string")).alias("source_key")
    word_count = regexp_count(sanitize_text(), lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sizes = end_phase(docs.select("doc_id", source_key, word_count.alias("size")))
    targets = end_phase(
        _compute_source_targets(sizes, weights.select(source_key, "weight"), config)
    )
    sizes = lookup(sizes, targets, ["source_key"], "inner")

    quotas = targets.select(
        "source_key", ceil(col("target") / config.block_words).alias("n_blocks")
    )
    n_blocks = quotas.agg(F.sum("n_blocks")).first()[0] or 1
    block_ranges = split_quotas(
        quotas, math.ceil(n_blocks / config.shard_blocks), config.seed
    )
    blocks = block_ranges.selectExpr(
        "source_key",
        "shard",
        "explode(sequence(first_block, first_block + n_blocks - 1)) AS block",
    )
    draws = lookup(
        _assign_repeats_to_blocks(sizes, config),
        end_phase(blocks),
        ["source_key", "block"],
        "inner",
    )
    sort_key = xxhash64(lit(config.seed), "shard", "doc_id", "repeat")
    return MixPlan(
        docs, sizes, end_phase(draws.select("doc_id", "shard", sort_key.alias("place")))
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's `source_size` and `target` by water-filling: min(cap, weight * common scale factor).

    Sources reach their caps in order of cap / weight. Assuming that all sources before a given one are capped yields a
    lower bound on the scale factor, and the true factor is the largest of these bounds.
    """
    weights = (
        weights.filter("weight > 0")
        .groupBy("source_key")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = (
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source_key", "left")
    )
    sources = end_phase(
        sources.withColumn("cap", col("source_size") * config.max_repeats)
    )
    n_words, total_cap = sources.selectExpr(
        "zeroifnull(sum(source_size))", "zeroifnull(sum(nvl2(weight, cap, 0)))"
    ).first()
    cap_ratio_desc = [desc(col("cap") / col("weight")), asc("source_key")]
    ranked = add_global_rank(
        sources.dropna(),
        cap_ratio_desc,
        their_caps=col("cap"),
        their_weight=col("weight"),
    )
    scales = ranked.select(
        (
            (n_words * config.volume - total_cap + col("their_caps"))
            / col("their_weight")
        ).alias("x")
    )
    scale = scales.agg(F.max("x")).first()[0] or 0.0
    target = least(col("cap").cast("double"), zeroifnull("weight") * scale)
    return sources.select("source_key", "source_size", target.alias("target"))


def _assign_repeats_to_blocks(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document `repeat` whose midpoint is within its source's target, with the `block` it starts in."""
    range_bits = max((sizes.count() // _DOCS_PER_RANGE).bit_length(), _MIN_RANGE_BITS)
    permuted = sizes.filter("size > 0").withColumn(
        "lot", xxhash64(lit(config.seed), "doc_id")
    )
    # Bucket by the high bits of the random sort key so that even the largest source splits into small ranges.
    permuted = permuted.withColumn("stretch", shiftright("lot", 64 - range_bits))
    offsets = running_sums(
        permuted,
        ["source_key"],
        "stretch",
        [asc("lot"), asc("doc_id")],
        {"end": col("size")},
    )
    repeats = offsets.withColumn(
        "repeat", explode(sequence(lit(0), lit(config.max_repeats - 1)))
    )
    repeats = repeats.withColumn(
        "start", expr("repeat * source_size + end - size")
    ).filter("start + size / 2 <= target")
    return repeats.selectExpr(
        "doc_id", "repeat", "source_key", f"start DIV {config.block_words} AS block"
    )
