"""Approximate distinct brand and creative counts for any days and markets, from sketches of a few kilobytes a day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from airtally.functions.measures import spot_count
from airtally.functions.nulls import all_not_null

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def build_daily_sketches(spots: DataFrame) -> DataFrame:
    """Return the spot count and mergeable HyperLogLog sketches of brands and creatives per market and day."""
    # Hash the inputs, because sketches ignore empty strings and don't support composite keys.
    brand_hash = xxhash64("marca_comercial")
    creative_hash = xxhash64("marca_comercial", coalesce("version", lit("")))
    return (
        spots.filter(all_not_null("fecha_emision", "marca_comercial"))
        .groupBy("mercado", "fecha_emision")
        .agg(
            spot_count(),
            hll_sketch_agg(brand_hash, _SKETCH_BITS).alias("brands"),
            hll_sketch_agg(creative_hash, _SKETCH_BITS).alias("creatives"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts at `day`, `market` and `all` scope. Filter `sketches` first to query a date range."""
    scope = (
        when(grouping("mercado") == 1, "all")
        .when(grouping("fecha_emision") == 1, "market")
        .otherwise("day")
    )
    estimates = sketches.rollup("mercado", "fecha_emision").agg(
        scope.alias("scope"),
        F.sum("spots").alias("spots"),
        hll_sketch_estimate(hll_union_agg("brands")).alias("unique_brands"),
        hll_sketch_estimate(hll_union_agg("creatives")).alias("unique_creatives"),
    )
    return estimates.select(
        "scope",
        "mercado",
        "fecha_emision",
        "spots",
        "unique_brands",
        "unique_creatives",
    )
