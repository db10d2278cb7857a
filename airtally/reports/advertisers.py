"""Media buying reports per brand. Every report aggregates first to avoid skew from high-volume brands."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from airtally.functions.measures import spend_desc_order, spend, spot_count, total
from airtally.functions.nulls import all_not_null
from airtally.markets import BRASIL, MEXICO
from airtally.operators.joins import lookup
from airtally.operators.ranking import add_global_rank, top_rows
from airtally.sources.scratch import materialize

BRAND_COLUMN = "marca_comercial"


def unit_cost(spots: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top spenders with spot count and cost per spot, to distinguish premium buyers from volume buyers."""
    brands = (
        _filter_branded_spots(spots).groupBy(BRAND_COLUMN).agg(spend(), spot_count())
    )
    return top_rows(brands, top_n, spend_desc_order(BRAND_COLUMN)).selectExpr(
        "*", "spend / spots AS cost_per_spot"
    )


def media_plan(spots: DataFrame) -> DataFrame:
    """Return each brand's spot count, costs, average duration and spot share by market, medium and daypart."""
    breakdown = (
        _filter_branded_spots(spots)
        .groupBy(BRAND_COLUMN, "mercado", "medio", "segmento_horario")
        .agg(
            spot_count(),
            spend(),
            (spend() / spot_count()).alias("cost_per_spot"),
            avg("duracion_segundos").alias("avg_seconds"),
        )
    )
    return breakdown.withColumn(
        "spot_share",
        col("spots") / F.sum("spots").over(Window.partitionBy(BRAND_COLUMN)),
    )


def group_dependency(spots: DataFrame) -> DataFrame:
    """Return each brand's top channel owner group by spot count, with that group's spot share and spend."""
    per_group = (
        _filter_branded_spots(spots)
        .groupBy(BRAND_COLUMN, "grupo_canal")
        .agg(spot_count(), spend())
    )
    sort_key = when(
        isnotnull("grupo_canal"), struct(-col("spots"), "grupo_canal", "spots", "spend")
    )
    brands = per_group.groupBy(BRAND_COLUMN).agg(
        F.sum("spots").alias("spots"),
        count("grupo_canal").alias("n_groups"),
        F.min(sort_key).alias("main"),
    )
    return brands.selectExpr(
        BRAND_COLUMN,
        "spots",
        "n_groups",
        "main.grupo_canal AS main_group",
        "main.spots / spots AS main_group_share",
        "main.spend AS main_group_spend",
    )


def cross_market_brands(spots: DataFrame) -> DataFrame:
    """Return the brands that advertise in both markets, with their spots and spend in each."""
    shared_brands = _pivot_by_market(spots).filter(
        "brasil_spots > 0 AND mexico_spots > 0"
    )
    return shared_brands.selectExpr(
        "*", "mexico_spots / (brasil_spots + mexico_spots) AS mexico_spot_share"
    )


def market_factor_scenarios(
    spots: DataFrame,
    percentages: Sequence[int] = (50, 75, 100, 125, 150),
    top_n: int = 10,
) -> DataFrame:
    """Rank the top spenders with Mexican cost estimates scaled to `factor_pct` percent, alongside the baseline rank."""
    order = spend_desc_order(BRAND_COLUMN)
    brands = materialize(
        _pivot_by_market(spots).selectExpr(BRAND_COLUMN, "brasil_spend", "mexico_spend")
    )
    top_brands = (
        brands.withColumn("factor_pct", explode(lit(list(percentages))))
        .selectExpr(
            "factor_pct",
            BRAND_COLUMN,
            "brasil_spend + mexico_spend * (factor_pct / 100) AS spend",
        )
        .withColumn(
            "rank_no",
            row_number().over(Window.partitionBy("factor_pct").orderBy(*order)),
        )
        .filter(col("rank_no") <= top_n)
    )
    baseline = add_global_rank(
        brands.selectExpr(BRAND_COLUMN, "brasil_spend + mexico_spend AS spend"), order
    )
    # Safe to broadcast: there are at most `top_n` rows per scenario.
    ranks = baseline.selectExpr(BRAND_COLUMN, "rank_no AS base_rank").join(
        broadcast(top_brands), BRAND_COLUMN
    )
    return ranks.select("factor_pct", "rank_no", BRAND_COLUMN, "spend", "base_rank")


def share_of_voice(spots: DataFrame, window_days: int = 7) -> DataFrame:
    """Return each brand's share of sector airtime per market and airing date, daily and over rolling `window_days`."""
    sector_key = ["mercado", "sector"]
    aired = spots.filter(all_not_null("sector", BRAND_COLUMN, "fecha_emision")).filter(
        "duracion_segundos > 0"
    )
    daily = aired.groupBy(*sector_key, BRAND_COLUMN, "fecha_emision").agg(
        F.sum("duracion_segundos").alias("aired_seconds")
    )

    def rolling_sum(seconds: Column, *partition_key: str) -> Column:
        # Each window partition has at most one row per day.
        by_day = Window.partitionBy(*partition_key).orderBy(unix_date("fecha_emision"))
        return F.sum(seconds).over(by_day.rangeBetween(1 - window_days, 0))

    sector_totals = daily.groupBy(*sector_key, "fecha_emision").agg(
        F.sum("aired_seconds").alias("sector_day"),
        rolling_sum(F.sum("aired_seconds"), *sector_key).alias("sector_week"),
    )
    brand_totals = daily.withColumn(
        "brand_week", rolling_sum(col("aired_seconds"), *sector_key, BRAND_COLUMN)
    )
    return lookup(
        brand_totals, sector_totals, [*sector_key, "fecha_emision"]
    ).selectExpr(
        *daily.columns,
        "aired_seconds / sector_day AS day_share",
        "brand_week / sector_week AS week_share",
    )


def campaign_flights(spots: DataFrame) -> DataFrame:
    """Return each creative's flights (runs of consecutive airing days) with spot count, channel count and spend.

    A channel is counted once per flight, on the day it has no earlier airing of the creative within that flight.
    This lets channels be pre-aggregated before flights are assigned, so the partition size of both windows depends
    only on the number of dates, not on the number of channels.
    """
    creative_key = ["mercado", BRAND_COLUMN, "version"]
    by_channel = Window.partitionBy(*creative_key, "canal_normalizado").orderBy(
        "fecha_emision"
    )
    channel_days = (
        spots.filter(all_not_null(BRAND_COLUMN, "fecha_emision"))
        .fillna({"version": ""})
        .groupBy(*creative_key, "canal_normalizado", "fecha_emision")
        .agg(
            spot_count(),
            spend(),
            lag("fecha_emision").over(by_channel).alias("aired_before"),
        )
    )
    daily = channel_days.groupBy(*creative_key, "fecha_emision", "aired_before").agg(
        F.sum("spots").alias("spots"),
        F.sum("spend").alias("spend"),
        count("canal_normalizado").alias("channels"),
    )

    by_date = Window.partitionBy(*creative_key).orderBy("fecha_emision")
    is_same_flight = datediff("fecha_emision", lag("fecha_emision").over(by_date)) <= 1
    return (
        daily.withColumn(
            "take_off", when(is_same_flight, None).otherwise(col("fecha_emision"))
        )
        .withColumn("first_date", F.max("take_off").over(by_date))
        .groupBy(*creative_key, "first_date")
        .agg(
            F.max("fecha_emision").alias("last_date"),
            F.sum("spots").alias("spots"),
            expr("sum(IF(aired_before >= first_date, 0, channels)) AS channels"),
            F.sum("spend").alias("spend"),
        )
    )


def _filter_branded_spots(spots: DataFrame) -> DataFrame:
    return spots.filter(isnotnull(BRAND_COLUMN))


def _pivot_by_market(spots: DataFrame) -> DataFrame:
    """Return one row per brand, with `<market>_spots` and `<market>_spend` columns."""
    conditions = {
        market.name.lower(): col("mercado") == market.name
        for market in (BRASIL, MEXICO)
    }
    counts = [
        count_if(cond).alias(f"{name}_spots") for name, cond in conditions.items()
    ]
    sums = [
        total(when(cond, col("costo_usd_final"))).alias(f"{name}_spend")
        for name, cond in conditions.items()
    ]
    return _filter_branded_spots(spots).groupBy(BRAND_COLUMN).agg(*counts, *sums)
