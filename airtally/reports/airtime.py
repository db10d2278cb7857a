"""Airtime reports: commercial breaks, competitors sharing a break, overlapping spots and truncated spots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    row_number,
    sort_array,
)

from airtally.functions import clock
from airtally.functions.measures import spend, spot_count, total
from airtally.functions.nulls import all_not_null
from airtally.operators import intervals
from airtally.operators.joins import repartition_for_explode
from airtally.sources.scratch import materialize

# A feed is a channel as broadcast in one city.
FEED_KEY = ("mercado", "canal_normalizado", "localidad")

# Columns needed to place a spot on its feed's timeline.
TIMING_COLUMNS = (*FEED_KEY, "fecha_emision", "hora_emision", "duracion_segundos")

# A gap between spots longer than this ends a commercial break.
MAX_GAP_SECONDS = 10

# Maximum brands on each side of a tile (a block of the brand-pair matrix), used to split up large breaks.
BRANDS_PER_TILE = 200


def to_spot_intervals(spots: DataFrame) -> DataFrame:
    """Keep spots with a feed, date, time and positive duration, and add `start` and `end` in local epoch seconds."""
    timed_spots = spots.filter(
        all_not_null(*FEED_KEY, "fecha_emision", "hora_emision")
    ).filter("duracion_segundos > 0")
    start = clock.to_local_epoch_seconds(col("fecha_emision"), col("hora_emision"))
    return timed_spots.withColumn("start", start).withColumn(
        "end", expr("start + duracion_segundos")
    )


def overlapping_airings(spots: DataFrame) -> DataFrame:
    """Return the spots that overlap others on the same feed (a sign of double counting), with their overlap counts."""
    return intervals.find_overlaps(
        to_spot_intervals(spots), FEED_KEY, clock.SECONDS_PER_DAY
    ).select(
        *FEED_KEY,
        "fecha_emision",
        "hora_emision",
        "duracion_segundos",
        "marca_raw",
        "version",
        "n_overlaps"
    )


def assign_ad_breaks(spots: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Return `to_spot_intervals` output with `run_start`, which identifies the commercial break within its feed."""
    return intervals.label_runs(
        to_spot_intervals(spots), FEED_KEY, max_gap, clock.SECONDS_PER_DAY
    )


def ad_breaks(spots: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Return one row per commercial break with its start, duration, spot count, brand count and spend."""
    starts = to_spot_intervals(spots).groupBy(*FEED_KEY, "start", "marca_comercial")
    starts = starts.agg(F.max("end").alias("end"), spot_count(), spend())
    breaks = (
        intervals.label_sparse_runs(starts, FEED_KEY, max_gap, clock.SECONDS_PER_DAY)
        .groupBy(*FEED_KEY, "run_start")
        .agg(
            expr("max(end) - run_start AS length_seconds"),
            F.sum("spots").alias("spots"),
            count_distinct("marca_comercial").alias("brands"),
            F.sum("spend").alias("spend"),
        )
    )
    date, time = clock.from_local_epoch_seconds(col("run_start"))
    return breaks.select(
        *FEED_KEY,
        date.alias("start_date"),
        time.alias("start_time"),
        "length_seconds",
        "spots",
        "brands",
        "spend"
    )


def competitor_clashes(
    spots: DataFrame, brands_per_tile: int = BRANDS_PER_TILE
) -> DataFrame:
    """Count shared breaks and their distinct channels for each pair of same-sector brands that aired in one break.

    To avoid a self-join on spots, each break is reduced to its distinct brands per sector and split into tiles of
    bounded size. Identical tiles on a channel are merged and weighted by count, then repartitioned so that large
    breaks don't cause skew. Tiles are exploded into brand pairs only for the final aggregation.
    """
    if brands_per_tile < 2:
        raise ValueError("A tile must hold at least two brands")
    break_sector_key = [*FEED_KEY, "run_start", "sector"]
    by_name = Window.partitionBy(*break_sector_key).orderBy("marca_comercial")
    chunks = materialize(
        assign_ad_breaks(spots)
        .select(*break_sector_key, "marca_comercial")
        .filter(all_not_null("sector", "marca_comercial"))
        .distinct()
        .withColumn("part", floor((row_number().over(by_name) - 1) / brands_per_tile))
        .groupBy(*break_sector_key, "part")
        .agg(sort_array(collect_list("marca_comercial")).alias("brands"))
        .filter("size(brands) > 1 OR part > 0")
    )
    later_chunks = chunks.filter("part > 0").selectExpr(
        *break_sector_key, "explode(sequence(0, part - 1)) AS part", "brands AS rivals"
    )
    tiles = chunks.withColumn("rivals", col("brands")).unionByName(
        chunks.join(later_chunks, [*break_sector_key, "part"])
    )

    sector_key = ["mercado", "sector"]
    weighted = tiles.groupBy(*sector_key, "canal_normalizado", "brands", "rivals").agg(
        count("*").alias("breaks")
    )
    pairs = (
        repartition_for_explode(weighted, ["canal_normalizado", "brands", "rivals"])
        .withColumn("brand_a", explode("brands"))
        .withColumn("brand_b", explode("rivals"))
        .filter("brand_a < brand_b")
    )
    return pairs.groupBy(*sector_key, "brand_a", "brand_b").agg(
        F.sum("breaks").alias("shared_breaks"),
        count_distinct("canal_normalizado").alias("channels"),
    )


def truncation_loss(spots: DataFrame) -> DataFrame:
    """Return the booked airtime lost to truncation, and its value, for each affected brand and channel.

    `spots` must include `duracion_programada_segundos`, which only Mexico reports and the mart doesn't keep.
    """
    booked = spots.withColumnRenamed("duracion_programada_segundos", "booked").filter(
        "booked > 0"
    )
    return (
        booked.withColumn(
            "lost", expr("booked - least(greatest(duracion_segundos, 0), booked)")
        )
        .groupBy("marca_comercial", "canal_normalizado")
        .agg(
            spot_count(),
            count_if(col("lost") > 0).alias("cut_spots"),
            F.sum("booked").alias("scheduled_seconds"),
            F.sum("lost").alias("lost_seconds"),
            total(expr("costo_usd_final * lost / booked")).alias("lost_value"),
        )
        .filter("lost_seconds > 0")
    )
