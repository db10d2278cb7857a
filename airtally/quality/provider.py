"""Provider reliability reports: retractions, corrections, late reporting and restatements per audit."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)

from airtally.concurrency import run_concurrently
from airtally.functions import clock
from airtally.functions.measures import spot_count, total
from airtally.markets import RawTables
from airtally.operators.joins import lookup, stack
from airtally.plans import cycles, mart, staging
from airtally.plans.costs import impute_costs
from airtally.plans.reconcile import SPOT_KEY, deduplicate_spots_per_file, with_spot_key
from airtally.plans.unify import unify
from airtally.sources.scratch import materialize

# Columns that a newer file can update without changing the spot key, keyed by their name in the report.
_TRACKED_COLUMNS = {
    "cost": "costo_usd_real",
    "seconds": "duracion_segundos",
    "sector": "sector",
}


def cycle_summary(flags: DataFrame) -> DataFrame:
    """Summarize `cycles.cycle_flags` output per cycle: edge date, spot counts by status and retraction rate."""
    in_older_file = col("status") != cycles.ADDED
    summary = flags.groupBy(*cycles.CYCLE_KEY).agg(
        F.min(when(in_older_file, col("fecha_emision"))).alias("edge_date"),
        *(
            count_if(col("status") == status).alias(status)
            for status in cycles.STATUSES
        ),
    )
    return summary.selectExpr(
        "*", "try_divide(retracted, confirmed + retracted) AS retraction_rate"
    )


def uncovered_retractions(flags: DataFrame) -> DataFrame:
    """Count retracted spots that fall outside the newer file's coverage window, per cycle and airing date.

    Only the edge date is exempt, so a skipped file or one row with an unusually early date turns a whole day of real
    airings into false positives. Coverage is derived from the file date, so an outlier row cannot mask such a day.
    """
    age_days = datediff(clock.file_date(col("archivo_dia2")), "fecha_emision")
    uncovered = flags.filter(
        (col("status") == cycles.RETRACTED) & (age_days > cycles.COVERAGE_DAYS)
    )
    return uncovered.groupBy(*cycles.CYCLE_KEY, "fecha_emision").agg(
        count("*").alias("retracted")
    )


def reinstated_spots(keys: DataFrame) -> DataFrame:
    """Return a row each time a spot is dropped from a file (`dropped_in`) and reappears later (`returned_in`)."""
    return (
        cycles.collect_files_per_spot(keys)
        .selectExpr("*", "posexplode(files) AS (position, archivo_fuente)")
        .transform(
            lookup, materialize(cycles.build_file_calendar(keys)), cycles.AUDIT_FILE_KEY
        )
        .selectExpr(
            *SPOT_KEY,
            "next_file AS dropped_in",
            "get(files, position + 1) AS returned_in",
        )
        .filter("returned_in > dropped_in")
    )


def multi_city_airings(raw: RawTables) -> DataFrame:
    """Count the mart's valid spots that their file also reports in other cities, per audit file and channel.

    `uncounted_cost` prices each of these `extra_airings` at its city's highest real cost, falling back to the spot's
    estimated cost. Spots with a null city are excluded.
    """
    file_spot_key = struct("archivo_fuente", *SPOT_KEY).alias("sighting")
    spots = with_spot_key(
        mart.valid_spots(impute_costs(mart.build_classified_spots(raw)))
    )
    mart_spots = spots.select(
        file_spot_key, col("localidad").alias("kept_city"), "costo_usd_estimado"
    )
    raw_spots = cycles.extract_spot_keys(
        staging.filter_current_files(raw), also=["localidad", "costo_usd_real"]
    )
    city_costs = raw_spots.groupBy(file_spot_key, "localidad").agg(
        F.max("costo_usd_real").alias("cost")
    )
    return (
        lookup(city_costs, mart_spots, ["sighting"], "inner")
        .filter("localidad <> kept_city")
        .groupBy("sighting")
        .agg(
            count("*").alias("cities"),
            total(coalesce("cost", "costo_usd_estimado")).alias("cost"),
        )
        .groupBy(
            *(f"sighting.{name}" for name in (*cycles.AUDIT_FILE_KEY, "canal_raw"))
        )
        .agg(
            spot_count(),
            F.sum("cities").alias("extra_airings"),
            F.sum("cost").alias("uncounted_cost"),
        )
    )


def silent_corrections(raw: RawTables) -> DataFrame:
    """Return the spots in both current files whose cost, aired seconds or sector changed in the newer file."""
    unified = unify(staging.stage(raw).values()).selectExpr(*mart.SOURCE_COLUMNS)
    spots = with_spot_key(deduplicate_spots_per_file(unified)).withColumn(
        "new", struct(*_TRACKED_COLUMNS.values())
    )
    # After deduplication, each spot has one row per file.
    by_file = Window.partitionBy(xxhash64(*SPOT_KEY), *SPOT_KEY).orderBy(
        "archivo_fuente"
    )
    changed = spots.withColumn("old", lag("new").over(by_file)).filter("old <> new")
    diff_columns = [
        f"{side}.{column} AS {side}_{name}"
        for name, column in _TRACKED_COLUMNS.items()
        for side in ("old", "new")
    ]
    return changed.selectExpr(*SPOT_KEY, *diff_columns)


def reporting_lag(raw: RawTables) -> DataFrame:
    """Return each market's distribution of days from airing to first report. A lag of 1 is on time.

    Spots that aired too early for the first file to report them on time are excluded.
    """
    keys = cycles.extract_spot_keys(raw)
    files = keys.select("mercado", "archivo_fuente").distinct()
    first_file_dates = files.groupBy("mercado").agg(
        F.min(clock.file_date(col("archivo_fuente"))).alias("opening")
    )
    lag_days = datediff(clock.file_date(col("first_file")), "fecha_emision")
    lag_counts = (
        cycles.collect_files_per_spot(keys)
        .groupBy("mercado", "fecha_emision", col("files")[0].alias("first_file"))
        .agg(spot_count())
        .join(first_file_dates, "mercado")
        .filter(expr("datediff(opening, fecha_emision) <= 1") & lag_days.isNotNull())
        .groupBy("mercado", lag_days.alias("lag_days"))
        .agg(F.sum("spots").alias("spots"))
    )
    by_market = Window.partitionBy("mercado")
    cumulative_share = F.sum("spots").over(by_market.orderBy("lag_days")) / F.sum(
        "spots"
    ).over(by_market)
    return lag_counts.withColumn("cumulative_share", cumulative_share)


def spend_restatement(raw: RawTables) -> DataFrame:
    """Compare the mart's valid spots and spend per market and day between the current and previous audits."""
    latest_ids = staging.get_latest_file_ids(raw, staging.FILES_PER_CYCLE + 1)
    snapshots = {
        "previous": staging.filter_by_files(
            raw, {market: ids[1:] for market, ids in latest_ids.items()}
        ),
        "current": staging.filter_by_files(raw, latest_ids),
    }

    def build_snapshot(name: str) -> DataFrame:
        with_costs = impute_costs(mart.build_classified_spots(snapshots[name]))
        return mart.valid_spots(with_costs).withColumn("edition", lit(name))

    spark = next(iter(raw.values())).sparkSession
    spots = stack(
        run_concurrently(spark, *(partial(build_snapshot, name) for name in snapshots))
    )
    conditions = {name: col("edition") == name for name in snapshots}
    counts = [
        count_if(cond).alias(f"{name}_spots") for name, cond in conditions.items()
    ]
    sums = [
        total(when(cond, col("costo_usd_final"))).alias(f"{name}_spend")
        for name, cond in conditions.items()
    ]
    return (
        spots.filter("fecha_emision IS NOT NULL")
        .groupBy("mercado", "fecha_emision")
        .agg(*counts, *sums)
    )
