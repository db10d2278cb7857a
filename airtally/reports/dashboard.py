"""The dashboard: five filters, six scorecards, the false-positive rate and ten charts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    desc,
    grouping,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from airtally.functions import classify, clock
from airtally.functions.measures import spend_desc_order, spend, spot_count, total
from airtally.functions.nulls import all_not_null
from airtally.operators.ranking import top_rows, with_totals

ALL = "ALL"
VALID = "valid"
FALSE_POSITIVE = "false_positive"

RANKING_LENGTH = 10

FILTER_COLUMNS = (
    "mercado",
    "medio",
    "segmento_horario",
    "is_valid",
    "duracion_segundos",
)

# Mart columns required by the dashboard's metrics and filters.
COLUMNS = tuple(
    """mercado fecha_emision hora_emision segmento_horario medio canal_normalizado grupo_canal marca_comercial
    sector duracion_segundos costo_usd_real costo_usd_final is_valid""".split()
)


@dataclass(frozen=True)
class View:
    """Selected values for the five filters. `ALL` disables a filter; any other value must match exactly."""

    CLOSED_LISTS: ClassVar = {
        "validity": (VALID, FALSE_POSITIVE, ALL),
        "duration_range": (*classify.DURATION_RANGES, ALL),
    }

    mercado: str = ALL
    medio: str = ALL
    segmento_horario: str = ALL
    validity: str = VALID
    duration_range: str = ALL

    def __post_init__(self) -> None:
        for name, allowed in self.CLOSED_LISTS.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {', '.join(allowed)}, not {getattr(self, name)!r}"
                )


DEFAULT_VIEW = View()


def filter_spots(mart: DataFrame, view: View = DEFAULT_VIEW) -> DataFrame:
    """Return the mart rows matching `view`. Filters run after the build, so they don't affect costs or validity."""
    return mart.filter(view_predicate(view))


def view_predicate(view: View) -> Column:
    """Build a predicate that matches rows satisfying all of the view's filters."""
    predicates = [
        value == getattr(view, name)
        for name, value in filter_values().items()
        if getattr(view, name) != ALL
    ]
    return reduce(and_, predicates, lit(True))


def scorecards(spots: DataFrame) -> DataFrame:
    """Return one row with spot count, spend, cost per spot, hours aired, distinct brands and percentage imputed."""
    return _scorecard_sums(spots, []).agg(*scorecard_aggregates())


def build_scorecard_cube(mart: DataFrame) -> DataFrame:
    """Compute `scorecards` for every non-empty view. Null is treated as a regular filter value.

    Spots are pre-aggregated by brand, so the cube's 32 grouping sets expand aggregates instead of individual spots.
    """
    filters = filter_values()
    brand_totals = _scorecard_sums(mart.withColumns(filters), list(filters))
    dimensions = [
        when(grouping(name) == 1, ALL).otherwise(col(name)).alias(name)
        for name in filters
    ]
    cube_df = brand_totals.cube(*filters).agg(
        struct(*dimensions).alias("view"),
        struct(*scorecard_aggregates()).alias("figures"),
    )
    return cube_df.select("view.*", "figures.*")


def false_positive_rate(mart: DataFrame, by: Sequence[str] = ("mercado",)) -> DataFrame:
    """Compute the fraction of spots retracted by the provider. Requires the unfiltered mart, regardless of the view."""
    counts = mart.groupBy(*by).agg(
        spot_count(), count_if(~col("is_valid")).alias("false_positives")
    )
    return counts.selectExpr("*", "false_positives / spots AS rate")


def spend_by_market_daypart(spots: DataFrame) -> DataFrame:
    """Aggregate spend by market and daypart."""
    return spots.groupBy("mercado", "segmento_horario").agg(spend())


def spot_shares(spots: DataFrame, by: str) -> DataFrame:
    """Return the spot count and share of total spots for each value of `by`, including null."""
    counts = with_totals(spots.groupBy(by).agg(spot_count()), all_spots=F.sum("spots"))
    return counts.selectExpr(by, "spots", "spots / all_spots AS spot_share")


def duration_mix(spots: DataFrame) -> DataFrame:
    """Compute the share of spots per duration range and the cumulative share from shortest to longest."""
    grouped = spots.groupBy(
        classify.duration_range(col("duracion_segundos")).alias("duration_range")
    )
    # An unpartitioned window is safe with at most six rows. The labels sort in duration order.
    duration_window = Window.orderBy(asc_nulls_last("duration_range"))
    total_spots = F.sum("spots").over(
        duration_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    cumulative_spots = when(
        isnotnull("duration_range"), F.sum("spots").over(duration_window)
    )
    return grouped.agg(spot_count()).withColumns(
        {
            "spot_share": col("spots") / total_spots,
            "cumulative_share": cumulative_spots / total_spots,
        }
    )


def daily_volume(spots: DataFrame) -> DataFrame:
    """Count spots per market and day from the first airing date to the last, filling missing days with 0."""
    return fill_missing_dates(
        spots.filter("fecha_emision IS NOT NULL")
        .groupBy("fecha_emision", "mercado")
        .agg(spot_count())
    )


def fill_missing_dates(counts: DataFrame) -> DataFrame:
    """Add a row with 0 `spots` for each (`fecha_emision`, `mercado`) pair missing from the overall date range."""
    date_bounds = counts.agg(
        F.min(unix_date("fecha_emision")).alias("first"),
        F.max(unix_date("fecha_emision")).alias("last"),
        collect_set("mercado").alias("markets"),
    )
    date_spine = date_bounds.selectExpr(
        "explode(sequence(first, last)) AS day", "markets"
    ).selectExpr(
        "date_from_unix_date(day) AS fecha_emision", "explode(markets) AS mercado"
    )
    return date_spine.join(counts, ["fecha_emision", "mercado"], "left").fillna(
        {"spots": 0}
    )


def hourly_heatmap(spots: DataFrame) -> DataFrame:
    """Count spots per market for all 24 local hours, with `intensity` relative to the market's peak hour."""
    hour = clock.extract_hour(col("hora_emision")).alias("hour")
    counts = (
        spots.filter("hora_emision IS NOT NULL")
        .groupBy("mercado", hour)
        .agg(spot_count())
    )
    market_counts = counts.groupBy("mercado").agg(
        map_from_entries(collect_list(struct("hour", "spots"))).alias("by_hour"),
        F.max("spots").alias("peak"),
    )
    hourly_count = zeroifnull(try_element_at("by_hour", "hour_of_day"))
    return market_counts.selectExpr(
        "*", "explode(sequence(0, 23)) AS hour_of_day"
    ).select(
        "mercado",
        "hour_of_day",
        classify.daypart(col("hour_of_day")).alias("segmento_horario"),
        hourly_count.alias("spots"),
        (hourly_count / col("peak")).alias("intensity"),
    )


def real_vs_estimated_spend(spots: DataFrame) -> DataFrame:
    """Split each market's spend into real and imputed costs."""
    imputed_cost = when(isnull("costo_usd_real"), col("costo_usd_final"))
    return (
        spots.groupBy("mercado")
        .agg(
            total("costo_usd_real").alias("real_spend"),
            total(imputed_cost).alias("estimated_spend"),
        )
        .selectExpr("*", "real_spend + estimated_spend AS spend")
        .selectExpr("*", "try_divide(estimated_spend, spend) AS estimated_share")
    )


def top_by_spend(
    spots: DataFrame, group_col: str, top_n: int = RANKING_LENGTH
) -> DataFrame:
    """Return the `top_n` non-null values of `group_col` by spend, breaking ties by ascending value."""
    return top_rows(
        spots.filter(all_not_null(group_col)).groupBy(group_col).agg(spend()),
        top_n,
        spend_desc_order(group_col),
    )


def top_by_spots(
    spots: DataFrame, group_col: str, top_n: int = RANKING_LENGTH
) -> DataFrame:
    """Return the `top_n` non-null values of `group_col` by spot count, breaking ties by ascending value."""
    return top_rows(
        spots.filter(all_not_null(group_col)).groupBy(group_col).agg(spot_count()),
        top_n,
        [desc("spots"), asc(group_col)],
    )


def filter_values() -> dict[str, Column]:
    """Map each `View` field to the column expression it filters on."""
    return {
        "mercado": col("mercado"),
        "medio": col("medio"),
        "segmento_horario": col("segmento_horario"),
        "validity": when(col("is_valid"), VALID).otherwise(FALSE_POSITIVE),
        "duration_range": classify.duration_range(col("duracion_segundos")),
    }


def scorecard_aggregates() -> list[Column]:
    """Return the six scorecard aggregates over the per-brand `spots`, `spend`, `seconds` and `imputed` totals."""
    total_spots = total("spots")
    return [
        total_spots.alias("total_spots"),
        total("spend").alias("total_spend"),
        try_divide(F.sum("spend"), total_spots).alias("avg_cost_per_spot"),
        (total("seconds") / clock.SECONDS_PER_HOUR).alias("total_hours"),
        count_distinct("marca_comercial").alias("unique_brands"),
        try_divide(100 * F.sum("imputed"), total_spots).alias("pct_spots_estimated"),
    ]


def _scorecard_sums(spots: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pre-aggregate spots per group and brand, so any set of groups can be rolled up into exact scorecards."""
    return spots.groupBy(*by, "marca_comercial").agg(
        spot_count(),
        spend(),
        total(col("duracion_segundos").cast("double")).alias("seconds"),
        count_if(isnull("costo_usd_real")).alias("imputed"),
    )
