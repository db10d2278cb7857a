"""Metrics for all dashboard panels, derived from a single aggregation of the spots.

Each data point has a `panel`, a `label`, a `sublabel` and a `metric_value`.
"""

from dataclasses import asdict
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    grouping,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from airtally.functions import clock
from airtally.functions.measures import spend, spot_count, total
from airtally.operators.joins import stack
from airtally.reports import dashboard
from airtally.reports.dashboard import ALL, DEFAULT_VIEW, RANKING_LENGTH, View
from airtally.sources.scratch import materialize

# Each chart's label column and optional sublabel column.
CHARTS = {
    "spend_by_market_daypart": ("mercado", "segmento_horario"),
    "medium_mix": ("medio",),
    "duration_mix": ("duration_range",),
    "daily_volume": ("mercado", "fecha_emision"),
    "hourly_heatmap": ("mercado", "hour_of_day"),
    "top_brands": ("marca_comercial",),
    "top_sectors": ("sector",),
    "top_channels": ("canal_normalizado",),
    "top_channel_groups": ("grupo_canal",),
    "real_vs_estimated_spend": ("mercado",),
}

_DATA_POINT_KEY = ("panel", "label", "sublabel")
_MEASURES = ("spots", "spend", "real_spend", "estimated_spend")


def compute_view_metrics(mart: DataFrame, view: View = DEFAULT_VIEW) -> DataFrame:
    """Compute all dashboard metrics for a view: scorecards, the false-positive rate and the `CHARTS`."""
    sums = materialize(_partial_aggregates(mart, dashboard.view_predicate(view)))
    markets = sums.filter("panel = 'real_vs_estimated_spend'").groupBy("label")
    rates = markets.agg(
        expr("'false_positive_rate' AS panel"),
        expr("sum(invalid) / sum(spots) AS metric_value"),
    )

    sums = sums.filter("setting")
    brands = sums.filter("panel = 'top_brands'").withColumnRenamed(
        "label", "marca_comercial"
    )
    cards = brands.agg(*dashboard.scorecard_aggregates())
    cards = cards.unpivot([], cards.columns, "label", "metric_value").withColumn(
        "panel", lit("dashboard_scorecards")
    )
    return stack(
        [
            _compute_chart_metrics(sums),
            _zero_rows_for_days_and_hours(sums),
            rates,
            cards,
        ]
    ).select(*_DATA_POINT_KEY, "metric_value")


def build_chart_cube(mart: DataFrame) -> DataFrame:
    """Compute the `CHARTS` metrics for every non-empty view, without zero-filling missing days and hours.

    The 32 combinations of set and unset filters expand pre-aggregated rows rather than individual spots.
    """
    filters = dashboard.filter_values()
    sums = _partial_aggregates(
        mart, struct(*(value.alias(name) for name, value in filters.items()))
    ).select("setting.*", "*")
    grouping_sets = [
        [*subset, *_DATA_POINT_KEY]
        for size in range(len(filters) + 1)
        for subset in combinations(filters, size)
    ]
    view_key = struct(
        *(
            when(grouping(name) == 1, ALL).otherwise(col(name)).alias(name)
            for name in filters
        )
    )
    cube = sums.groupingSets(grouping_sets, *filters, *_DATA_POINT_KEY)
    cube = cube.agg(
        view_key.alias("setting"), *(F.sum(name).alias(name) for name in _MEASURES)
    ).drop(*filters)
    return _compute_chart_metrics(materialize(cube)).select(
        "setting.*", *_DATA_POINT_KEY, "metric_value"
    )


def select_chart(cube: DataFrame, panel: str, view: View = DEFAULT_VIEW) -> DataFrame:
    """Select one `panel` of one `view`, using only the output of `build_chart_cube`."""
    if panel not in CHARTS:
        raise ValueError(f"panel must be one of {', '.join(CHARTS)}, not {panel!r}")
    for name, value in {**asdict(view), "panel": panel}.items():
        cube = cube.filter(col(name) == value)
    return cube.select("label", "sublabel", "metric_value")


def _partial_aggregates(mart: DataFrame, view_key: Column) -> DataFrame:
    """Compute additive measures per chart data point and `view_key` value (the `setting` column)."""
    derived = {
        "setting": view_key,
        "hour_of_day": clock.extract_hour(col("hora_emision")),
        **dashboard.filter_values(),
    }
    all_dims = list(dict.fromkeys(name for dims in CHARTS.values() for name in dims))
    is_imputed = isnull("costo_usd_real")
    grouped = mart.withColumns(derived).groupingSets(
        [["setting", *dims] for dims in CHARTS.values()], "setting", *all_dims
    )
    sums = grouped.agg(
        F.grouping_id().alias("unused"),
        spot_count(),
        spend(),
        total("costo_usd_real").alias("real_spend"),
        total(when(is_imputed, col("costo_usd_final"))).alias("estimated_spend"),
        total(col("duracion_segundos").cast("double")).alias("seconds"),
        count_if(is_imputed).alias("imputed"),
        count_if(~col("is_valid")).alias("invalid"),
    )
    when_clauses = []
    for panel, dims in CHARTS.items():
        grouping_id = sum(
            1 << bit for bit, name in enumerate(reversed(all_dims)) if name not in dims
        )
        label, sublabel, *_ = *dims, "NULL"
        when_clauses.append(
            f"WHEN {grouping_id} THEN array('{panel}', {label}, string({sublabel}))"
        )
    keyed = sums.withColumn("place", expr(f"CASE unused {' '.join(when_clauses)} END"))
    key_columns = {
        name: col("place")[position] for position, name in enumerate(_DATA_POINT_KEY)
    }
    return keyed.withColumns(key_columns).drop("unused", "place", *all_dims)


def _compute_chart_metrics(sums: DataFrame) -> DataFrame:
    by_chart = Window.partitionBy("setting", "panel")
    is_spend_chart = col("panel").isin(
        "spend_by_market_daypart", "top_brands", "top_sectors"
    )
    sums = sums.withColumn(
        "metric_value", when(is_spend_chart, col("spend")).otherwise(col("spots"))
    )
    totals = sums.filter("panel = 'spend_by_market_daypart' OR sublabel IS NOT NULL")
    shares = sums.filter("panel IN ('medium_mix', 'duration_mix')")
    shares = shares.withColumn(
        "metric_value", col("spots") / F.sum("spots").over(by_chart)
    )
    rank = row_number().over(
        by_chart.orderBy(F.round("metric_value", 2).desc(), "label")
    )
    ranked = sums.filter("startswith(panel, 'top_') AND label IS NOT NULL").withColumn(
        "place", rank
    )
    spend_split = sums.filter("panel = 'real_vs_estimated_spend'").selectExpr(
        "setting",
        "panel",
        "label",
        """stack(3, 'real_spend', real_spend, 'estimated_spend', estimated_spend,
            'estimated_share', try_divide(estimated_spend, real_spend + estimated_spend)
        ) AS (sublabel, metric_value)""",
    )
    top_ranked = ranked.filter(col("place") <= RANKING_LENGTH)
    return stack(
        df.select(*spend_split.columns)
        for df in (totals, shares, top_ranked, spend_split)
    )


def _zero_rows_for_days_and_hours(sums: DataFrame) -> DataFrame:
    days = sums.filter("panel = 'daily_volume' AND sublabel IS NOT NULL")
    days = dashboard.fill_missing_dates(
        days.selectExpr("date(sublabel) AS fecha_emision", "label AS mercado", "spots")
    )
    days = days.filter("spots = 0").selectExpr(
        "'daily_volume'", "mercado", "string(fecha_emision)"
    )
    hours = sums.filter("panel = 'hourly_heatmap' AND sublabel IS NOT NULL").groupBy(
        "panel", "label"
    )
    hours = hours.agg(
        expr(
            "array_except(CAST(sequence(0, 23) AS array<string>), collect_list(sublabel)) AS empty"
        )
    )
    hours = hours.selectExpr("panel", "label", "explode(empty) AS sublabel")
    return hours.union(days).withColumn("metric_value", lit(0.0))
