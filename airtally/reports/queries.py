"""Report entry points, computed from a data directory and the `target` warehouse; see `Workspace.open`.

Each report reads the published mart if it is up to date, and otherwise builds only the required columns. Publish the
mart first when running several. Reports cover valid spots unless noted otherwise; dashboard panels accept a `view`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airtally.markets import BRASIL, MEXICO
from airtally.plans.costs import PRICE_COLUMNS
from airtally.plans.cycles import AUDIT_FILE_KEY
from airtally.plans.mart import mart_from_folder
from airtally.reports import advertisers, airtime, dashboard, market, prices, reach
from airtally.reports.dashboard import DEFAULT_VIEW, View
from airtally.schemas import CABLE_TV, DAY, PRIMETIME
from airtally.sources.scratch import materialize
from airtally.sources.workspace import Workspace

BRASIL_CABLE_PRIMETIME = View(
    BRASIL.name, CABLE_TV, PRIMETIME, dashboard.VALID, "16-30"
)

_BRAND_COLUMN = "marca_comercial"
_COST_COLUMN = "costo_usd_final"
_REAL_COST_COLUMN = "costo_usd_real"
_CREATIVE_KEY = ("mercado", _BRAND_COLUMN, "version")
_DURATION_COLUMNS = (MEXICO.key_duration, "duracion_segundos")


def dashboard_scorecards(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    view: View = DEFAULT_VIEW,
) -> DataFrame:
    """Return spot count, spend, cost per spot, hours aired, distinct brands and the percentage of imputed costs."""
    return dashboard.scorecards(
        _spots(
            spark,
            data_dir,
            target,
            [_BRAND_COLUMN, "duracion_segundos", _REAL_COST_COLUMN, _COST_COLUMN],
            view,
        )
    )


def filter_spots(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    view: View = BRASIL_CABLE_PRIMETIME,
) -> DataFrame:
    """Return the mart rows matching a dashboard view; defaults to Brazil's 16-30 second prime-time cable spots."""
    return dashboard.filter_spots(mart_from_folder(spark, data_dir, target), view)


def false_positive_rate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the share of all spots retracted by the next audit file, per market."""
    return dashboard.false_positive_rate(
        mart_from_folder(spark, data_dir, target, ["mercado", "is_valid"])
    )


def false_positive_rate_by_file(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the false-positive rate per audit file. Confirmed spots count under the newer file, so its rate is 0."""
    mart = mart_from_folder(spark, data_dir, target, [*AUDIT_FILE_KEY, "is_valid"])
    return dashboard.false_positive_rate(mart, by=AUDIT_FILE_KEY)


def spend_by_market_daypart(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    view: View = DEFAULT_VIEW,
) -> DataFrame:
    """Aggregate advertising spend by market and daypart, including both real and imputed costs."""
    spots = _spots(
        spark, data_dir, target, ["mercado", "segmento_horario", _COST_COLUMN], view
    )
    return dashboard.spend_by_market_daypart(spots)


def medium_mix(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    view: View = DEFAULT_VIEW,
) -> DataFrame:
    """Compute the share of spots per medium."""
    return dashboard.spot_shares(
        _spots(spark, data_dir, target, ["medio"], view), "medio"
    )


def duration_mix(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    view: View = DEFAULT_VIEW,
) -> DataFrame:
    """Compute the share and cumulative share of spots in each 15-second duration range."""
    return dashboard.duration_mix(
        _spots(spark, data_dir, target, ["duracion_segundos"], view)
    )


def daily_volume(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    view: View = DEFAULT_VIEW,
) -> DataFrame:
    """Count spots per airing date and market, including days without airings."""
    return dashboard.daily_volume(
        _spots(spark, data_dir, target, ["mercado", "fecha_emision"], view)
    )


def real_vs_estimated_spend(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    view: View = DEFAULT_VIEW,
) -> DataFrame:
    """Split each market's spend into real and imputed costs."""
    return dashboard.real_vs_estimated_spend(
        _spots(
            spark, data_dir, target, ["mercado", _REAL_COST_COLUMN, _COST_COLUMN], view
        )
    )


def hourly_heatmap(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    view: View = DEFAULT_VIEW,
) -> DataFrame:
    """Count spots by market and local hour, with each hour's daypart and relative intensity."""
    return dashboard.hourly_heatmap(
        _spots(spark, data_dir, target, ["mercado", "hora_emision"], view)
    )


def top_brands(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    view: View = DEFAULT_VIEW,
) -> DataFrame:
    """Return the top ten brands by spend."""
    return dashboard.top_by_spend(
        _spots(spark, data_dir, target, [_BRAND_COLUMN, _COST_COLUMN], view),
        _BRAND_COLUMN,
    )


def top_channels(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    view: View = DEFAULT_VIEW,
) -> DataFrame:
    """Return the top ten channels by spot count."""
    return dashboard.top_by_spots(
        _spots(spark, data_dir, target, ["canal_normalizado"], view),
        "canal_normalizado",
    )


def top_sectors(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    view: View = DEFAULT_VIEW,
) -> DataFrame:
    """Return the top ten sectors by spend."""
    return dashboard.top_by_spend(
        _spots(spark, data_dir, target, ["sector", _COST_COLUMN], view), "sector"
    )


def top_channel_groups(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    view: View = DEFAULT_VIEW,
) -> DataFrame:
    """Return the top ten channel groups by spot count."""
    return dashboard.top_by_spots(
        _spots(spark, data_dir, target, ["grupo_canal"], view), "grupo_canal"
    )


def market_analysis_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return summary metrics: date range, concentration, price ratios and the share of short spots."""
    return market.summary(_spots(spark, data_dir, target, [*market.SUMMARY_COLUMNS]))


def sector_concentration(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rank sectors by spend, with their share and cumulative share of total spend."""
    return market.concentration_curve(
        _spots(spark, data_dir, target, ["sector", _COST_COLUMN]), "sector"
    )


def brand_concentration(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the spend share of the top four and top ten brands."""
    return market.brand_concentration(
        _spots(spark, data_dir, target, [_BRAND_COLUMN, _COST_COLUMN])
    )


def channel_group_share(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute each channel group's share of aired spots."""
    return dashboard.spot_shares(
        _spots(spark, data_dir, target, ["grupo_canal"]), "grupo_canal"
    )


def medium_cost_profile(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute volume, spend, cost per spot and the cost ratio to cable TV for each medium."""
    return market.cost_profile(
        _spots(spark, data_dir, target, ["medio", _COST_COLUMN]),
        "medio",
        CABLE_TV,
        "ratio_to_cable",
    )


def daypart_cost_profile(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute volume, spend, cost per spot and the cost ratio to daytime for each daypart."""
    spots = _spots(spark, data_dir, target, ["segmento_horario", _COST_COLUMN])
    return market.cost_profile(spots, "segmento_horario", DAY, "ratio_to_day")


def real_cost_coverage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the fraction of spots and of spend covered by real costs in each market."""
    return market.real_cost_coverage(
        _spots(spark, data_dir, target, ["mercado", _REAL_COST_COLUMN, _COST_COLUMN])
    )


def brand_unit_cost(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the spot count and cost per spot of the top ten brands by spend."""
    return advertisers.unit_cost(
        _spots(spark, data_dir, target, [_BRAND_COLUMN, _COST_COLUMN])
    )


def brand_share_of_voice(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute each brand's daily and rolling seven-day share of its sector's air time, per market."""
    spots = _spots(
        spark,
        data_dir,
        target,
        ["mercado", "fecha_emision", "sector", _BRAND_COLUMN, "duracion_segundos"],
    )
    return advertisers.share_of_voice(spots)


def brand_media_plan(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Break down each brand's spots by market, medium and daypart, with price and spot duration."""
    return advertisers.media_plan(
        _spots(
            spark,
            data_dir,
            target,
            [_BRAND_COLUMN, *PRICE_COLUMNS, "duracion_segundos", _COST_COLUMN],
        )
    )


def brand_group_dependency(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Measure each brand's dependency on a single channel group."""
    return advertisers.group_dependency(
        _spots(spark, data_dir, target, [_BRAND_COLUMN, "grupo_canal", _COST_COLUMN])
    )


def cross_market_brands(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compare per-market metrics for brands that advertise in both Brazil and Mexico."""
    return advertisers.cross_market_brands(
        _spots(spark, data_dir, target, [_BRAND_COLUMN, "mercado", _COST_COLUMN])
    )


def market_factor_scenarios(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compare brand rankings with Mexican prices at 50% to 150% of the Brazilian prices they are imputed from."""
    return advertisers.market_factor_scenarios(
        _spots(spark, data_dir, target, [_BRAND_COLUMN, "mercado", _COST_COLUMN])
    )


def campaign_flights(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each creative's flights (consecutive days on air), with their channels and spend."""
    spots = _spots(
        spark,
        data_dir,
        target,
        [*_CREATIVE_KEY, "fecha_emision", "canal_normalizado", _COST_COLUMN],
    )
    return advertisers.campaign_flights(spots)


def overlapping_airings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find spots whose air times overlap on the same channel in the same city."""
    spots = _spots(
        spark, data_dir, target, [*airtime.TIMING_COLUMNS, "marca_raw", "version"]
    )
    return airtime.overlapping_airings(materialize(spots))


def ad_breaks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the commercial breaks per channel and city, with their duration, ad clutter and spend."""
    return airtime.ad_breaks(
        _spots(
            spark,
            data_dir,
            target,
            [*airtime.TIMING_COLUMNS, _BRAND_COLUMN, _COST_COLUMN],
        )
    )


def competitor_clashes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count how often competing brands in a sector air in the same commercial break."""
    return airtime.competitor_clashes(
        materialize(
            _spots(
                spark,
                data_dir,
                target,
                [*airtime.TIMING_COLUMNS, _BRAND_COLUMN, "sector"],
            )
        )
    )


def truncation_loss(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the booked air time lost to truncated spots in Mexico, per brand and channel."""
    return airtime.truncation_loss(
        _spots(
            spark,
            data_dir,
            target,
            [_BRAND_COLUMN, "canal_normalizado", *_DURATION_COLUMNS, _COST_COLUMN],
        )
    )


def cost_averages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the imputation price table with the number of spots, valid or not, imputed from each price."""
    mart = mart_from_folder(
        spark, data_dir, target, [*PRICE_COLUMNS, _REAL_COST_COLUMN, "is_valid"]
    )
    return prices.cost_averages(materialize(mart))


def imputation_backtest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the leave-one-out error of the fallback averages against known costs."""
    return prices.imputation_backtest(
        materialize(
            _spots(spark, data_dir, target, [*PRICE_COLUMNS, _REAL_COST_COLUMN])
        )
    )


def cost_outliers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find real costs far from their peer group's median, which distort the imputation averages."""
    return prices.cost_outliers(
        materialize(_spots(spark, data_dir, target, [*prices.OUTLIER_COLUMNS]))
    )


def approx_cost_quantiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute approximate quantiles of real costs for each imputation price group."""
    return prices.cost_quantiles(
        _spots(spark, data_dir, target, [*PRICE_COLUMNS, _REAL_COST_COLUMN])
    )


def approx_unique_brands(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches per market and day, then estimate distinct brands and creatives from them."""
    spots = _spots(spark, data_dir, target, [*_CREATIVE_KEY, "fecha_emision"])
    table = Workspace.open(spark, data_dir, target).warehouse.table(
        "marts", "daily_sketches"
    )
    return reach.estimate_distinct_counts(
        table.replace(reach.build_daily_sketches(spots))
    )


def _spots(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    columns: Sequence[str],
    view: View = DEFAULT_VIEW,
) -> DataFrame:
    filter_columns = ["is_valid"] if view == DEFAULT_VIEW else dashboard.FILTER_COLUMNS
    mart = mart_from_folder(
        spark, data_dir, target, list(dict.fromkeys([*columns, *filter_columns]))
    )
    return dashboard.filter_spots(mart, view)
