"""Diagnostics for cost imputation quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    percentile_approx,
    try_divide,
    when,
)

from airtally.functions.nulls import all_not_null
from airtally.operators.joins import join_null_safe, lookup
from airtally.operators.median import exact_medians
from airtally.plans.costs import (
    FALLBACK_LEVELS,
    PRICE_COLUMNS,
    attach_prices,
    cost_donors,
    build_price_table,
)
from airtally.sources.scratch import materialize

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Grouping key for spots with comparable costs per second.
PEER_GROUP_KEY = ("mercado", "canal_normalizado", "segmento_horario")
OUTLIER_COLUMNS = (
    *PEER_GROUP_KEY,
    "fecha_emision",
    "hora_emision",
    "marca_raw",
    "duracion_segundos",
    "costo_usd_real",
)


def cost_averages(spots: DataFrame) -> DataFrame:
    """Return the price table with `imputed_spots`, the number of spots whose missing cost is imputed from each row.

    `spots` must include false positives: they are excluded from the averages but still receive an imputed cost.
    """
    missing_cost_counts = (
        spots.filter("costo_usd_real IS NULL").groupBy(*PRICE_COLUMNS).count()
    )
    fallback_level = coalesce(
        *(when(isnotnull(f"donors_{level}"), level) for level in FALLBACK_LEVELS)
    )
    fallback_columns = [
        when(
            fallback_level.isin(
                *(
                    level
                    for level, columns in FALLBACK_LEVELS.items()
                    if name in columns
                )
            ),
            col(name),
        ).alias(name)
        for name in PRICE_COLUMNS
    ]
    imputed_counts = (
        attach_prices(missing_cost_counts, spots)
        .groupBy(fallback_level.alias("fallback_level"), *fallback_columns)
        .agg(F.sum("count").alias("imputed_spots"))
    )
    join_keys = ["fallback_level", *PRICE_COLUMNS]
    return join_null_safe(
        build_price_table(spots), imputed_counts, join_keys, "left"
    ).selectExpr(
        *join_keys, "donors", "avg_cost", "coalesce(imputed_spots, 0) AS imputed_spots"
    )


def imputation_backtest(spots: DataFrame) -> DataFrame:
    """Compute the leave-one-out error of the fallback averages by medium and daypart.

    Each leave-one-out mean is derived from the group's mean and count, which avoids re-aggregating.
    """
    leave_one_out_sql = ", ".join(
        f"try_divide(avg_cost_{level} * donors_{level} - costo_usd_real, donors_{level} - 1)"
        for level in FALLBACK_LEVELS
    )
    return (
        attach_prices(cost_donors(spots), spots)
        .withColumn(
            "error", expr(f"abs(coalesce({leave_one_out_sql}) - costo_usd_real)")
        )
        .filter("error IS NOT NULL")
        .groupBy("medio", "segmento_horario")
        .agg(
            count("*").alias("tested"),
            avg("error").alias("mean_abs_error"),
            try_divide(F.sum("error"), F.sum(F.abs("costo_usd_real"))).alias(
                "relative_error"
            ),
        )
    )


def cost_outliers(spots: DataFrame, factor: float = 5, min_peers: int = 5) -> DataFrame:
    """Return spots whose real cost per second is more than `factor` times above or below their peer group's median."""
    priced_spots = (
        spots.filter(all_not_null(*PEER_GROUP_KEY, "costo_usd_real"))
        .filter("duracion_segundos > 0")
        .select(*OUTLIER_COLUMNS)
        .withColumn(
            "cost_per_second", try_divide("costo_usd_real", "duracion_segundos")
        )
    )
    medians = exact_medians(priced_spots, PEER_GROUP_KEY, "cost_per_second").filter(
        (col("n") >= min_peers) & (col("median") > 0)
    )
    unit_cost = col("cost_per_second")
    peer_median = col("median")
    direction = when(unit_cost > peer_median * factor, "high").when(
        unit_cost < peer_median / factor, "low"
    )
    return (
        lookup(priced_spots, materialize(medians), PEER_GROUP_KEY, "inner")
        .select(
            *priced_spots.columns,
            peer_median.alias("peer_median"),
            direction.alias("direction"),
        )
        .filter("direction IS NOT NULL")
    )


def cost_quantiles(spots: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate quantiles of real costs per price group. The relative rank error is at most 1/`accuracy`."""
    group_stats = (
        cost_donors(spots)
        .groupBy(*PRICE_COLUMNS)
        .agg(
            count("*").alias("donors"),
            F.min("costo_usd_real").alias("min_cost"),
            percentile_approx(
                "costo_usd_real", list(QUANTILES.values()), accuracy
            ).alias("quantiles"),
            F.max("costo_usd_real").alias("max_cost"),
        )
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return group_stats.selectExpr(
        *PRICE_COLUMNS, "donors", "min_cost", *quantile_exprs, "max_cost"
    )
