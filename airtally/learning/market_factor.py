"""Per-market calibration factors for imputed spend.

The fallback averages price a Mexican spot at the Brazilian mean for its medium and daypart. Some advertisers share
their invoices. The factor is the billed amount for their spots divided by the fallback estimate for the same spots,
so the market's adjusted spend no longer depends on Brazil's price level.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from airtally.functions.measures import spend, total
from airtally.functions.nulls import all_not_null
from airtally.markets import MARKETS
from airtally.operators.dedup import first_per_key
from airtally.operators.joins import lookup
from airtally.sources.scratch import materialize

# Mart columns required to fit the factors.
COLUMNS = tuple(
    """mercado fecha_emision hora_emision canal_raw marca_raw costo_usd_real costo_usd_estimado costo_usd_final
    is_valid""".split()
)

ByMarket = Mapping[str, float]

# Join keys: each bill column mapped to the matching expression on the spots.
_AIRING_KEY_EXPRS = {
    "mercado": "mercado",
    "fecha": "string(fecha_emision)",
    "hora": "hora_emision",
    "canal": "canal_raw",
    "marca": "marca_raw",
}


def with_billed_prices(spots: DataFrame, bills: DataFrame) -> DataFrame:
    """Add `billed_price`: the amount of the airing's latest bill, if it is positive and finite."""
    latest_bills = first_per_key(
        bills.filter(all_not_null(*_AIRING_KEY_EXPRS)),
        list(_AIRING_KEY_EXPRS),
        [desc("billed_at"), desc("bill_id")],
    )
    prices = latest_bills.filter("importe_usd > 0 AND importe_usd < double('inf')")
    prices = materialize(
        prices.selectExpr(*_AIRING_KEY_EXPRS, "importe_usd AS billed_price")
    )
    keyed_spots = spots.withColumns(
        {name: F.expr(expr) for name, expr in _AIRING_KEY_EXPRS.items()}
    )
    return lookup(keyed_spots, prices, list(_AIRING_KEY_EXPRS)).select(
        *spots.columns, "billed_price"
    )


def compute_market_factors(
    spots: DataFrame,
    factors: ByMarket | None = None,
    known_spend: ByMarket | None = None,
) -> DataFrame:
    """Compute each market's factor, its supporting totals, and spend before and after adjustment.

    Expects valid `spots` with a `billed_price` column. An entry in `factors` overrides the market's factor. An entry
    in `known_spend` sets the factor so that adjusted spend equals that total. With no calibration data, it is 1.
    """
    is_unpriced = isnull("costo_usd_real")
    is_billed = isnotnull("billed_price")
    is_matched = is_unpriced & is_billed & isnotnull("costo_usd_estimado")
    market_totals = spots.groupBy("mercado").agg(
        count_if(is_matched).alias("matched_spots"),
        total(when(is_matched, col("billed_price"))).alias("billed_spend"),
        total(when(is_matched, col("costo_usd_estimado"))).alias("matched_estimate"),
        spend(),
        total(coalesce("costo_usd_real", "billed_price")).alias("certain"),
        total(when(is_unpriced & ~is_billed, col("costo_usd_estimado"))).alias(
            "imputed"
        ),
    )
    known_spend_factor = try_divide(
        _lookup_market_value(known_spend) - col("certain"), "imputed"
    )
    fitted_factor = F.expr(
        "IF(matched_estimate > 0, billed_spend / matched_estimate, 1)"
    )
    return market_totals.withColumn(
        "market_factor",
        coalesce(_lookup_market_value(factors), known_spend_factor, fitted_factor),
    ).selectExpr(
        "mercado",
        "matched_spots",
        "billed_spend",
        "matched_estimate",
        "market_factor",
        "spend",
        "certain + market_factor * imputed AS adjusted_spend",
    )


def reprice(spots: DataFrame, factors: DataFrame) -> DataFrame:
    """Add `market_factor`, `cost_source` and the adjusted cost `costo_usd_ajustado`, and drop `billed_price`."""
    cost_exprs = {
        "real": "costo_usd_real",
        "billed": "billed_price",
        "adjusted": "costo_usd_estimado * market_factor",
    }
    when_clauses = " ".join(
        f"WHEN {cost} IS NOT NULL THEN '{name}'" for name, cost in cost_exprs.items()
    )
    # Broadcast the factors table, which has only one row per market.
    joined = spots.join(
        broadcast(factors.select("mercado", "market_factor")), "mercado", "left"
    )
    return joined.withColumn(
        "market_factor", coalesce("market_factor", lit(1.0))
    ).selectExpr(
        *spots.drop("billed_price").columns,
        "market_factor",
        f"CASE {when_clauses} ELSE 'none' END AS cost_source",
        f"coalesce({', '.join(cost_exprs.values())}) AS costo_usd_ajustado",
    )


def _lookup_market_value(values: ByMarket | None) -> Column:
    if unknown_markets := set(values or {}) - {market.name for market in MARKETS}:
        raise ValueError(f"There is no market {', '.join(sorted(unknown_markets))}")
    cases = [
        when(col("mercado") == name, float(value))
        for name, value in (values or {}).items()
    ]
    return coalesce(*cases, lit(None).cast("double"))
