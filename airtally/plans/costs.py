"""Cost imputation: estimate a spot's cost as the mean real cost of the most similar spots (its donors)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bit_count,
    col,
    count,
    expr,
    grouping_id,
    nullifzero,
    size,
    struct,
    when,
)

from airtally.functions.nulls import all_not_null
from airtally.operators.joins import lookup
from airtally.sources.scratch import materialize

# Columns on which a spot must match its donors at each fallback level. Nulls never match.
FALLBACK_LEVELS = {
    1: ("mercado", "medio", "segmento_horario"),
    2: ("medio", "segmento_horario"),
    3: ("segmento_horario",),
}
PRICE_COLUMNS = FALLBACK_LEVELS[1]

_IS_DONOR = "is_valid AND costo_usd_real IS NOT NULL"


def cost_donors(spots_df: DataFrame) -> DataFrame:
    """Return the imputation donors: valid spots with a real cost."""
    return spots_df.filter(_IS_DONOR)


def build_price_table(spots_df: DataFrame) -> DataFrame:
    """Compute `donors` and `avg_cost` for every group at each `fallback_level` in one pass over the donors.

    Columns that a level doesn't use are null. Each level averages donor rows, never other averages.
    """
    grouping_sets = [list(columns) for columns in FALLBACK_LEVELS.values()]
    prices_df = (
        cost_donors(spots_df)
        .groupingSets(grouping_sets, *PRICE_COLUMNS)
        .agg(
            (bit_count(grouping_id()) + 1).alias("fallback_level"),
            count("*").alias("donors"),
            avg("costo_usd_real").alias("avg_cost"),
        )
    )
    # Level n leaves n - 1 columns unused. A group with more nulls has a null key and can never match.
    null_count = len(PRICE_COLUMNS) - size(array_compact(array(*PRICE_COLUMNS)))
    return prices_df.filter(null_count < col("fallback_level"))


def attach_prices(df: DataFrame, spots_df: DataFrame) -> DataFrame:
    """Add `donors_<level>` and `avg_cost_<level>` to `df`, a subset of `spots_df`.

    Both are null for a level without donors. All levels are precomputed for each combination of `PRICE_COLUMNS`,
    so `df` is joined only once.
    """
    donor_cost = when(expr(_IS_DONOR), col("costo_usd_real"))
    metrics = []
    for level, columns in FALLBACK_LEVELS.items():
        window = Window.partitionBy(*reversed(columns))
        donors = when(all_not_null(*columns), nullifzero(F.sum("donors").over(window)))
        metrics += [
            donors.alias(f"donors_{level}"),
            (F.sum("cost").over(window) / donors).alias(f"avg_cost_{level}"),
        ]
    join_key = struct(*PRICE_COLUMNS)
    agg_df = spots_df.groupBy(*PRICE_COLUMNS).agg(
        count(donor_cost).alias("donors"), F.sum(donor_cost).alias("cost")
    )
    # One partition is enough: a few dozen rows, plus three per market for each unknown medium code.
    prices_df = materialize(
        agg_df.coalesce(1).select(join_key.alias("_cell"), *metrics)
    )
    return lookup(df.withColumn("_cell", join_key), prices_df, ["_cell"]).drop("_cell")


def impute_costs(spots_df: DataFrame) -> DataFrame:
    """Add `costo_usd_estimado` to every spot, and `costo_usd_final`: the real cost, falling back to the estimate.

    There is no fallback to a global mean: a daypart without donors leaves the estimate null, which the data quality
    checks then report. `spots_df` is scanned twice, so it should be cheap to read.
    """
    estimates = ", ".join(f"avg_cost_{level}" for level in FALLBACK_LEVELS)
    return attach_prices(spots_df, spots_df).selectExpr(
        *spots_df.columns,
        f"coalesce({estimates}) AS costo_usd_estimado",
        f"coalesce(costo_usd_real, {estimates}) AS costo_usd_final",
    )
