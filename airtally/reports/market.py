"""Market analysis: spend concentration and costs by medium and daypart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from airtally.functions.measures import spend_desc_order, spend, spot_count, total
from airtally.functions.nulls import all_not_null
from airtally.operators.ranking import add_global_rank, with_totals
from airtally.schemas import BROADCAST_TV, CABLE_TV, DAY, PRIMETIME

SUMMARY_COLUMNS = tuple(
    "fecha_emision segmento_horario medio grupo_canal marca_comercial sector duracion_segundos costo_usd_final".split()
)


def summary(spots: DataFrame) -> DataFrame:
    """Return one row of summary metrics: date range, concentration, price ratios and the share of short spots."""
    totals = spots.agg(
        F.min("fecha_emision").alias("first_date"),
        F.max("fecha_emision").alias("last_date"),
        spot_count(),
        spend(),
        _price_ratio("medio", BROADCAST_TV, CABLE_TV).alias("broadcast_to_cable"),
        _price_ratio("segmento_horario", PRIMETIME, DAY).alias("primetime_to_day"),
        count_if(col("duracion_segundos") <= 15).alias("up_to_15s"),
        count_if(col("duracion_segundos") <= 30).alias("up_to_30s"),
    )
    top_amounts = {
        "sectors": _top_values_subquery(spots, "sector", spend(), 2),
        "brands": _top_values_subquery(spots, "marca_comercial", spend(), 10),
        "groups": _top_values_subquery(spots, "grupo_canal", spot_count(), 1),
    }

    def top_n_share(amounts_col: str, top_n: int, total_col: str) -> Column:
        return when(
            size(amounts_col) > 0,
            try_divide(_array_sum(F.slice(amounts_col, 1, top_n)), total_col),
        )

    return totals.withColumns(top_amounts).select(
        "first_date",
        "last_date",
        "spots",
        "spend",
        top_n_share("sectors", 2, "spend").alias("top_two_sector_share"),
        top_n_share("brands", 4, "spend").alias("top_four_brand_share"),
        top_n_share("brands", 10, "spend").alias("top_ten_brand_share"),
        top_n_share("groups", 1, "spots").alias("top_group_share"),
        "broadcast_to_cable",
        "primetime_to_day",
        try_divide("up_to_15s", "spots").alias("up_to_15s_share"),
        try_divide("up_to_30s", "spots").alias("up_to_30s_share"),
    )


def concentration_curve(spots: DataFrame, group_col: str) -> DataFrame:
    """Rank the non-null values of `group_col` by spend, with their share and cumulative share of total spend."""
    # The null group is ranked last and then filtered out, so it only contributes to the total.
    sort_order = [isnull(group_col), *spend_desc_order(group_col)]
    ranked = add_global_rank(
        spots.groupBy(group_col).agg(spend()), sort_order, so_far=col("spend")
    )
    return (
        with_totals(ranked, all_spend=F.sum("spend"))
        .filter(isnotnull(group_col))
        .selectExpr(
            "rank_no",
            group_col,
            "spend",
            "try_divide(spend, all_spend) AS spend_share",
            "try_divide(so_far, all_spend) AS cumulative_share",
        )
    )


def brand_concentration(
    spots: DataFrame, top_k_values: Sequence[int] = (4, 10)
) -> DataFrame:
    """Return the spend of the top k brands and its share of total spend, for each k in `top_k_values`."""
    return (
        spots.agg(spend().alias("all_spend"))
        .withColumn(
            "leaders",
            _top_values_subquery(spots, "marca_comercial", spend(), max(top_k_values)),
        )
        .withColumn("top_k", explode(lit(list(top_k_values))))
        .withColumn("leaders", F.slice("leaders", 1, col("top_k")))
        .withColumn("spend", _array_sum(col("leaders")))
        .selectExpr(
            "top_k",
            "bigint(size(leaders)) AS brands",
            "spend",
            "try_divide(spend, all_spend) AS spend_share",
        )
    )


def cost_profile(
    spots: DataFrame, by: str, baseline: str, ratio_name: str
) -> DataFrame:
    """Compute volume, spend, cost per spot and the cost ratio to the `baseline` group for each value of `by`."""
    group_stats = (
        spots.groupBy(by)
        .agg(spot_count(), spend())
        .selectExpr("*", "spend / spots AS cost_per_spot")
    )
    base_cost = F.max(when(col(by) == baseline, col("cost_per_spot")))
    return with_totals(
        group_stats,
        all_spots=F.sum("spots"),
        all_spend=F.sum("spend"),
        base_cost=base_cost,
    ).selectExpr(
        by,
        "spots",
        "spots / all_spots AS spot_share",
        "spend",
        "try_divide(spend, all_spend) AS spend_share",
        "cost_per_spot",
        f"try_divide(cost_per_spot, base_cost) AS {ratio_name}",
    )


def real_cost_coverage(spots: DataFrame) -> DataFrame:
    """Compute the fraction of spots and of spend covered by real costs in each market."""
    return spots.groupBy("mercado").agg(
        spot_count(),
        count("costo_usd_real").alias("real_spots"),
        (count("costo_usd_real") / count("*")).alias("spot_coverage"),
        try_divide(total("costo_usd_real"), total("costo_usd_final")).alias(
            "spend_coverage"
        ),
    )


def _top_values_subquery(
    spots: DataFrame, group_col: str, measure: Column, top_n: int
) -> Column:
    """Build a scalar subquery for the `top_n` values of `measure` by non-null `group_col`, as a descending array."""
    amounts = (
        spots.filter(all_not_null(group_col))
        .groupBy(group_col)
        .agg(measure.alias("amount"))
    )
    top_amounts = amounts.orderBy(desc("amount")).limit(top_n)
    return top_amounts.agg(sort_array(collect_list("amount"), asc=False)).scalar()


def _array_sum(amounts: Column) -> Column:
    return aggregate(amounts, lit(0.0), lambda acc, amount: acc + amount)


def _price_ratio(column: str, comparison: str, baseline: str) -> Column:
    def cost_per_spot(value: str) -> Column:
        return avg(when(col(column) == value, zeroifnull("costo_usd_final")))

    return try_divide(cost_per_spot(comparison), cost_per_spot(baseline))
