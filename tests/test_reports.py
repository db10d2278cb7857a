"""Tests for reports that return approximate results or use a separate code path for large groups."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest

from airtally.plans.mart import valid_spots
from airtally.reports import airtime, prices, reach
from airtally.schemas import MART
from tests.builders import create_df, make_mart_row, collect_sorted_rows


@pytest.fixture(scope="module")
def spots(spark, mart_of, tangled_dir):
    """Return the edge-case spots plus enough random rows to push the sketches out of exact mode."""
    rng = random.Random(2)
    random_rows = [
        make_mart_row(
            fecha_emision=date(2025, 3, rng.randrange(5, 8)),
            marca_comercial=f"Brand {rng.randrange(20_000)}",
            version=rng.choice([None, "", "x" * 300 + "a", "x" * 300 + "b"]),
            costo_usd_real=rng.lognormvariate(5, 2),
        )
        for _ in range(30_000)
    ]
    return valid_spots(mart_of(tangled_dir)).union(create_df(spark, MART, random_rows))


def test_distinct_counts_are_within_five_percent(spots):
    creatives_by_scope = defaultdict(list)
    for row in spots.toArrow().to_pylist():
        if row["fecha_emision"] and row["marca_comercial"] is not None:
            market = row["mercado"]
            for scope in [
                ("day", market, row["fecha_emision"]),
                ("market", market, None),
                ("all", None, None),
            ]:
                creatives_by_scope[scope].append(
                    (row["marca_comercial"], row["version"] or "")
                )

    estimates = {
        row[:3]: row
        for row in reach.estimate_distinct_counts(
            reach.build_daily_sketches(spots)
        ).collect()
    }
    assert estimates.keys() == creatives_by_scope.keys()
    for scope, creatives in creatives_by_scope.items():
        assert estimates[scope].spots == len(creatives)
        assert estimates[scope].unique_brands == pytest.approx(
            len(dict(creatives)), rel=0.05
        )
        assert estimates[scope].unique_creatives == pytest.approx(
            len(set(creatives)), rel=0.05
        )


def test_distinct_counts_are_empty_for_empty_input(spark):
    assert reach.estimate_distinct_counts(
        reach.build_daily_sketches(create_df(spark, MART, []))
    ).isEmpty()


def test_quantiles_are_observed_costs_within_rank_tolerance(spots):
    costs_by_group = defaultdict(list)
    for row in spots.filter("costo_usd_real IS NOT NULL").toArrow().to_pylist():
        costs_by_group[row["mercado"], row["medio"], row["segmento_horario"]].append(
            row["costo_usd_real"]
        )

    quantiles_by_group = {
        row[:3]: row for row in prices.cost_quantiles(spots).collect()
    }
    assert quantiles_by_group.keys() == costs_by_group.keys()
    for group, row in quantiles_by_group.items():
        costs = sorted(costs_by_group[group])
        assert (row.donors, row.min_cost, row.max_cost) == (
            len(costs),
            costs[0],
            costs[-1],
        )
        for name, fraction in prices.QUANTILES.items():
            ranks = range(
                bisect_left(costs, row[name]) + 1, bisect_right(costs, row[name]) + 1
            )
            assert (
                min(abs(rank - fraction * len(costs)) for rank in ranks)
                <= 1 + len(costs) / 100
            )


def test_ad_break_spanning_multiple_tiles_counts_each_brand_pair_once(spark):
    brands = [f"Brand {number:02d}" for number in range(13)]
    spot_rows = [
        make_mart_row(
            marca_comercial=brand, canal_normalizado=channel, hora_emision=time
        )
        for brand in brands * 2
        for channel, time in [
            ("Uno", "10:00:00"),
            ("Uno", "11:00:00"),
            ("Dos", "10:00:00"),
        ]
    ]
    clashes_df = airtime.competitor_clashes(
        create_df(spark, MART, spot_rows), brands_per_tile=3
    )
    expected = [(*pair, 3, 2) for pair in combinations(brands, 2)]
    assert (
        collect_sorted_rows(
            clashes_df, "brand_a", "brand_b", "shared_breaks", "channels"
        )
        == expected
    )


def test_ad_breaks_span_midnight_and_split_on_gaps_over_ten_seconds(spark):
    times = [(30, "23:59:50"), (31, "00:00:30"), (31, "00:01:11")]
    spot_rows = [
        make_mart_row(fecha_emision=date(2024, 8, day), hora_emision=time)
        for day, time in times
    ]
    breaks_df = airtime.ad_breaks(create_df(spark, MART, spot_rows))
    assert collect_sorted_rows(breaks_df, "start_time", "length_seconds", "spots") == [
        ("00:01:11", 30, 1),
        ("23:59:50", 70, 2),
    ]
