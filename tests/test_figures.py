"""Tests for rankings, charts and market analyses, using a synthetic mart with hand-computed expected values."""

from datetime import date

import pytest

from airtally.plans.mart import valid_spots
from airtally.reports import advertisers, charts, dashboard, market
from airtally.reports.dashboard import View
from airtally.schemas import CABLE_TV, DAY, MART, PRIMETIME, RADIO_FM
from tests.builders import create_df, make_mart_row, collect_sorted_rows

FIRST, THIRD = date(2024, 8, 1), date(2024, 8, 3)
COLUMNS = """mercado fecha_emision hora_emision segmento_horario medio grupo_canal marca_comercial sector
    duracion_segundos costo_usd_real costo_usd_final is_valid""".split()
ROWS = [
    (
        "BRASIL",
        FIRST,
        "20:00:00",
        PRIMETIME,
        CABLE_TV,
        "Uno",
        "Acme",
        "AUTOS",
        15,
        400,
        400,
        True,
    ),
    (
        "BRASIL",
        FIRST,
        "20:59:59",
        PRIMETIME,
        CABLE_TV,
        "Uno",
        "Acme",
        "AUTOS",
        30,
        None,
        200,
        True,
    ),
    (
        "BRASIL",
        THIRD,
        "09:00:00",
        DAY,
        RADIO_FM,
        None,
        "Zeta",
        "BANCOS",
        16,
        100,
        100,
        True,
    ),
    (
        "MEXICO",
        THIRD,
        "09:30:00",
        DAY,
        RADIO_FM,
        "Dos",
        None,
        None,
        61,
        None,
        300,
        True,
    ),
    ("MEXICO", None, None, None, None, None, "Zeta", "BANCOS", None, None, None, True),
    (
        "BRASIL",
        FIRST,
        "20:00:00",
        PRIMETIME,
        CABLE_TV,
        "Uno",
        "Falsa",
        "AUTOS",
        30,
        9999,
        9999,
        False,
    ),
]


@pytest.fixture(scope="module")
def mart(spark):
    return create_df(
        spark, MART, [make_mart_row(**dict(zip(COLUMNS, row))) for row in ROWS]
    )


@pytest.fixture(scope="module")
def spots(mart):
    return valid_spots(mart)


def test_tie_at_rank_ten_is_broken_by_name_ascending(spark):
    rows = [
        make_mart_row(sector=name)
        for name in [*"ABCDEFGHI" * 2, "a", "Z", None, None, None]
    ]
    assert collect_sorted_rows(
        dashboard.top_by_spots(create_df(spark, MART, rows), "sector")
    )[8:] == [(9, "I", 2), (10, "Z", 1)]
    assert collect_sorted_rows(
        dashboard.top_by_spend(create_df(spark, MART, rows), "sector")
    )[8:] == [(9, "I", 200), (10, "Z", 100)]
    top_sectors_df = charts.compute_view_metrics(create_df(spark, MART, rows)).filter(
        "panel = 'top_sectors'"
    )
    assert collect_sorted_rows(top_sectors_df, "label") == list(zip("ABCDEFGHIZ"))


def test_shares_include_null_groups(spots):
    assert collect_sorted_rows(dashboard.spot_shares(spots, "grupo_canal")) == [
        ("Dos", 1, 0.2),
        ("Uno", 2, 0.4),
        (None, 2, 0.4),
    ]
    assert collect_sorted_rows(dashboard.duration_mix(spots)) == [
        ("0-15", 1, 0.2, 0.2),
        ("16-30", 2, 0.4, 0.6),
        ("61+", 1, 0.2, 0.8),
        (None, 1, 0.2, None),
    ]


def test_spend_by_daypart_and_real_vs_estimated(spots):
    assert collect_sorted_rows(dashboard.spend_by_market_daypart(spots)) == [
        ("BRASIL", DAY, 100),
        ("BRASIL", PRIMETIME, 600),
        ("MEXICO", DAY, 300),
        ("MEXICO", None, 0),
    ]
    assert collect_sorted_rows(dashboard.real_vs_estimated_spend(spots)) == [
        ("BRASIL", 500, 200, 700, 2 / 7),
        ("MEXICO", 0, 300, 300, 1),
    ]


def test_days_and_hours_without_spots_are_zero_filled(spots):
    assert [
        count for *_, count in collect_sorted_rows(dashboard.daily_volume(spots))
    ] == [2, 0, 0, 0, 1, 1]
    heatmap_rows = collect_sorted_rows(dashboard.hourly_heatmap(spots))
    assert len(heatmap_rows) == 48
    assert [row for row in heatmap_rows if row[3]] == [
        ("BRASIL", 9, DAY, 1, 0.5),
        ("BRASIL", 20, PRIMETIME, 2, 1),
        ("MEXICO", 9, DAY, 1, 1),
    ]


def test_concentration_uses_total_spend_as_denominator(spots):
    assert collect_sorted_rows(market.concentration_curve(spots, "sector")) == [
        (1, "AUTOS", 600, 0.6, 0.6),
        (2, "BANCOS", 100, 0.1, 0.7),
    ]
    assert [
        row[-1] for row in collect_sorted_rows(market.brand_concentration(spots))
    ] == [0.7, 0.7]
    assert collect_sorted_rows(
        advertisers.unit_cost(spots), "rank_no", "marca_comercial", "cost_per_spot"
    ) == [
        (1, "Acme", 300),
        (2, "Zeta", 50),
    ]


def test_cost_profile_computes_ratio_to_baseline(spots):
    by_medium_df = market.cost_profile(spots, "medio", CABLE_TV, "ratio")
    expected = [(RADIO_FM, 200, 2 / 3), (CABLE_TV, 300, 1), (None, 0, 0)]
    assert (
        collect_sorted_rows(by_medium_df, "medio", "cost_per_spot", "ratio") == expected
    )
    by_daypart_df = market.cost_profile(spots, "segmento_horario", DAY, "ratio")
    assert collect_sorted_rows(by_daypart_df, "segmento_horario", "ratio") == [
        (DAY, 1),
        (PRIMETIME, 1.5),
        (None, 0),
    ]


def test_summary_metrics_and_real_cost_coverage(spots):
    summary = market.summary(spots).first()
    assert (summary.first_date, summary.last_date, summary.spots, summary.spend) == (
        FIRST,
        THIRD,
        5,
        1000,
    )
    assert (
        summary.top_two_sector_share,
        summary.top_group_share,
        summary.up_to_30s_share,
    ) == (0.7, 0.4, 0.6)
    assert (summary.primetime_to_day, summary.broadcast_to_cable) == (1.5, None)
    coverage = collect_sorted_rows(
        market.real_cost_coverage(spots), "mercado", "spot_coverage", "spend_coverage"
    )
    assert coverage == [("BRASIL", 2 / 3, 5 / 7), ("MEXICO", 0, 0)]


def test_shares_are_null_when_total_is_zero(spark):
    zero_total_df = create_df(
        spark,
        MART,
        [
            make_mart_row(costo_usd_final=5.0),
            make_mart_row(costo_usd_real=-5.0, costo_usd_final=-5.0),
        ],
    )
    assert collect_sorted_rows(market.concentration_curve(zero_total_df, "sector")) == [
        (1, "BEBIDAS", 0, None, None)
    ]
    assert collect_sorted_rows(
        market.cost_profile(zero_total_df, "medio", CABLE_TV, "ratio"), "ratio"
    ) == [(None,)]
    assert collect_sorted_rows(
        dashboard.real_vs_estimated_spend(zero_total_df), "estimated_share"
    ) == [(None,)]


def test_view_filters_all_panels_except_false_positive_rate(mart):
    view = View(mercado="BRASIL", duration_range="16-30")
    metrics = {
        row[:3]: row.metric_value
        for row in charts.compute_view_metrics(mart, view).collect()
    }
    assert metrics["false_positive_rate", "BRASIL", None] == 0.25
    assert metrics["false_positive_rate", "MEXICO", None] == 0
    assert metrics["dashboard_scorecards", "total_spend", None] == 300
    assert metrics["medium_mix", RADIO_FM, None] == 0.5

    cube_df = charts.build_chart_cube(mart)
    assert collect_sorted_rows(charts.select_chart(cube_df, "top_brands", view)) == [
        ("Acme", None, 200),
        ("Zeta", None, 100),
    ]
    assert collect_sorted_rows(
        charts.select_chart(cube_df, "top_brands", View(validity="false_positive"))
    ) == [("Falsa", None, 9999)]
