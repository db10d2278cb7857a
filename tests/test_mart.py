"""Tests for the mart, using variations of a synthetic dataset with hand-computed expected values."""

import random
from datetime import date

import pytest

from airtally import schemas
from airtally.operators import joins
from airtally.plans import costs
from airtally.plans.mart import build_mart, valid_spots
from airtally.plans.reconcile import reconcile_raw
from airtally.reports import charts, dashboard
from airtally.sources.inputs import Dictionaries
from tests import tangled
from tests.builders import (
    make_brasil_row,
    create_df,
    make_mexico_row,
    create_raw_tables,
    collect_sorted_rows,
    write_input_tables,
)
from tests.compare import assert_same_rows, run_sql_statement

OLD = "20240830"
DIA1 = "20240831"
DIA2 = "20240901"

# `producto` identifies each row's test case in the assertions.
BRAZILIAN_ROWS = [
    make_brasil_row(
        OLD, "27/08/2024", "20:00:00", valor_dolar=9999, producto="too old"
    ),
    make_brasil_row(
        DIA1, "28/08/2024", "18:00:00", valor_dolar=100, producto="on edge"
    ),
    make_brasil_row(
        DIA1,
        "29/08/2024",
        "01:59:59",
        version=None,
        duracion=15,
        valor_dolar=170,
        producto="superseded",
    ),
    make_brasil_row(
        DIA2,
        "29/08/2024",
        "01:59:59",
        version="",
        duracion=15,
        valor_dolar=200,
        producto="confirmed",
    ),
    make_brasil_row(
        DIA2,
        "29/08/2024",
        "01:59:59",
        version="",
        duracion=15,
        valor_dolar=200,
        producto="confirmed",
    ),
    make_brasil_row(
        DIA1,
        "30/08/2024",
        "21:00:00",
        emisora="CINE",
        marca="Zeta",
        valor_dolar=5000,
        producto="retracted",
    ),
    make_brasil_row(
        DIA2,
        "30/08/2024",
        "23:00:00",
        emisora="CINE",
        marca="Zeta",
        valor_dolar=0,
        producto="zero cost",
    ),
    make_brasil_row(
        DIA2,
        "31/08/2024",
        "08:00:00",
        medio="TV",
        emisora="REDE UM",
        valor_dolar=900,
        producto="morning",
    ),
    make_brasil_row(
        DIA2,
        "31/08/2024",
        "17:59:59",
        medio="RD",
        emisora="SOL FM",
        valor_dolar=20,
        producto="fm",
    ),
    make_brasil_row(
        DIA2,
        "31/08/2024",
        "16:00:00",
        medio="RD",
        emisora="SOL FM",
        valor_dolar=40,
        producto="fm again",
    ),
    make_brasil_row(
        DIA2, "31/08/2024", "12:00:00", medio="RD", emisora="SUL AM", producto="am"
    ),
]
MEXICAN_ROWS = [
    make_mexico_row(
        DIA1,
        "2024-08-29 07:59:59 -06:00",
        medio="Radio - AM",
        canal="ONDA",
        producto="own edge",
    ),
    make_mexico_row(
        DIA1, "2024-08-30 23:30:00 -06:00", seg_truncados=0, producto="uncut"
    ),
    make_mexico_row(
        DIA2, "2024-08-30 23:30:00 -07:00", seg_truncados=5, producto="cut"
    ),
    make_mexico_row(
        DIA1,
        "2024-08-30 10:00:00 -06:00",
        medio="Radio - FM",
        canal="SPORT2",
        producto="dropped",
    ),
]


@pytest.fixture(scope="module")
def mart(spark):
    channels = [
        ("SPORT2", "BRASIL", "Sport 2", "Sport"),
        ("SPORT2", "BRASIL", "Sport Two", "Other"),
        ("SPORT 2", "MEXICO", "Sport 2", "Sport"),
        ("REDE UM", "BRASIL", None, "Um"),
    ]
    brands = [("ACME", "Acme"), ("ACME", "Acme"), ("ACME", None), (None, "Nobody")]
    dictionaries = Dictionaries(
        create_df(spark, schemas.CHANNEL_DICTIONARY, channels),
        create_df(spark, schemas.BRAND_DICTIONARY, brands),
    )
    return build_mart(
        create_raw_tables(spark, BRAZILIAN_ROWS, MEXICAN_ROWS), dictionaries
    )


def test_mart_matches_declared_schema(mart):
    assert mart.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.MART
    ]


def test_validity_and_costs(mart):
    assert collect_sorted_rows(
        mart,
        "producto",
        "is_valid",
        "segmento_horario",
        "costo_usd_estimado",
        "costo_usd_final",
    ) == [
        ("am", True, "Day", 320, 320),
        ("confirmed", True, "Primetime", 150, 200),
        ("cut", True, "Primetime", 150, 150),
        ("dropped", False, "Day", 30, 30),
        ("fm", True, "Day", 30, 20),
        ("fm again", True, "Day", 30, 40),
        ("morning", True, "Day", 900, 900),
        ("on edge", True, "Primetime", 150, 100),
        ("own edge", True, "Greytime", None, None),
        ("retracted", False, "Primetime", 150, 5000),
        ("zero cost", True, "Primetime", 150, 150),
    ]


def test_names_are_normalized_per_market(mart):
    assert set(
        collect_sorted_rows(
            mart, "mercado", "canal_raw", "canal_normalizado", "grupo_canal"
        )
    ) >= {
        ("BRASIL", "SPORT2", "Sport 2", "Sport"),
        ("BRASIL", "REDE UM", "REDE UM", "Um"),
        ("MEXICO", "SPORT 2", "Sport 2", "Sport"),
        ("MEXICO", "SPORT2", "SPORT2", None),
    }
    assert set(collect_sorted_rows(mart, "marca_raw", "marca_comercial")) == {
        ("ACME", "Acme"),
        ("Acme", "Acme"),
        ("Zeta", "Zeta"),
    }


def test_scorecards(mart):
    scorecards = dashboard.scorecards(valid_spots(mart)).first()
    assert tuple(scorecards) == pytest.approx(
        (9, 1880, 1880 / 9, 250 / 3600, 2, 400 / 9)
    )


@pytest.mark.parametrize(
    ("view", "labels"),
    [
        (dashboard.View(validity=dashboard.FALSE_POSITIVE), {"retracted", "dropped"}),
        (dashboard.View(mercado="MEXICO"), {"cut", "own edge"}),
        (
            dashboard.View(medio="RADIO_FM", validity=dashboard.ALL),
            {"fm", "fm again", "dropped"},
        ),
        (
            dashboard.View(segmento_horario="Primetime", duration_range="0-15"),
            {"confirmed"},
        ),
    ],
)
def test_filters(mart, view, labels):
    assert {
        row.producto for row in dashboard.filter_spots(mart, view).collect()
    } == labels


def test_filters_do_not_affect_false_positive_rate(mart):
    metrics = {
        row[:3]: row.metric_value
        for row in charts.compute_view_metrics(
            mart, dashboard.View(mercado="MEXICO")
        ).collect()
    }
    assert metrics["dashboard_scorecards", "total_spots", None] == 2
    assert metrics["false_positive_rate", "BRASIL", None] == 1 / 8


def test_invalid_filter_value_raises():
    with pytest.raises(ValueError, match="validity must be one of"):
        dashboard.View(validity="invalid")


def test_early_outlier_shifts_edge_date_even_when_confirmed(spark):
    outliers = [
        make_brasil_row(file_id, "01/08/2024", "10:00:00") for file_id in (DIA1, DIA2)
    ]
    invalid_df = reconcile_raw(
        create_raw_tables(spark, BRAZILIAN_ROWS + outliers)
    ).filter("NOT is_valid")
    assert collect_sorted_rows(invalid_df, "producto") == [("on edge",), ("retracted",)]


def test_all_spots_are_valid_with_single_file(spark):
    single_file_rows = [row for row in BRAZILIAN_ROWS if row["archivo_fuente"] == DIA1]
    assert (
        collect_sorted_rows(
            reconcile_raw(create_raw_tables(spark, single_file_rows)), "is_valid"
        )
        == [(True,)] * 3
    )


def test_dedup_uses_raw_order_for_exact_keys_and_unified_order_for_normalized_keys(
    spark,
):
    rows = [
        make_brasil_row(DIA2, "01/08/2024", "10:00:00", red="A", plaza="Salvador"),
        make_brasil_row(DIA2, "01/08/2024", "10:00:00", red="B", plaza="Belém"),
        make_brasil_row(DIA2, "1/8/2024", "10:00:00", red="C", plaza="Recife"),
    ]
    spots_df = reconcile_raw(create_raw_tables(spark, rows))
    assert collect_sorted_rows(spots_df, "fecha_emision", "red", "localidad") == [
        (date(2024, 8, 1), "C", "Recife")
    ]


def test_imputed_costs_are_unchanged_without_broadcast_join(
    spark, tangled_dir, monkeypatch, settings
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spots_df = spark.createDataFrame(
        run_sql_statement("assign_daypart", tangled_dir).drop_columns("updated_at")
    )
    assert_same_rows(
        costs.impute_costs(spots_df),
        run_sql_statement("impute_costs", tangled_dir).drop_columns("updated_at"),
    )


def test_mart_is_unaffected_by_row_order_duplicates_old_files_and_session_config(
    tmp_path, tangled_dir, mart_of, settings
):
    baseline_df = mart_of(tangled_dir)
    tables = {
        name: random.Random(3).sample(rows * 2, 2 * len(rows))
        for name, rows in tangled.generate_input_tables(seed=1).items()
    }
    tables["raw_brasil"] += BRAZILIAN_ROWS
    settings(
        {
            "spark.sql.session.timeZone": "Asia/Tokyo",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    assert_same_rows(mart_of(write_input_tables(tmp_path, **tables)), baseline_df)
