"""Tests for the market factor, using synthetic data with hand-computed expected values."""

from datetime import timedelta

import pytest

from airtally import cli
from airtally.learning.queries import apply_market_factor, calibrate_market_factor
from tests.builders import (
    LOADED_AT,
    make_brasil_row,
    make_mexico_row,
    collect_sorted_rows,
    write_input_tables,
)


def build_market_factor_example(data_dir, brazilian_price):
    """Write inputs with four Mexican spots imputed from a single Brazilian price, two of them billed at 30 and 70."""
    bills = [
        ("A", 999, 0),
        ("A", 30, 0),
        ("B", 70, 1),
        ("B", 999, 0),
        ("C", 999, 0),
        ("C", 0, 1),
        ("Z", 5, 0),
    ]
    airing = {
        "mercado": "MEXICO",
        "fecha": "2024-08-31",
        "hora": "20:00:00",
        "canal": "SPORT 2",
    }
    return write_input_tables(
        data_dir,
        raw_brasil=[
            make_brasil_row(
                "20240901",
                "31/08/2024",
                "20:00:00",
                valor_dolar=brazilian_price,
                marca="BR",
            )
        ],
        raw_mexico=[
            make_mexico_row("20240901", "2024-08-31 20:00:00", marca=brand)
            for brand in "ABCD"
        ],
        billed_spots=[
            {
                **airing,
                "bill_id": bill_id,
                "billed_at": LOADED_AT + timedelta(day_offset),
                "marca": brand,
                "importe_usd": amount,
            }
            for bill_id, (brand, amount, day_offset) in enumerate(bills)
        ],
    )


@pytest.mark.parametrize(("price", "factor"), [(200, 0.25), (2000, 0.025)])
def test_calibrated_mexican_spend_is_independent_of_brazilian_prices(
    spark, tmp_path, price, factor
):
    assert collect_sorted_rows(
        calibrate_market_factor(spark, build_market_factor_example(tmp_path, price))
    ) == [
        ("BRASIL", 0, 0, 0, 1, price, price),
        ("MEXICO", 2, 100, 2 * price, factor, 4 * price, 200),
    ]


def test_known_spend_persists_across_runs_and_explicit_factor_overrides_it(
    spark, tmp_path, warehouse
):
    data_dir = build_market_factor_example(tmp_path / "inputs", 200)

    def collect_costs(**options):
        repriced_df = apply_market_factor(spark, data_dir, warehouse.root, **options)
        return [
            row[1:]
            for row in collect_sorted_rows(
                repriced_df, "marca_raw", "cost_source", "costo_usd_ajustado"
            )
        ]

    known_costs = [("billed", 30), ("billed", 70), ("real", 200)]
    assert collect_costs() == known_costs + [("adjusted", 50)] * 2
    cli_args = [
        "--data",
        data_dir,
        "--warehouse",
        warehouse.root,
        "--known-spend",
        "MEXICO=700",
    ]
    assert cli.main(["run", "calibrate_market_factor", *cli_args]) == 0
    assert collect_costs() == known_costs + [("adjusted", 300)] * 2
    assert collect_costs(factors={"MEXICO": 2}) == known_costs + [("adjusted", 400)] * 2
