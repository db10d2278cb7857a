"""Tests for audits that have no reference SQL, checked against brute-force implementations."""

from collections import defaultdict
from itertools import permutations

import pyarrow
import pytest

from airtally.quality import corrections, queries
from tests import brute_force, tangled
from tests.builders import write_input_tables
from tests.compare import assert_same_rows, run_sql_statement


def spot_key(row: dict) -> tuple:
    duration = row[
        (
            "duracion_programada_segundos"
            if row["mercado"] == "MEXICO"
            else "duracion_segundos"
        )
    ]
    names = row["canal_raw"], row["marca_raw"], row["version"] or ""
    return row["mercado"], row["fecha_emision"], row["hora_emision"], *names, duration


def is_correction(earlier: dict, later: dict) -> bool:
    def second_of_day(row: dict) -> int:
        return sum(
            int(part) * unit
            for part, unit in zip(row["hora_emision"].split(":"), (3600, 60, 1))
        )

    return (
        earlier["archivo_fuente"] < later["first_file"]
        and sum(
            left != right for left, right in zip(spot_key(earlier), spot_key(later))
        )
        == 1
        and abs(second_of_day(earlier) - second_of_day(later)) <= 2
    )


@pytest.mark.parametrize("folder", ["sample_dir", "tangled_dir"])
def test_airings_are_connected_components_of_corrections(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    history = run_sql_statement("merge_spot_history", data_dir).to_pylist()
    rows_by_blocking_key = defaultdict(list)
    for row in history:
        if None not in (row["fecha_emision"], row["hora_emision"], row["localidad"]):
            rows_by_blocking_key[
                row["mercado"], row["fecha_emision"], row["localidad"]
            ].append(row)
    candidate_pairs = (
        pair for rows in rows_by_blocking_key.values() for pair in permutations(rows, 2)
    )
    expected = brute_force.components(
        tuple(map(spot_key, pair)) for pair in candidate_pairs if is_correction(*pair)
    )
    valid_keys = {spot_key(row) for row in history if row["is_valid"]}

    linked_rows = queries.link_corrected_spots(spark, data_dir).collect()
    airings = defaultdict(set)
    for row in linked_rows:
        airings[row.airing_id].add(row[:7])
    assert set(map(frozenset, airings.values())) == expected
    assert len(linked_rows) == sum(map(len, expected))
    assert max(map(len, expected)) > 2
    for row in linked_rows:
        assert (row.airing_size, row.still_valid) == (
            len(airings[row.airing_id]),
            bool(airings[row.airing_id] & valid_keys),
        )


def test_restatement_compares_previous_and_current_marts(spark, tangled_dir, tmp_path):
    tables = tangled.generate_input_tables(seed=1)
    previous_tables = {
        name: [row for row in rows if row.get("archivo_fuente") != "20250310"]
        for name, rows in tables.items()
    }
    daily_totals = defaultdict(
        lambda: {
            "previous_spots": 0,
            "current_spots": 0,
            "previous_spend": 0.0,
            "current_spend": 0.0,
        }
    )
    for snapshot, data_dir in {
        "previous": write_input_tables(tmp_path, **previous_tables),
        "current": tangled_dir,
    }.items():
        for row in run_sql_statement("valid_spots", data_dir).to_pylist():
            if row["fecha_emision"]:
                daily_totals[row["mercado"], row["fecha_emision"]][
                    f"{snapshot}_spots"
                ] += 1
                daily_totals[row["mercado"], row["fecha_emision"]][
                    f"{snapshot}_spend"
                ] += row["cost"]
    expected = [
        {"mercado": market, "fecha_emision": day, **totals}
        for (market, day), totals in daily_totals.items()
    ]
    assert_same_rows(
        queries.spend_restatement(spark, tangled_dir),
        pyarrow.Table.from_pylist(expected),
    )


def test_names_are_not_shuffled_with_every_blocking_key(spark, shuffled_bytes):
    # Synthetic pairs of spots that differ in duration, with brand names of 1,024 pseudorandom hex digits.
    brand_expr = " || ".join(
        f"sha2(concat(id DIV 2, '-{part}'), 512)" for part in range(8)
    )
    spots_df = spark.range(1000).selectExpr(
        *(
            f"'x' AS {column}"
            for column in ("mercado", "localidad", "canal_raw", "version")
        ),
        *(f"string(id % 2) AS {column}" for column in ("first_file", "last_file")),
        "DATE '2024-08-01' AS fecha_emision",
        "'10:00:00' AS hora_emision",
        f"{brand_expr} AS marca_raw",
        "id AS key_duration",
        "id % 2 = 1 AS is_valid",
    )
    airings = corrections.link_airings(spots_df).collect()
    assert [(row.airing_size, row.still_valid) for row in airings] == [(2, True)] * 1000
    assert shuffled_bytes() < 2 * 1000 * 1024
