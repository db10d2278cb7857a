"""Tests that cycle and spot history updates converge for any load order or restart, without rewriting unaffected data."""

from datetime import date

import pytest

from airtally.jobs import incremental, queries
from airtally.plans import cycles, history
from airtally.sources.inputs import read_raw
from tests.builders import (
    TRANSCRIPT_BYTES,
    make_brasil_row,
    create_raw_tables,
    collect_sorted_rows,
)
from tests.compare import assert_same_rows, run_sql_statement

# Simulate a partial load: exclude one file entirely and some rows of the latest file.
PARTIAL_LOAD_FILTER = "archivo_fuente <> '20250309' AND NOT (archivo_fuente = '20250310' AND sector <=> 'b')"


@pytest.fixture
def raw(spark, tangled_dir):
    tables = read_raw(spark, tangled_dir)
    return lambda condition="true": {
        market: df.filter(condition) for market, df in tables.items()
    }


def test_new_file_adds_only_its_cycle_and_rerun_is_idempotent(
    raw, warehouse, tangled_dir
):
    table = incremental.get_cycle_table(warehouse)
    incremental.update_cycles(
        cycles.extract_spot_keys(raw("archivo_fuente < '20250310'")), table
    )
    initial_dirs = set(table.folders())

    updated_cycles = incremental.update_cycles(cycles.extract_spot_keys(raw()), table)
    assert updated_cycles == [("BRASIL", "20250310"), ("MEXICO", "20250310")]
    assert initial_dirs < set(table.folders())
    assert incremental.update_cycles(cycles.extract_spot_keys(raw()), table) == []
    assert (
        incremental.update_cycles(
            cycles.extract_spot_keys(raw()), table, redo=updated_cycles[:1]
        )
        == updated_cycles[:1]
    )
    assert_same_rows(
        table.read(), run_sql_statement("reconcile_increment", tangled_dir)
    )


def test_late_data_recomputes_cycles_and_resumes_after_interruption(
    raw, warehouse, tangled_dir, stopping
):
    table = incremental.get_cycle_table(warehouse)
    incremental.update_cycles(cycles.extract_spot_keys(raw(PARTIAL_LOAD_FILTER)), table)
    with stopping("cycle_flags", nth=2):
        incremental.update_cycles(
            cycles.extract_spot_keys(raw()), table, cycles_per_step=3
        )
    assert incremental.update_cycles(cycles.extract_spot_keys(raw()), table) == [
        ("MEXICO", "20250310")
    ]
    assert_same_rows(
        table.read(), run_sql_statement("reconcile_increment", tangled_dir)
    )


def test_cycle_is_cleared_when_late_rows_reverse_all_retractions(spark, warehouse):
    rows = [
        make_brasil_row(file_id, f"{day}/8/2024", "10:00:00")
        for file_id in ("20240803", "20240804")
        for day in (1, 2)
    ]
    table = incremental.get_cycle_table(warehouse)
    for loaded_rows, expected_retractions in [
        (rows[:-1], [(date(2024, 8, 2),)]),
        (rows, []),
    ]:
        incremental.update_cycles(
            cycles.extract_spot_keys(create_raw_tables(spark, loaded_rows)),
            table,
            [cycles.RETRACTED],
        )
        assert (
            collect_sorted_rows(table.read(), "fecha_emision") == expected_retractions
        )


def test_history_merges_late_data_and_recovers_from_interruption(
    raw, warehouse, tangled_dir, stopping
):
    table = incremental.get_history_table(warehouse)
    incremental.update_history(raw(PARTIAL_LOAD_FILTER), table)
    initial_snapshot = table.read().toArrow()
    with stopping("history/spots"):
        incremental.update_history(raw(), table)
    assert_same_rows(table.read(), initial_snapshot)

    incremental.update_history(raw(), table)
    assert_same_rows(
        history.project_history(table.read()),
        run_sql_statement("merge_spot_history", tangled_dir),
    )
    assert incremental.update_history(raw(), table) == []
    remerged_df = history.build_history(
        raw("archivo_fuente = '20250309'"), table.read()
    )
    assert_same_rows(remerged_df, table.read().drop("is_valid"))


def test_history_invalidates_dropped_day_without_rewriting_unaffected_partitions(
    spark, warehouse
):
    days_by_file = {"20240803": [1, 2], "20240805": [2, 3, 4], "20240806": [3, 5]}
    rows = [
        make_brasil_row(file_id, f"{day}/8/2024", "10:00:00")
        for file_id, days in days_by_file.items()
        for day in days
    ]
    table = incremental.get_history_table(warehouse)

    def merge_and_get_first_partition(brasil_rows):
        incremental.update_history(create_raw_tables(spark, brasil_rows), table)
        return table.manifest().folders["2024-08-01"]

    assert merge_and_get_first_partition(rows[:-2]) == merge_and_get_first_partition(
        rows
    )
    assert collect_sorted_rows(table.read(), "fecha_emision", "is_valid") == [
        (date(2024, 8, day), day != 4) for day in range(1, 6)
    ]


def test_large_history_merge_does_not_shuffle_spot_rows(
    spark, wordy_dir, as_if_large, shuffled_bytes
):
    merged_df = queries.merge_spot_history(spark, wordy_dir)
    assert shuffled_bytes() < TRANSCRIPT_BYTES
    assert_same_rows(merged_df, run_sql_statement("merge_spot_history", wordy_dir))
