"""Tests for the incremental mart, using synthetic data."""

import pyarrow

from airtally.jobs import queries
from airtally.jobs.lasting_mart import (
    get_incremental_mart_table,
    update_incremental_mart,
)
from airtally.plans.reconcile import SPOT_KEY
from airtally.schemas import MART
from airtally.sources.workspace import Workspace
from tests import tangled
from tests.builders import (
    TRANSCRIPT_BYTES,
    append_parquet_file,
    make_brasil_row,
    make_mexico_row,
    collect_sorted_rows,
    write_input_tables,
)
from tests.compare import assert_same_rows, run_sql_statement


def test_incremental_mart_matches_upserted_daily_builds(spark, tangled_dir, tmp_path):
    tables = tangled.generate_input_tables(seed=1)
    latest_by_key = {}
    for run_id in sorted(
        {row["archivo_fuente"] for row in tables["raw_brasil"] + tables["raw_mexico"]}
    ):
        snapshot = {
            name: [row for row in rows if row.get("archivo_fuente", "") <= run_id]
            for name, rows in tables.items()
        }
        for row in run_sql_statement(
            "normalize_brands", write_input_tables(tmp_path / run_id, **snapshot)
        ).to_pylist():
            duration = row[
                (
                    "duracion_segundos"
                    if row["mercado"] == "BRASIL"
                    else "duracion_programada_segundos"
                )
            ]
            row |= {"key_duration": duration, "last_run": run_id}
            latest_by_key[
                tuple(
                    row[name] or "" if name == "version" else row[name]
                    for name in SPOT_KEY
                )
            ] = row
    expected = pyarrow.Table.from_pylist(list(latest_by_key.values())).select(
        [*MART.names, "key_duration", "last_run"]
    )
    assert_same_rows(queries.incremental_mart(spark, tangled_dir), expected)


def test_new_and_late_files_rewrite_only_affected_partitions(
    spark, tmp_path, warehouse, stopping
):
    def make_file_rows(file_day, *air_days):
        return [
            make_brasil_row(f"2024080{file_day}", f"{air_day}/7/2024", "10:00:00")
            for air_day in air_days
        ]

    def get_state_by_day():
        rows = collect_sorted_rows(
            table.read().filter("mercado = 'BRASIL'"),
            "fecha_emision",
            "is_valid",
            "last_run",
        )
        return {
            air_date.day: (is_valid, int(run_id[-1]))
            for air_date, is_valid, run_id in rows
        }

    data_dir = write_input_tables(
        tmp_path / "inputs",
        raw_brasil=make_file_rows(1, 1, 2) + make_file_rows(2, 2, 3, 4),
        raw_mexico=[make_mexico_row("20240801", None)],
    )
    workspace = Workspace(data_dir, warehouse)
    table = get_incremental_mart_table(warehouse)
    assert update_incremental_mart(workspace) == ["20240801", "20240802"]
    unaffected_partition = table.manifest().folders["2024-07-01"]

    append_parquet_file(data_dir, "raw_brasil", make_file_rows(4, 4, 5))
    with stopping("history/mart"):
        update_incremental_mart(workspace)
    assert get_state_by_day() == dict.fromkeys([1, 2, 3, 4], (True, 2))
    assert update_incremental_mart(workspace) == ["20240804"]
    assert get_state_by_day() == {
        1: (True, 2),
        2: (True, 4),
        3: (False, 4),
        4: (True, 4),
        5: (True, 4),
    }

    append_parquet_file(data_dir, "raw_brasil", make_file_rows(3, 3, 4))
    assert update_incremental_mart(workspace) == ["20240803", "20240804"]
    assert get_state_by_day() == {
        1: (True, 2),
        2: (True, 3),
        3: (True, 4),
        4: (True, 4),
        5: (True, 4),
    }
    assert update_incremental_mart(workspace) == []
    assert table.manifest().folders["2024-07-01"] == unaffected_partition


def test_large_runs_do_not_shuffle_full_spot_rows(
    spark, wordy_dir, as_if_large, shuffled_bytes
):
    incremental_df = queries.incremental_mart(spark, wordy_dir)
    assert shuffled_bytes() < TRANSCRIPT_BYTES
    assert_same_rows(
        incremental_df.select(*MART.names), run_sql_statement("build_mart", wordy_dir)
    )
