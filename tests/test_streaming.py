"""Check that streams converge to the batch result despite split, out-of-order files and mid-batch failures."""

import shutil

import pytest

from airtally import models
from airtally.markets import BRASIL
from airtally.schemas import INBOX_LINES
from airtally.sources.raw_store import RawStore
from airtally.streaming import hourly, ingest, queries, runner
from tests import tangled
from tests.builders import (
    append_parquet_file,
    make_brasil_row,
    to_csv_line,
    make_inbox_rows,
    collect_sorted_rows,
    write_input_tables,
)
from tests.compare import assert_same_rows, run_sql_statement

TABLES = tangled.generate_input_tables(seed=1)


def assign_batch(row_index: int, row: dict) -> int:
    """Assign file 20250309 and every seventh row to batch 1, and split the rest between batches 0 and 2."""
    return (
        1
        if row.get("archivo_fuente") == "20250309" or row_index % 7 == 0
        else row_index % 2 * 2
    )


def append_batch(data_dir: str, batch_id: int) -> None:
    for name in ("raw_brasil", "raw_mexico", "inbox_lines"):
        append_parquet_file(
            data_dir,
            name,
            [
                row
                for row_index, row in enumerate(TABLES[name])
                if assign_batch(row_index, row) == batch_id
            ],
        )


@pytest.mark.parametrize(
    ("query", "last_table"),
    [
        (queries.stream_audit_files, "raw/raw_mexico"),
        (queries.stream_retractions, "history/retractions"),
        (queries.stream_mart_refresh, "marts/spots"),
        (queries.stream_hourly_spots, "streaming/hourly_spots"),
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, tmp_path, warehouse, tangled_dir, stopping, query, last_table
):
    data_dir = write_input_tables(tmp_path / "inputs")
    append_batch(data_dir, 0)
    query(spark, data_dir, warehouse.root)
    append_batch(data_dir, 1)
    with stopping(last_table):
        query(spark, data_dir, warehouse.root)
    append_batch(data_dir, 2)
    # The lookup tables were empty until now, so the stream must reload them.
    for name in ("ref_canales", "ref_marcas"):
        append_parquet_file(data_dir, name, TABLES[name])
    assert_same_rows(
        query(spark, data_dir, warehouse.root),
        run_sql_statement(query.__name__, tangled_dir),
    )


def test_hourly_counts_are_independent_of_micro_batch_boundaries(
    spark, tmp_path, warehouse, tangled_dir
):
    data_dir = write_input_tables(tmp_path / "inputs")
    for batch_id in range(3):
        append_batch(data_dir, batch_id)
    query = hourly.start(
        runner.raw_streams(spark, data_dir, files_per_batch=1), warehouse
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 4
    assert_same_rows(
        hourly.counts_table(warehouse).read(),
        run_sql_statement("stream_hourly_spots", tangled_dir),
    )


def test_late_arriving_old_file_does_not_republish_mart(spark, tmp_path, warehouse):
    late_row, *current_rows = (
        make_brasil_row(file_id, "01/08/2024", "10:00:00")
        for file_id in ("20240802", "20240803", "20240804")
    )
    data_dir = write_input_tables(tmp_path / "inputs", raw_brasil=current_rows)
    queries.stream_mart_refresh(spark, data_dir, warehouse.root)
    published_manifest = models.MART.table(warehouse).manifest()
    append_parquet_file(data_dir, "raw_brasil", [late_row])
    queries.stream_mart_refresh(spark, data_dir, warehouse.root)
    assert models.MART.table(warehouse).manifest() == published_manifest


def test_running_stream_ingests_new_files_from_landing_dir(spark, tmp_path, warehouse):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    query = ingest.watch_folder(str(landing_dir), warehouse, every="100 milliseconds")
    try:
        for day in ("20240901", "20240902"):
            staged_file = tmp_path / f"mercado_brasil_{day}.csv"
            staged_file.write_text(to_csv_line(BRASIL, {"marca": "ACME"}))
            staged_file.rename(landing_dir / staged_file.name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        RawStore(warehouse).loaded_lines(BRASIL), "archivo_fuente"
    ) == [("20240901",), ("20240902",)]


def test_processed_loads_are_tracked_only_by_checkpoint(spark, tmp_path, warehouse):
    data_dir = write_input_tables(tmp_path / "inputs")
    # Synthetic test data.
    line = to_csv_line(BRASIL, make_brasil_row("", "02/08/2024", "11:00:00"))

    def load_file(day):
        lines_df = spark.createDataFrame(
            make_inbox_rows(f"mercado_brasil_{day}.csv", [line]), INBOX_LINES
        )
        RawStore(warehouse).append(lines_df, BRASIL)

    def run_stream(stream_name):
        processed_files = []

        def record_batch_files(keys_df, _):
            processed_files.extend(collect_sorted_rows(keys_df, "archivo_fuente"))

        runner.start_raw(
            runner.raw_streams(spark, data_dir),
            warehouse,
            stream_name,
            record_batch_files,
            None,
        ).awaitTermination()
        return processed_files

    load_file("20240803")
    assert run_stream("first") == [("20240803",)]
    checkpoints_dir = tmp_path / "warehouse" / "checkpoints"
    shutil.copytree(checkpoints_dir / "first", checkpoints_dir / "successor")
    load_file("20240804")
    load_file("20240805")
    assert run_stream("successor") == [("20240804",), ("20240805",)]
