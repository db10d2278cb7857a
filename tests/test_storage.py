"""Tests for warehouse tables, the CSV extract, input readers and scratch storage."""

import csv
import random
from collections import defaultdict
from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from airtally import schemas
from airtally.jobs.refresh import build_dashboard_from_extract
from airtally.sources import scratch
from airtally.sources.inputs import read_dictionary
from airtally.sources.location import Location
from tests.builders import (
    TRANSCRIPT_BYTES,
    create_df,
    make_mart_row,
    collect_sorted_rows,
)
from tests.compare import assert_same_rows


@pytest.fixture
def table(warehouse):
    return warehouse.table("layer", "numbers", "part")


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "part string, n int", list(values))


def test_replace_drops_stale_partitions_without_affecting_existing_readers(table, rows):
    before_df = table.replace(rows(("001", 1), (None, 2)))
    after_df = table.replace(before_df.filter("n = 1"))
    assert collect_sorted_rows(after_df) == [("001", 1)]
    assert collect_sorted_rows(before_df) == [("001", 1), (None, 2)]
    assert len(table.superseded_folders()) == 1
    assert not set(table.superseded_folders()) & set(table.folders())


def test_interrupted_write_leaves_table_unchanged(table, rows, stopping):
    table.replace(rows(("a", 1)), {"step": 1})
    with stopping("numbers"):
        table.replace(rows(("a", 2)), {"step": 2})
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert table.manifest().notes == {"step": 1}


def test_append_with_same_label_replaces_previous_batch(table, rows):
    for label, n in [("first", 1), ("second", 2), ("second", 3)]:
        table.append(rows(("a", n)), label)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 3)]
    assert collect_sorted_rows(table.read(slice(1, None))) == [("a", 3)]


def test_replace_partitions_preserves_other_partitions(table, rows):
    table.replace_partitions(rows(("kept", 1), ("redone", 2), ("a/b:%", 3), (None, 4)))
    table.replace_partitions(rows(("redone", 5), (None, 6)), cleared=[["a/b:%"]])
    assert collect_sorted_rows(table.read()) == [("kept", 1), ("redone", 5), (None, 6)]


def test_served_path_contains_only_current_rows_and_storage_stays_bounded(
    spark, warehouse, rows
):
    served_table = warehouse.served("marts", "numbers", "part")
    for n in range(10):
        served_table.replace(rows((f"day{n}", n)))
        assert collect_sorted_rows(spark.read.parquet(served_table.path)) == [
            (n, f"day{n}")
        ]
    assert len(list(Path(warehouse.root.removeprefix("file:")).rglob("*.parquet"))) == 2
    assert warehouse.superseded_folders() == served_table.superseded_folders() != []


def test_failure_between_commit_and_move_loses_no_data(
    spark, warehouse, rows, monkeypatch
):
    served_table = warehouse.served("marts", "numbers")
    original_move_to = Location.move_to
    served_table.replace(rows(("a", 1)))

    def move_then_fail(location, destination):
        original_move_to(location, destination)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Location, "move_to", move_then_fail)
        served_table.replace(rows(("a", 2)))
    assert collect_sorted_rows(served_table.read()) == [("a", 2)]
    served_table.replace(served_table.read().selectExpr("part", "n + 1 AS n"))
    assert collect_sorted_rows(spark.read.parquet(served_table.path)) == [("a", 3)]


def test_superseded_folders_from_another_run_are_listed_but_not_deleted(
    table, rows, monkeypatch
):
    table.replace(rows(("a", 0)))
    previous_run_folders = table.folders()
    monkeypatch.setattr("airtally.sources.table._written_here", defaultdict(set))
    for n in range(1, 5):
        table.replace(rows(("a", n)))
    assert table.superseded_folders()[:-1] == previous_run_folders


def test_served_table_does_not_overwrite_unmanaged_files(spark, warehouse, rows):
    served_table = warehouse.served("marts", "numbers")
    rows(("a", 1)).write.parquet(served_table.path)
    with pytest.raises(FileExistsError):
        served_table.replace(rows(("a", 2)))
    assert collect_sorted_rows(spark.read.parquet(served_table.path)) == [("a", 1)]


def test_csv_extract_round_trips_all_values(spark, warehouse):
    # Synthetic strings that exercise CSV quoting, escaping and encoding.
    rng = random.Random(5)
    fragments = [
        '"',
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "\uffff",
        "é",
        "😀",
        "a",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3000)]
    texts += [None, "", '""', "null", "\\N", "x" * 50_000]
    timestamp = datetime(2025, 11, 2, 5, 30, 0, 123456, tzinfo=UTC)
    spot_rows = [
        make_mart_row(
            version=text,
            sector=rng.choice(texts),
            costo_usd_real=rng.random() / 3,
            updated_at=timestamp,
        )
        for text in texts
    ]
    spot_rows += [
        {},
        make_mart_row(
            archivo_fuente="007", fecha_emision=date(25, 3, 4), costo_usd_real=1e-300
        ),
    ]
    mart_df = create_df(spark, schemas.MART, spot_rows).repartition(3)

    assert_same_rows(warehouse.extract.replace(mart_df), mart_df)
    csv_paths = sorted(
        Path(warehouse.extract.folders()[0].removeprefix("file:")).glob("*.csv")
    )
    assert len(csv_paths) == 3
    versions = []
    for csv_path in csv_paths:
        with csv_path.open(encoding="utf-8", newline="") as csv_file:
            versions += [record["version"] for record in csv.DictReader(csv_file)]
    assert sorted(versions) == sorted(row.get("version") or "" for row in spot_rows)


def test_missing_extract_error_includes_path(warehouse):
    with pytest.raises(FileNotFoundError, match=warehouse.extract.path):
        build_dashboard_from_extract(warehouse)


def test_read_dictionary_reloads_csv_on_each_call(spark, tmp_path):
    for name in ("Acme", "Acme, S.A."):
        (tmp_path / "ref_marcas.csv").write_text(
            f'marca_raw,marca_comercial\nACME,"{name}"\n'
        )
        assert collect_sorted_rows(
            read_dictionary(spark, str(tmp_path), "ref_marcas")
        ) == [("ACME", name)]


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, rows):
    outer_df = scratch.materialize(rows(("a", 1)))
    with scratch.short_lived(spark):
        scratch_file = Path(
            scratch.materialize(rows(("b", 2))).inputFiles()[0].removeprefix("file:")
        )
        assert scratch_file.exists()
    assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scratch_file.exists()
    assert collect_sorted_rows(outer_df) == [("a", 1)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_transcript_table_is_compressed(spark, warehouse, wordy_dir):
    transcripts_df = spark.read.parquet(f"{wordy_dir}/raw_brasil.parquet").filter(
        "archivo_fuente = '20240803'"
    )
    stored_df = warehouse.table("staging", "transcripts").replace(transcripts_df)
    assert (
        sum(Location(spark, file).size() for file in stored_df.inputFiles())
        < 0.7 * TRANSCRIPT_BYTES
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(transcripts_df)
