"""Tests for the warehouse tables written by batch jobs, including recovery from an interrupted run."""

import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet
import pytest

from airtally import cli, models, schemas
from airtally.jobs import queries
from airtally.quality.checks import (
    AcceptedValues,
    MaxDistinctValues,
    NotNull,
    run_suite,
)
from airtally.quality.suite import SUITE, check_warehouse
from airtally.reports import queries as reports
from airtally.sources.raw_store import RawStore
from airtally.sources.warehouse import Warehouse
from airtally.sources.workspace import Workspace
from tests import tangled
from tests.builders import (
    TRANSCRIPT_BYTES,
    create_df,
    collect_sorted_rows,
    write_input_tables,
)
from tests.compare import assert_same_rows, run_sql_statement


@pytest.fixture(scope="module")
def built(spark, tangled_dir, tmp_path_factory):
    """Build all nine models in a warehouse opened with a relative path."""
    warehouse_dir = os.path.relpath(tmp_path_factory.mktemp("built"))
    queries.build_all_layers(spark, tangled_dir, warehouse_dir)
    return Warehouse.open(spark, warehouse_dir)


def test_models_are_registered_in_catalog_with_descriptions(spark, built):
    for model in models.MODELS:
        name = f"airtally_{model.layer}.{model.table_name}"
        assert spark.catalog.getTable(name).description == model.description
        parquet_df = spark.read.parquet(model.read(built).inputFiles()[0])
        for schema in (
            spark.table(name).schema,
            model.read(built).schema,
            parquet_df.schema,
        ):
            assert all(
                field.metadata["comment"] == models.COLUMN_DESCRIPTIONS[field.name]
                for field in schema
            )
    assert_same_rows(
        spark.table("airtally_marts.spots").select(*schemas.MART.names),
        models.MART.read(built),
    )


def test_mart_is_partitioned_by_date_and_clustered(built):
    (folder,) = models.MART.table(built).folders()
    files = list(Path(folder.removeprefix("file:")).glob("fecha_emision=*/*.parquet"))
    assert len(files) > 1
    for file in files:
        rows = (
            pyarrow.parquet.ParquetFile(file)
            .read(["mercado", "medio", "segmento_horario"])
            .to_pylist()
        )
        cluster_keys = [[value or "" for value in row.values()] for row in rows]
        assert cluster_keys == sorted(cluster_keys)


def test_reports_read_published_mart(spark, built, tangled_dir):
    assert_same_rows(
        reports.top_brands(spark, built.root),
        run_sql_statement("top_brands", tangled_dir),
    )


def test_suite_has_73_checks():
    check_counts = Counter(check.name for checks in SUITE.values() for check in checks)
    assert check_counts == {
        "not_null": 61,
        "accepted_values": 10,
        "max_distinct_values": 2,
    }


def test_each_check_type_can_pass_and_fail(spark):
    df = create_df(
        spark,
        "clean string, dirty string",
        [("a", "a"), ("a", ""), ("b", "c"), ("b", None)],
    )
    checks = [
        check
        for column in df.columns
        for check in (
            NotNull(column),
            AcceptedValues(column, ("a", "b")),
            MaxDistinctValues(column, 2),
        )
    ]
    outcomes_df = run_suite({"table": df}, {"table": checks})
    assert outcomes_df.count() == 6
    assert collect_sorted_rows(
        outcomes_df.filter("NOT passed"), "column_name", "check_name", "failures"
    ) == [
        ("dirty", "accepted_values", 2),
        ("dirty", "max_distinct_values", 1),
        ("dirty", "not_null", 1),
    ]


def test_checks_report_failures_without_modifying_models(built, capsys):
    manifests_before = [model.table(built).manifest() for model in models.MODELS]
    assert check_warehouse(built, {models.MART.name: [NotNull("is_valid")]}).passed
    assert cli.main(["check", "--warehouse", built.root]) == cli.EXIT_CHECKS_FAILED
    assert "FAILED build_mart.medio: accepted_values" in capsys.readouterr().out
    assert manifests_before == [
        model.table(built).manifest() for model in models.MODELS
    ]


def test_duplicate_dictionary_keys_are_reported(built):
    key_counts = Counter(
        row["marca_raw"] for row in tangled.generate_input_tables(seed=1)["ref_marcas"]
    )
    reported_df = (
        built.table("quality", "repeated_dictionary_keys")
        .read()
        .filter("tabla = 'ref_marcas'")
    )
    assert (
        dict(collect_sorted_rows(reported_df, "nombre_raw", "n_entries"))
        == {name: n for name, n in key_counts.items() if n > 1}
        != {}
    )


def test_daily_refresh_recovers_from_interruption_and_matches_full_rebuild(
    spark, tangled_dir, warehouse, stopping, tmp_path
):
    tables = tangled.generate_input_tables(seed=1)
    for market in ("brasil", "mexico"):
        tables[f"raw_{market}"] += run_sql_statement(
            f"ingest_{market}_files", tangled_dir
        ).to_pylist()
    expected = run_sql_statement(
        "build_mart", write_input_tables(tmp_path / "extended", **tables)
    )

    with stopping("staging/mexico"):
        queries.daily_refresh(spark, tangled_dir, warehouse.root)
    assert_same_rows(
        models.MART.read(warehouse), run_sql_statement("build_mart", tangled_dir)
    )

    assert_same_rows(
        queries.daily_refresh(spark, tangled_dir, warehouse.root), expected
    )
    assert_same_rows(warehouse.extract.read(), expected)
    assert warehouse.table("quality", "check_outcomes").read().count() == 73
    rejected_lines = [
        line
        for line in run_sql_statement("judged_lines", tangled_dir).to_pylist()
        if line["outcome"] in ("bad", None)
    ]
    assert collect_sorted_rows(RawStore(warehouse).set_aside(), "line_id") == sorted(
        (line["line_id"],) for line in rejected_lines
    )


def test_relabelling_without_raw_data_matches_full_rebuild(
    spark, tangled_dir, warehouse, tmp_path
):
    tables = {
        name: rows
        for name, rows in tangled.generate_input_tables(seed=1).items()
        if name.startswith("ref_")
    }
    dictionaries_dir = write_input_tables(tmp_path / "dictionaries", **tables)
    expected = run_sql_statement("relabel_mart", tangled_dir)

    queries.build_mart(spark, tangled_dir, warehouse.root)
    assert_same_rows(
        queries.relabel_mart(spark, dictionaries_dir, warehouse.root), expected
    )
    assert (
        queries.relabel_mart(spark, dictionaries_dir, warehouse.root)
        .filter("relabelled")
        .isEmpty()
    )
    assert_same_rows(models.MART.read(warehouse), expected.drop_columns("relabelled"))
    assert_same_rows(
        queries.build_mart(spark, tangled_dir, warehouse.root),
        expected.drop_columns("relabelled"),
    )


def test_apply_lookup_edits_is_idempotent(spark, tangled_dir, warehouse):
    first_run_df = queries.apply_lookup_edits(spark, tangled_dir, warehouse.root)
    dictionaries = Workspace(tangled_dir, warehouse).dictionaries()
    assert dictionaries.channels.columns == schemas.CHANNEL_DICTIONARY.names
    assert dictionaries.brands.columns == schemas.BRAND_DICTIONARY.names
    assert_same_rows(
        queries.apply_lookup_edits(spark, tangled_dir, warehouse.root), first_run_df
    )
    reasons = {
        row.reason
        for row in warehouse.table("quality", "ignored_edits").read().collect()
    }
    assert reasons == {"unknown dictionary", "unknown action", "incomplete key"}


def test_large_refresh_does_not_shuffle_full_spot_rows(
    spark, wordy_dir, as_if_large, shuffled_bytes
):
    refreshed_df = queries.daily_refresh(spark, wordy_dir)
    assert shuffled_bytes() < TRANSCRIPT_BYTES
    assert_same_rows(refreshed_df, run_sql_statement("build_mart", wordy_dir))
