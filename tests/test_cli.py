"""Tests for the command-line interface."""

import pytest

from airtally import cli
from airtally.schemas import MART
from tests.builders import create_df, make_mart_row, collect_sorted_rows
from tests.compare import assert_same_rows, run_sql_statement


def test_every_query_is_listed_with_a_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_result_to_output_directory(spark, tangled_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        cli.main(
            ["run", "ingest_report", "--data", tangled_dir, "--output", output_dir]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_dir), run_sql_statement("ingest_report", tangled_dir)
    )


def test_dashboard_applies_filters(spark, warehouse, tmp_path):
    warehouse.extract.replace(
        create_df(
            spark,
            MART,
            [make_mart_row(), make_mart_row(mercado="MEXICO", marca_comercial="Zeta")],
        )
    )
    output_dir = str(tmp_path / "figures")
    assert (
        cli.main(
            [
                "dashboard",
                "--warehouse",
                warehouse.root,
                "--mercado",
                "MEXICO",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_dir).filter("panel = 'top_brands'"), "label"
    ) == [("Zeta",)]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "nonsense", "--data"], "there is no query"),
        (["run", "ad_breaks", "--mercado", "MEXICO", "--data"], "takes no filters"),
        (
            ["run", "apply_market_factor", "--factor", "CHILE=2", "--data"],
            "no market 'CHILE'",
        ),
        (["run", "top_brands", "--data"], "raw_brasil.parquet"),
        (["run", "build_mart", "--every", "1 minute", "--data"], "not a stream"),
        (["dashboard", "--warehouse"], "extracts/spots"),
    ],
)
def test_invalid_requests_exit_with_error_message(
    spark, tmp_path, capsys, arguments, message
):
    with pytest.raises(SystemExit, match=str(cli.EXIT_INVALID_REQUEST)):
        cli.main([*arguments, str(tmp_path)])
    assert message in capsys.readouterr().err
