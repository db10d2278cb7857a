"""Check that query results match their reference SQL statements run in DuckDB."""

import pytest

from airtally import sql
from airtally.cli import discover_queries
from airtally.quality import queries as quality_queries
from airtally.reports import queries as report_queries
from tests.builders import make_brasil_row, make_mexico_row, write_input_tables
from tests.compare import assert_same_rows, run_sql_statement

QUERIES = discover_queries()
QUERY_NAMES_WITH_SQL = [name for name in QUERIES if name in sql.statements()]


@pytest.fixture(autouse=True)
def build_each_mart_once(share_marts):
    share_marts(quality_queries)
    share_marts(report_queries)


@pytest.mark.parametrize(
    "name",
    [
        "merge_spot_history",
        "stream_retractions",
        "stream_mart_refresh",
        "export_mart_csv",
    ],
)
def test_query_matches_sql_on_edge_case_partition_values(spark, tmp_path, name):
    # Synthetic test data.
    days = ["1/1/0001", "10/10/1582", "31/12/9999", None]
    brasil_rows = [
        make_brasil_row(file_id, day, "10:00:00", marca=file_id)
        for file_id in ("", "2025/03 [*]%41")
        for day in days
    ]
    mexico_rows = [
        make_mexico_row(file_id, "2025-03-09 02:30:00", marca=file_id)
        for file_id in ("007", "1e3", "7")
    ]
    data_dir = write_input_tables(
        tmp_path, raw_brasil=brasil_rows, raw_mexico=mexico_rows
    )
    assert_same_rows(QUERIES[name](spark, data_dir), run_sql_statement(name, data_dir))


@pytest.mark.parametrize(
    "name", ["ingest_report", "build_mart", "dashboard_refresh", "stream_audit_files"]
)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_same_rows(
        QUERIES[name](spark, sample_dir), run_sql_statement(name, sample_dir)
    )
