"""The daily refresh job and its dashboard outputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from airtally.concurrency import run_concurrently
from airtally.jobs.build import build_layers
from airtally.jobs.ingest import load_deliveries
from airtally.quality.suite import CheckReport, check_warehouse
from airtally.reports import charts, dashboard
from airtally.sources.scratch import short_lived
from airtally.sources.table import ServedTable
from airtally.sources.warehouse import Warehouse
from airtally.sources.workspace import Workspace


@dataclass(frozen=True)
class RefreshResult:
    """The published mart and data quality report from a daily refresh."""

    mart: DataFrame
    checks: CheckReport


def refresh_daily(inbox_df: DataFrame, work: Workspace) -> RefreshResult:
    """Ingest new deliveries, rebuild every layer, run data quality checks and overwrite the extract.

    Failed checks are reported but don't block publishing, because the provider's files always have some quality issues.
    """
    warehouse = work.warehouse
    with short_lived(warehouse.spark):
        load_deliveries(inbox_df, warehouse)
        mart_df = build_layers(work)
    check_report, _ = run_concurrently(
        warehouse.spark,
        lambda: check_warehouse(warehouse),
        lambda: warehouse.extract.replace(mart_df),
    )
    return RefreshResult(mart_df, check_report)


def get_chart_table(warehouse: Warehouse) -> ServedTable:
    """Return the table of precomputed chart data for every view. Use `charts.select_chart` to look up a chart."""
    return warehouse.served("marts", "filter_charts")


def build_dashboard_from_extract(
    warehouse: Warehouse, view: dashboard.View = dashboard.DEFAULT_VIEW
) -> DataFrame:
    """Compute all metrics for a dashboard view from the CSV extract. A missing extract raises an error with its path."""
    return charts.compute_view_metrics(
        warehouse.extract.read().selectExpr(*dashboard.COLUMNS), view
    )
