"""Batch job entry points that read their input tables from a data folder.

Each job writes to the warehouse folder `target` (by default, a new warehouse in the cluster's shared folder)
and returns the stored result. Deliveries and dictionary edits already in the warehouse are also used as inputs.
"""

from pyspark.sql import DataFrame, SparkSession

from airtally import models
from airtally.jobs import build, dictionaries, incremental, lasting_mart, refresh
from airtally.markets import BRASIL, MEXICO, Market
from airtally.plans import costs, cycles, history, mart, names, reconcile, staging
from airtally.plans.audit_files import latest_files_per_market
from airtally.plans.unify import UNIFIED_COLUMNS, unify
from airtally.reports import charts, dashboard
from airtally.schemas import CHANNEL_TABLE
from airtally.sources.inputs import read_edits, read_inbox
from airtally.sources.raw_store import RawStore
from airtally.sources.workspace import Workspace


def stage_brasil(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage Brazil's two latest files: deduplicate, and parse dates, times, costs and flags."""
    return _stage_market(Workspace.open(spark, data_dir, target), BRASIL)


def stage_mexico(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage Mexico's two latest files: deduplicate, and derive local date, local time and aired seconds."""
    return _stage_market(Workspace.open(spark, data_dir, target), MEXICO)


def unify_spots(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Union both staged markets into one table with canonical medium values."""
    work = Workspace.open(spark, data_dir, target)
    return models.UNIFIED.store(
        work.warehouse, unify(staging.stage(work.recent_raw()).values())
    )


def reconcile_audits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge each market's two files into one row per spot, and flag spots that the provider retracted."""
    work = Workspace.open(spark, data_dir, target)
    return models.RECONCILED.store(
        work.warehouse, reconcile.reconcile_raw(work.recent_raw())
    )


def assign_daypart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign a daypart to each reconciled spot."""
    work = Workspace.open(spark, data_dir, target)
    return models.WITH_DAYPARTS.store(
        work.warehouse, mart.assign_daypart(reconcile.reconcile_raw(work.recent_raw()))
    )


def impute_costs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate each spot's cost from similar spots, and use the estimate to impute missing costs."""
    work = Workspace.open(spark, data_dir, target)
    return models.WITH_COSTS.store(work.warehouse, _build_priced_spots(work))


def normalize_channels(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Map raw channel names to a canonical name and an owner group."""
    work = Workspace.open(spark, data_dir, target)
    channels_df = work.dictionary(CHANNEL_TABLE)
    build.report_repeated_keys(work.warehouse, channels_df)
    return models.WITH_CHANNELS.store(
        work.warehouse, names.normalize_channels(_build_priced_spots(work), channels_df)
    )


def normalize_brands(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Map raw brand names from both markets to commercial names."""
    work = Workspace.open(spark, data_dir, target)
    lookup_tables = work.dictionaries()
    build.report_repeated_keys(
        work.warehouse, lookup_tables.channels, lookup_tables.brands
    )
    return models.WITH_BRANDS.store(
        work.warehouse, names.normalize_names(_build_priced_spots(work), lookup_tables)
    )


def build_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the mart from the raw audit files and the dictionaries. This is the main job."""
    return build.publish_mart(Workspace.open(spark, data_dir, target))


def build_all_layers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store all nine models as documented catalog tables for inspection, and return their row and column counts."""
    work = Workspace.open(spark, data_dir, target)
    build.build_layers(Workspace(work.data_dir, work.warehouse.in_catalog()))
    return build.get_layer_sizes(work.warehouse)


def export_mart_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the mart as the dashboard's CSV extract, then read it back and return it."""
    work = Workspace.open(spark, data_dir, target)
    return work.warehouse.extract.replace(mart.load_or_build_mart(work))


def daily_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the inbox, rebuild the mart, run data quality checks and overwrite the extract. Return the mart."""
    work = _ensure_mart_published(Workspace.open(spark, data_dir, target))
    return refresh.refresh_daily(read_inbox(spark, work.data_dir), work).mart


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    view: dashboard.View = dashboard.DEFAULT_VIEW,
) -> DataFrame:
    """Compute all metrics for a dashboard view (by default, all valid spots) from the extract.

    If a warehouse is given, it must already contain an extract. Otherwise, the data folder's mart is exported first.
    """
    work = Workspace.open(spark, data_dir, target)
    if target is None and work.data_dir == data_dir:
        work.warehouse.extract.replace(mart.load_or_build_mart(work))
    return refresh.build_dashboard_from_extract(work.warehouse, view)


def dashboard_filter_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Precompute scorecards for every combination of the five filters, so the dashboard doesn't have to load spots."""
    work = Workspace.open(spark, data_dir, target)
    cube_df = dashboard.build_scorecard_cube(
        mart.load_or_build_mart(work, dashboard.COLUMNS)
    )
    return work.warehouse.served("marts", "filter_totals").replace(cube_df)


def dashboard_filter_charts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Precompute all ten charts for every combination of the five filters, so any panel can be looked up."""
    work = Workspace.open(spark, data_dir, target)
    cube_df = charts.build_chart_cube(mart.load_or_build_mart(work, dashboard.COLUMNS))
    return refresh.get_chart_table(work.warehouse).replace(cube_df)


def reconcile_increment(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally compare each audit file with the previous one, and store the flags by market and cycle."""
    work = Workspace.open(spark, data_dir, target)
    row_counts = work.audit_files()
    table = incremental.get_cycle_table(work.warehouse)
    incremental.update_cycles(
        cycles.extract_spot_keys(work.raw()), table, sizes=row_counts
    )
    return table.read()


def merge_spot_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the audit files into the spot history table. The initial run backfills older files first."""
    work = Workspace.open(spark, data_dir, target)
    row_counts = work.audit_files()
    raw_tables = work.raw()
    table = incremental.get_history_table(work.warehouse)
    if not table.exists():
        latest_files = latest_files_per_market(row_counts)
        incremental.update_history(
            raw_tables,
            table,
            {
                file: n_rows
                for file, n_rows in row_counts.items()
                if file not in latest_files
            },
        )
    incremental.update_history(raw_tables, table, row_counts)
    return history.project_history(table.read())


def incremental_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the daily incremental mart from the stored cycle flags, retaining older spots as last published."""
    work = Workspace.open(spark, data_dir, target)
    lasting_mart.update_incremental_mart(work)
    return lasting_mart.get_incremental_mart_table(work.warehouse).read()


def apply_lookup_edits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the business team's inserts, updates and deletes into both dictionaries for the next run."""
    work = Workspace.open(spark, data_dir, target)
    return dictionaries.apply_edits(read_edits(spark, work.data_dir), work)


def relabel_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply dictionary edits to the published mart, and flag spots whose names change."""
    work = _ensure_mart_published(Workspace.open(spark, data_dir, target))
    dictionaries.apply_edits(read_edits(spark, work.data_dir), work)
    return dictionaries.relabel_stored_mart(work)


def _stage_market(work: Workspace, market: Market) -> DataFrame:
    return models.STAGED[market.name].store(
        work.warehouse, staging.stage(work.recent_raw([market]))[market]
    )


def _build_priced_spots(work: Workspace) -> DataFrame:
    return costs.impute_costs(
        mart.build_classified_spots(work.recent_raw(), UNIFIED_COLUMNS)
    )


def _ensure_mart_published(work: Workspace) -> Workspace:
    """Publish the mart if it doesn't exist yet, and return the workspace."""
    if not models.MART.table(work.warehouse).exists():
        build.publish_mart(work)
    return work
