"""Streaming refresh that keeps the mart up to date without a scheduled run."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airtally import models
from airtally.jobs.build import publish_mart
from airtally.markets import RawTables
from airtally.plans import staging
from airtally.plans.audit_files import AuditFile, count_rows_per_file
from airtally.sources.workspace import Workspace
from airtally.streaming import runner


def start(
    raw: RawTables, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Republish the mart whenever the workspace's `raw` streams deliver new rows for a market's latest files.

    The streams only trigger the rebuild. The mart is fully rebuilt from the workspace's current data, because a single
    Brazilian cost affects the estimates of both markets. Processing a backlog thus never reverts the mart to older data.
    """

    def refresh_mart(keys_df: DataFrame, _: str) -> None:
        batch_files = count_rows_per_file(keys_df)
        if workspace.has_current(models.MART):
            return
        latest_ids = staging.get_latest_file_ids(workspace.recent_raw())
        affected = any(
            AuditFile(market.name, file_id) in batch_files
            for market in latest_ids
            for file_id in latest_ids[market]
        )
        if affected or not models.MART.table(workspace.warehouse).exists():
            publish_mart(workspace)

    return runner.start_raw(raw, workspace.warehouse, "mart", refresh_mart, every)
