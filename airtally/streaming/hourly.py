"""Streaming count of distinct spots per airing hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from airtally.functions import clock
from airtally.functions.nulls import all_not_null
from airtally.markets import RawTables
from airtally.plans.audit_files import airing_date_filter
from airtally.plans.reconcile import SPOT_KEY
from airtally.sources.scratch import materialize
from airtally.sources.table import Table
from airtally.sources.warehouse import Warehouse
from airtally.streaming import runner

HOUR_KEY = ("mercado", "fecha_emision", "hour_of_day")


def counts_table(warehouse: Warehouse) -> Table:
    """Return the table of running raw row (`reports`) and distinct `spots` counts per market, date and local hour."""
    return warehouse.table("streaming", "hourly_spots")


def start(
    raw: RawTables, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain exact counts in `counts_table`, deduplicating spots reported by overlapping files.

    Each batch is pre-aggregated by key before any shuffle, which streaming `dropDuplicates` would not do. State is
    partitioned by airing date, and only the dates in the batch are read, merged with it and recounted.
    """
    state_table = warehouse.table("streaming", "counted_keys", "fecha_emision")
    output_table = counts_table(warehouse)

    def update_counts(batch_df: DataFrame, batch_label: str) -> None:
        keys_df = _sum_reports_per_spot(
            batch_df.filter(all_not_null("fecha_emision", "hora_emision")).withColumn(
                "reports", lit(1)
            )
        )
        date_filter = lit(True)
        if state_table.exists():
            date_filter = airing_date_filter(keys_df := materialize(keys_df))
            keys_df = _sum_reports_per_spot(
                keys_df.unionByName(state_table.read().filter(date_filter))
            )
        if state_table.manifest().notes.get("last_batch") != batch_label:
            state_table.replace_partitions(keys_df, notes={"last_batch": batch_label})
        hourly_df = (
            state_table.read()
            .filter(date_filter)
            .withColumn("hour_of_day", clock.extract_hour(col("hora_emision")))
        )
        totals_df = hourly_df.groupBy(*HOUR_KEY).agg(
            F.sum("reports").alias("reports"), count("*").alias("spots")
        )
        output_table.replace(
            totals_df.unionByName(output_table.read().filter(~date_filter))
            if output_table.exists()
            else totals_df
        )

    return runner.start_raw(raw, warehouse, "hourly", update_counts, every)


def _sum_reports_per_spot(keys_df: DataFrame) -> DataFrame:
    return keys_df.groupBy(*SPOT_KEY).agg(F.sum("reports").alias("reports"))
