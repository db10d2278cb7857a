"""Apply dictionary edits and propagate them to the mart."""

from pyspark.sql import DataFrame

from airtally import models
from airtally.concurrency import run_concurrently
from airtally.jobs.build import store_mart
from airtally.plans import edits as edit_plans
from airtally.plans.names import union_dictionaries
from airtally.schemas import BRAND_TABLE, CHANNEL_TABLE
from airtally.sources.inputs import read_dictionaries
from airtally.sources.scratch import COMPACT_CODEC, materialize
from airtally.sources.workspace import Workspace


def apply_edits(edits_df: DataFrame, work: Workspace) -> DataFrame:
    """Merge `edits_df` with earlier edits, quarantine invalid ones, and return the resulting dictionary entries.

    Edits are persisted separately, so every later run reapplies them to the current manually maintained dictionaries.
    """
    warehouse = work.warehouse
    all_edits_df = (
        edits_df.unionByName(warehouse.edits.read())
        if warehouse.edits.exists()
        else edits_df
    )
    latest_edits_df = warehouse.edits.replace(edit_plans.get_latest_edits(all_edits_df))
    base_dictionaries = read_dictionaries(warehouse.spark, work.data_dir)
    entries_df = edit_plans.overlay(
        union_dictionaries(base_dictionaries.channels, base_dictionaries.brands),
        latest_edits_df,
    )
    entries_df = materialize(edit_plans.deduplicate_entries(entries_df))
    updated_dictionaries = edit_plans.split_into_dictionaries(entries_df)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.dictionary(CHANNEL_TABLE).replace(
            updated_dictionaries.channels
        ),
        lambda: warehouse.dictionary(BRAND_TABLE).replace(updated_dictionaries.brands),
        lambda: warehouse.table("quality", "ignored_edits").replace(
            edit_plans.ignored_edits(edits_df)
        ),
    )
    return entries_df


def relabel_stored_mart(work: Workspace) -> DataFrame:
    """Reapply the dictionaries to the mart without reprocessing raw data. Return its rows with a `relabelled` flag."""
    previous_state = models.MART.built_from(work.warehouse)
    input_state = previous_state and previous_state | {"names": work.state()["names"]}
    relabelled_df = materialize(
        edit_plans.relabel(models.MART.read(work.warehouse), work.dictionaries()),
        COMPACT_CODEC,
    )
    store_mart(relabelled_df, work.warehouse, input_state)
    return relabelled_df
