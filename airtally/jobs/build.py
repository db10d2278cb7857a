"""Build and publish the mart."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from airtally import models
from airtally.concurrency import run_concurrently
from airtally.operators.joins import stack
from airtally.plans import costs, mart, names, reconcile, staging
from airtally.plans.unify import unify
from airtally.sources.scratch import short_lived
from airtally.sources.table import ManifestMetadata
from airtally.sources.warehouse import Warehouse
from airtally.sources.workspace import Workspace

log = logging.getLogger(__name__)


def publish_mart(work: Workspace) -> DataFrame:
    """Rebuild, overwrite and return the mart without persisting intermediate models."""
    warehouse = work.warehouse
    input_state = work.state()
    dictionaries = work.dictionaries()
    with short_lived(warehouse.spark):
        mart_df, _ = run_concurrently(
            warehouse.spark,
            partial(mart.build_mart, work.recent_raw(), dictionaries),
            partial(
                report_repeated_keys,
                warehouse,
                dictionaries.channels,
                dictionaries.brands,
            ),
        )
        return store_mart(mart_df, warehouse, input_state)


def store_mart(
    df: DataFrame, warehouse: Warehouse, input_state: ManifestMetadata | None = None
) -> DataFrame:
    """Overwrite the mart, partitioned by date and clustered by market, medium and daypart."""
    return models.MART.store(
        warehouse, mart.cluster_for_storage(mart.project_mart(df)), input_state
    )


def build_layers(work: Workspace) -> DataFrame:
    """Rebuild all nine models, each from its persisted upstream models, and return the mart."""
    warehouse = work.warehouse
    input_state = work.state()
    dictionaries = work.dictionaries()

    def store_model(model: models.Model, df: DataFrame) -> DataFrame:
        return model.store(warehouse, df, input_state)

    staged_by_market = staging.stage(work.recent_raw())
    *staged_dfs, _ = run_concurrently(
        warehouse.spark,
        *(
            partial(store_model, models.STAGED[market.name], df)
            for market, df in staged_by_market.items()
        ),
        partial(
            report_repeated_keys, warehouse, dictionaries.channels, dictionaries.brands
        ),
    )
    spots_df = store_model(models.UNIFIED, unify(staged_dfs))
    spots_df = store_model(models.RECONCILED, reconcile.reconcile(spots_df))
    spots_df = store_model(models.WITH_DAYPARTS, mart.assign_daypart(spots_df))
    spots_df = store_model(models.WITH_COSTS, costs.impute_costs(spots_df))
    spots_df = store_model(
        models.WITH_CHANNELS, names.normalize_channels(spots_df, dictionaries.channels)
    )
    spots_df = store_model(
        models.WITH_BRANDS, names.normalize_brands(spots_df, dictionaries.brands)
    )
    return store_mart(spots_df, warehouse, input_state)


def get_layer_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row and column counts of each stored model."""
    model_dfs = {model: model.read(warehouse) for model in models.MODELS}
    return stack(
        df.agg(
            lit(model.layer).alias("layer"),
            lit(model.name).alias("model"),
            count("*").alias("n_rows"),
            lit(len(df.columns)).alias("n_columns"),
        )
        for model, df in model_dfs.items()
    )


def report_repeated_keys(
    warehouse: Warehouse, channels: DataFrame, brands: DataFrame | None = None
) -> DataFrame:
    """Store and return duplicate dictionary keys, logging a warning if there are any."""
    table = warehouse.table("quality", "repeated_dictionary_keys")
    duplicates_df = table.replace(
        names.count_entries_per_key(names.union_dictionaries(channels, brands)).filter(
            "n_entries > 1"
        )
    )
    if not duplicates_df.isEmpty():
        log.warning(
            "Some dictionary keys have several entries, of which the least is used; see %s",
            table.path,
        )
    return duplicates_df
