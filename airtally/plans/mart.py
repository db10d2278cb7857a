"""The mart: one row per spot in each market's two latest files, including false positives."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airtally import models, schemas
from airtally.functions import classify, clock
from airtally.markets import MEXICO, RawTables
from airtally.operators.sieve import is_small_input
from airtally.plans.costs import PRICE_COLUMNS, impute_costs
from airtally.plans.edits import LABEL_COLUMNS
from airtally.plans.names import BRAND_KEY, CHANNEL_KEY, normalize_names
from airtally.plans.reconcile import reconcile_raw
from airtally.plans.unify import SHARED_COLUMNS
from airtally.sources.inputs import Dictionaries
from airtally.sources.scratch import materialize
from airtally.sources.workspace import Workspace

MART_COLUMNS = tuple(schemas.MART.names)

# The unified columns that the mart depends on; the rest can be pruned from reconciliation.
SOURCE_COLUMNS = (*SHARED_COLUMNS, MEXICO.key_duration)

# Storage order: the partition column, then the columns that the dashboard filters by.
CLUSTER_ORDER = ("fecha_emision", "mercado", "medio", "segmento_horario")


def assign_daypart(spots: DataFrame) -> DataFrame:
    """Add `segmento_horario`, derived from the spot's local start hour."""
    return spots.withColumn(
        "segmento_horario", classify.daypart(clock.extract_hour(col("hora_emision")))
    )


def project_mart(spots: DataFrame) -> DataFrame:
    """Select the published columns in schema order, without filtering any rows."""
    return spots.selectExpr(*schemas.MART.names)


def build_classified_spots(
    raw: RawTables, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Reconcile spots, assign dayparts and materialize the result so later steps don't repeat the expensive work."""
    return materialize(assign_daypart(reconcile_raw(raw, columns)))


def build_mart(
    raw: RawTables, dictionaries: Dictionaries, columns: Sequence[str] = MART_COLUMNS
) -> DataFrame:
    """Build the mart from raw audit files and the dictionaries. `columns` may also include any of `SOURCE_COLUMNS`."""
    return _with_names(raw, lambda: dictionaries, columns)


def mart_from_folder(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    columns: Sequence[str] = MART_COLUMNS,
) -> DataFrame:
    """Run `load_or_build_mart` for a data directory and a warehouse; see `Workspace.open`."""
    return load_or_build_mart(Workspace.open(spark, data_dir, target), columns)


def load_or_build_mart(
    workspace: Workspace, columns: Sequence[str] = MART_COLUMNS
) -> DataFrame:
    """Read `columns` from the published mart if it has them and its inputs are unchanged; otherwise build the mart."""
    if set(columns) <= set(MART_COLUMNS) and workspace.has_current(models.MART):
        return models.MART.read(workspace.warehouse).selectExpr(*columns)
    return _with_names(workspace.recent_raw(), workspace.dictionaries, columns)


def valid_spots(mart: DataFrame) -> DataFrame:
    """Keep the spots that the provider has not retracted."""
    return mart.filter("is_valid")


def cluster_for_storage(mart: DataFrame) -> DataFrame:
    """Cluster rows so that each output file contains a single date, sorted by `CLUSTER_ORDER`."""
    return repartition_if_small(mart).sortWithinPartitions(*CLUSTER_ORDER)


def repartition_if_small(spots: DataFrame) -> DataFrame:
    """Rebalance a small table by date and market to avoid small files. Large tables have enough rows per task."""
    return (
        spots.hint("rebalance", "fecha_emision", "mercado")
        if is_small_input(spots)
        else spots
    )


def _with_names(
    raw: RawTables,
    read_dictionaries: Callable[[], Dictionaries],
    columns: Sequence[str],
) -> DataFrame:
    if set(columns).isdisjoint(LABEL_COLUMNS):
        return _with_costs(raw, columns).selectExpr(*columns)
    spots = _with_costs(raw, [*columns, *CHANNEL_KEY, *BRAND_KEY])
    return normalize_names(spots, read_dictionaries()).selectExpr(*columns)


def _with_costs(raw: RawTables, requested_columns: Sequence[str]) -> DataFrame:
    """Reconcile spots and assign dayparts. If costs are requested, materialize the required columns and impute costs."""
    spots = assign_daypart(reconcile_raw(raw, SOURCE_COLUMNS))
    if {"costo_usd_estimado", "costo_usd_final"}.isdisjoint(requested_columns):
        return spots
    required_columns = {
        *requested_columns,
        *PRICE_COLUMNS,
        "is_valid",
        "costo_usd_real",
    }
    return impute_costs(
        materialize(
            spots.selectExpr(
                *(name for name in spots.columns if name in required_columns)
            )
        )
    )
