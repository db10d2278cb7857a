"""Entry points that train the models on the input tables of a data directory.

Persisted models are published with a quality report to the warehouse directory `target`. If `target` is omitted, a
new warehouse is created in the cluster's shared directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from airtally import models
from airtally.learning import brand_segments, market_factor, retraction_risk, spot_cost
from airtally.learning.market_factor import ByMarket
from airtally.learning.store import publish_model
from airtally.plans.mart import cluster_for_storage, mart_from_folder, valid_spots
from airtally.plans.reconcile import SPOT_KEY
from airtally.sources.inputs import read_bills
from airtally.sources.scratch import materialize
from airtally.sources.table import Table
from airtally.sources.workspace import Workspace

log = logging.getLogger(__name__)

_PREDICTION_COLUMNS = tuple(
    """mercado fecha_emision hora_emision canal_raw canal_normalizado marca_raw version medio segmento_horario
    duracion_segundos costo_usd_real costo_usd_estimado split predicted_cost""".split()
)


def learn_spot_cost(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a price model on known costs, holding out the last three days, and predict every valid spot's cost."""
    spots = spot_cost.with_train_test_split(
        valid_spots(mart_from_folder(spark, data_dir, target))
    )
    model = spot_cost.fit(spots.filter("split = 'train'"))
    predictions = spot_cost.predict(model, spots)
    warehouse = Workspace.open(spark, data_dir, target).warehouse
    metrics = publish_model(
        warehouse, spot_cost.NAME, model, spot_cost.evaluate(predictions)
    )
    log.info(
        "Median relative errors on the held-out days: %s", metrics.first().asDict()
    )
    return predictions.select(*_PREDICTION_COLUMNS)


def learn_retraction_risk(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a retraction model on earlier audit cycles and score the spots in each market's two latest files."""
    workspace = Workspace.open(spark, data_dir, target)
    observations = materialize(retraction_risk.build_observations(workspace.raw()))
    model = retraction_risk.fit(observations.filter("file_rank > 2"))
    scored = retraction_risk.score(model, observations.filter("file_rank <= 2"))
    metrics = publish_model(
        workspace.warehouse,
        retraction_risk.MODEL_NAME,
        model,
        retraction_risk.evaluate(scored),
    )
    log.info("Quality on the newest cycle: %s", metrics.first().asDict())
    return scored.select(
        "mercado", "archivo_fuente", *SPOT_KEY[1:], "retracted", "risk"
    )


def cluster_brands_by_mix(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster brands into five segments by the distribution of their spots across media and dayparts."""
    mart = mart_from_folder(
        spark,
        data_dir,
        target,
        ["marca_comercial", "medio", "segmento_horario", "is_valid"],
    )
    return brand_segments.segment_brands(
        brand_segments.compute_buying_mix(valid_spots(mart))
    )


def calibrate_market_factor(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    factors: ByMarket | None = None,
    known_spend: ByMarket | None = None,
) -> DataFrame:
    """Fit and store a per-market factor that calibrates imputed spend against the advertisers' bills.

    A market's entry in `factors`, or its total in `known_spend`, overrides the factor fitted from the bills.
    """
    workspace = Workspace.open(spark, data_dir, target)
    spots = valid_spots(
        mart_from_folder(spark, data_dir, target, market_factor.COLUMNS)
    )
    spots_with_bills = market_factor.with_billed_prices(
        spots, read_bills(spark, workspace.data_dir)
    )
    notes = {"supplied": sorted({*(factors or {}), *(known_spend or {})})}
    return _get_factor_table(workspace).replace(
        market_factor.compute_market_factors(spots_with_bills, factors, known_spend),
        notes,
    )


def apply_market_factor(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    factors: ByMarket | None = None,
) -> DataFrame:
    """Publish a repriced mart, using billed prices where available and scaling other estimates by the market factor.

    Factor precedence: the entry in `factors`, then an override from the last calibration, then a newly fitted value.
    """
    workspace = Workspace.open(spark, data_dir, target)
    overridden_markets = _get_factor_table(workspace).manifest().notes.get("supplied")
    factor_rows = (
        _get_factor_table(workspace).read().collect() if overridden_markets else []
    )
    overrides = {
        row.mercado: row.market_factor
        for row in factor_rows
        if row.mercado in overridden_markets
    } | dict(factors or {})
    mart = mart_from_folder(spark, data_dir, target)
    spots_with_bills = market_factor.with_billed_prices(
        mart, read_bills(spark, workspace.data_dir)
    )
    repriced = market_factor.reprice(
        spots_with_bills,
        market_factor.compute_market_factors(valid_spots(spots_with_bills), overrides),
    )
    return models.REPRICED_MART.store(
        workspace.warehouse, cluster_for_storage(repriced)
    )


def _get_factor_table(workspace: Workspace) -> Table:
    return workspace.warehouse.table("models", "market_factors")
