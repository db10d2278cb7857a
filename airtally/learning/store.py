"""Persist fitted models and load them in later runs."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airtally.learning.fitting import check_convergence
from airtally.sources.warehouse import Warehouse

_LAYER = "models"


def publish_model(
    warehouse: Warehouse, name: str, model: PipelineModel, metrics: DataFrame
) -> DataFrame:
    """Atomically publish a newly fitted model with its quality and convergence report, and return the report."""
    metrics = metrics.withColumns(
        {
            name: lit(value)
            for name, value in check_convergence(model.stages[-1]).items()
        }
    )
    model_dir = f"fitted/{uuid.uuid4().hex}"
    model.save(f"{warehouse.path(_LAYER, name)}/{model_dir}")
    return warehouse.table(_LAYER, name).replace(metrics, {"model": model_dir})


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model published under `name`."""
    table = warehouse.table(_LAYER, name)
    if not table.exists():
        raise FileNotFoundError(f"No model has been published at {table.path}")
    return PipelineModel.load(f"{table.path}/{table.manifest().notes['model']}")


def load_quality_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Load the quality report of the latest model published under `name`."""
    return warehouse.table(_LAYER, name).read()
