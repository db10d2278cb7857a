"""The suite of 73 data quality checks for the nine models."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airtally import models
from airtally.markets import BRASIL, MARKETS, MEXICO, Market
from airtally.plans.staging import FILES_PER_CYCLE
from airtally.quality.checks import (
    AcceptedValues,
    Check,
    MaxDistinctValues,
    NotNull,
    Suite,
    run_suite,
)
from airtally.schemas import DAYPARTS, MEDIA
from airtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Columns required to identify a spot and trace it to its source file.
_CORE_COLUMNS = (
    "mercado",
    "archivo_fuente",
    "fecha_emision",
    "hora_emision",
    "canal_raw",
    "marca_raw",
    "duracion_segundos",
)

_MARKET_CHECK = AcceptedValues("mercado", tuple(market.name for market in MARKETS))
_MEDIUM_CHECK = AcceptedValues("medio", MEDIA)
_DAYPART_CHECK = AcceptedValues("segmento_horario", DAYPARTS)


def _not_null_checks(*columns: str) -> list[Check]:
    return [NotNull(column) for column in dict.fromkeys(columns)]


def _staging_checks(market: Market) -> list[Check]:
    return [
        *_not_null_checks(*_CORE_COLUMNS, "medio_raw", market.key_duration),
        AcceptedValues("mercado", (market.name,)),
        MaxDistinctValues("archivo_fuente", FILES_PER_CYCLE),
    ]


SUITE: Suite = {
    models.STAGED[BRASIL.name].name: _staging_checks(BRASIL),
    models.STAGED[MEXICO.name].name: _staging_checks(MEXICO),
    models.UNIFIED.name: [
        *_not_null_checks(*_CORE_COLUMNS, "medio_raw", "medio"),
        _MARKET_CHECK,
        _MEDIUM_CHECK,
    ],
    models.RECONCILED.name: [
        *_not_null_checks(*_CORE_COLUMNS, "medio", "is_valid"),
        _MARKET_CHECK,
        _MEDIUM_CHECK,
    ],
    models.WITH_DAYPARTS.name: [
        *_not_null_checks(
            "mercado", "fecha_emision", "hora_emision", "is_valid", "segmento_horario"
        ),
        _DAYPART_CHECK,
    ],
    models.WITH_COSTS.name: _not_null_checks("mercado", "costo_usd_final"),
    models.WITH_CHANNELS.name: _not_null_checks(
        "mercado", "canal_raw", "canal_normalizado"
    ),
    models.WITH_BRANDS.name: _not_null_checks(
        "mercado", "marca_raw", "marca_comercial"
    ),
    models.MART.name: [
        *_not_null_checks(
            *_CORE_COLUMNS,
            "segmento_horario",
            "medio",
            "canal_normalizado",
            "marca_comercial",
        ),
        *_not_null_checks("costo_usd_final", "is_valid"),
        _MARKET_CHECK,
        _MEDIUM_CHECK,
        _DAYPART_CHECK,
    ],
}


@dataclass(frozen=True)
class CheckReport:
    """The outcome of every check, with failures listed as `model.column: check`."""

    outcomes: DataFrame
    failed: tuple[str, ...]

    @property
    def passed(self) -> bool:
        return not self.failed


def check_warehouse(warehouse: Warehouse, suite: Suite = SUITE) -> CheckReport:
    """Run the suite on the stored models and write the outcomes to the warehouse. Models are not modified."""
    model_tables = {
        model.name: model.read(warehouse)
        for model in models.MODELS
        if model.name in suite
    }
    table = warehouse.table("quality", "check_outcomes")
    outcomes = table.replace(run_suite(model_tables, suite))
    failed = sorted(
        f"{row.model}.{row.column_name}: {row.check_name}"
        for row in outcomes.collect()
        if not row.passed
    )
    if failed:
        log.warning("%d data checks failed; see %s", len(failed), table.path)
    return CheckReport(outcomes, tuple(failed))
