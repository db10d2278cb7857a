"""Combine the staged tables of all markets into one table with a common schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airtally.functions import classify
from airtally.operators.joins import stack

SHARED_COLUMNS = tuple(
    """mercado archivo_fuente updated_at fecha_emision hora_emision medio_raw medio canal_raw localidad spot_tipo
    marca_raw producto version sector subsector duracion_segundos costo_usd_real""".split()
)

MARKET_COLUMNS = tuple(
    """red operador programa agencia es_primera_emision estacion_canal grupo_estacion grupo_comercial cobertura
    categoria duracion_programada_segundos segundos_truncados""".split()
)

UNIFIED_COLUMNS = SHARED_COLUMNS + MARKET_COLUMNS


def unify(staged_dfs: Iterable[DataFrame], also: Sequence[str] = ()) -> DataFrame:
    """Union the staged rows of all markets and standardize their medium codes, keeping the columns in `also`."""
    medium = classify.map_medium_code(
        col("mercado"), col("medio_raw"), col("canal_raw")
    )
    return (
        stack(staged_dfs)
        .withColumn("medio", medium)
        .selectExpr(*UNIFIED_COLUMNS, *also)
    )
