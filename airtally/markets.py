"""Market-specific feed definitions, which let all markets share one implementation of each job."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullifzero, try_subtract, zeroifnull
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.functions import clock, text


@dataclass(frozen=True, eq=False, repr=False)
class Market:
    """Schema and staging configuration for one provider feed.

    Attributes:
        name: The value of `mercado`.
        raw_schema: Schema of the raw table: file ID, load time, then the provider's columns.
        repeat_key: Raw columns, compared unparsed, that form the deduplication key within one file.
        staged_columns: Columns of the staging model, in order.
        raw_names: Maps each staged column that is only renamed to its raw column.
        derived: Builds the staged columns that are computed from raw ones.
        parsed_into: Maps each raw column that can fail to parse to its staged column.
        key_duration: The staged duration column that is part of a spot's key across files.
    """

    name: str
    raw_schema: StructType
    repeat_key: tuple[str, ...]
    staged_columns: tuple[str, ...]
    raw_names: Mapping[str, str]
    derived: Callable[[], dict[str, Column]]
    parsed_into: Mapping[str, str]
    key_duration: str

    def __repr__(self) -> str:
        return self.name

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name.lower()}"

    @property
    def record_schema(self) -> StructType:
        """The schema of the provider's records, excluding the metadata columns added at load time."""
        return StructType(self.raw_schema.fields[2:])


def _derive_brasil_columns() -> dict[str, Column]:
    return {
        "fecha_emision": clock.day_first_date(col("fecha")),
        "hora_emision": clock.padded_time(col("hora")),
        "costo_usd_real": nullifzero("valor_dolar"),
        "es_primera_emision": text.strict_boolean(col("es_primera")),
    }


def _derive_mexico_columns() -> dict[str, Column]:
    # Despite its name, `hora_gmt` starts with the local clock time.
    date, time = clock.parse_datetime_prefix(col("hora_gmt"))
    return {
        "fecha_emision": date,
        "hora_emision": time,
        "duracion_segundos": try_subtract(
            "duracion_programada", zeroifnull("seg_truncados")
        ),
        "costo_usd_real": lit(None).cast("double"),
    }


BRASIL = Market(
    name="BRASIL",
    raw_schema=schemas.RAW_BRASIL,
    repeat_key=("fecha", "hora", "emisora", "marca", "version", "duracion"),
    staged_columns=tuple(
        """mercado archivo_fuente updated_at pais fecha_emision hora_emision medio_raw canal_raw red operador
        localidad programa spot_tipo marca_raw producto version sector subsector agencia duracion_segundos
        costo_usd_real es_primera_emision""".split()
    ),
    raw_names={
        "medio_raw": "medio",
        "canal_raw": "emisora",
        "localidad": "plaza",
        "spot_tipo": "evento",
        "marca_raw": "marca",
        "duracion_segundos": "duracion",
    },
    derived=_derive_brasil_columns,
    parsed_into={
        "fecha": "fecha_emision",
        "hora": "hora_emision",
        "es_primera": "es_primera_emision",
    },
    key_duration="duracion_segundos",
)

MEXICO = Market(
    name="MEXICO",
    raw_schema=schemas.RAW_MEXICO,
    repeat_key=("hora_gmt", "canal", "marca", "version", "duracion_programada"),
    staged_columns=tuple(
        """mercado archivo_fuente updated_at fecha_emision hora_emision medio_raw canal_raw estacion_canal
        grupo_estacion grupo_comercial localidad cobertura spot_tipo marca_raw producto version sector
        subsector categoria duracion_programada_segundos segundos_truncados duracion_segundos
        costo_usd_real""".split()
    ),
    raw_names={
        "medio_raw": "medio",
        "canal_raw": "canal",
        "marca_raw": "marca",
        "subsector": "sub_sector",
        "duracion_programada_segundos": "duracion_programada",
        "segundos_truncados": "seg_truncados",
    },
    derived=_derive_mexico_columns,
    parsed_into={"hora_gmt": "fecha_emision"},
    # Use the scheduled duration so that correcting the truncated seconds doesn't change the spot's key.
    key_duration="duracion_programada_segundos",
)

MARKETS = (BRASIL, MEXICO)

RawTables = Mapping[Market, DataFrame]
