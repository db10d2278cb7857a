"""Schemas for all inputs and the published mart, plus the allowed values of categorical columns."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(column_names: str, **types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order. Columns are strings unless overridden in `types`."""
    return StructType(
        [
            StructField(name, types.get(name, StringType()))
            for name in column_names.split()
        ]
    )


RAW_BRASIL = _build_schema(
    """archivo_fuente updated_at pais fecha hora medio emisora red operador plaza programa evento marca
    producto version sector subsector agencia duracion valor_dolar es_primera""",
    updated_at=TimestampType(),
    duracion=LongType(),
    valor_dolar=DoubleType(),
)

RAW_MEXICO = _build_schema(
    """archivo_fuente updated_at hora_gmt medio canal estacion_canal grupo_estacion grupo_comercial localidad
    cobertura spot_tipo marca producto version sector sub_sector categoria duracion_programada seg_truncados""",
    updated_at=TimestampType(),
    duracion_programada=LongType(),
    seg_truncados=LongType(),
)

INBOX_LINES = _build_schema(
    "line_id file_name received_at line_text",
    line_id=LongType(),
    received_at=TimestampType(),
)

CHANNEL_DICTIONARY = _build_schema("canal_raw mercado canal_normalizado grupo_canal")

BRAND_DICTIONARY = _build_schema("marca_raw marca_comercial")

DICTIONARY_EDITS = _build_schema(
    "edit_id edited_at tabla accion mercado nombre_raw nombre_nuevo grupo_nuevo",
    edit_id=LongType(),
    edited_at=TimestampType(),
)

BILLED_SPOTS = _build_schema(
    "bill_id billed_at mercado fecha hora canal marca importe_usd",
    bill_id=LongType(),
    billed_at=TimestampType(),
    importe_usd=DoubleType(),
)

MART = _build_schema(
    """mercado archivo_fuente fecha_emision hora_emision segmento_horario medio canal_raw canal_normalizado
    grupo_canal localidad spot_tipo marca_raw marca_comercial producto version sector subsector
    duracion_segundos costo_usd_real costo_usd_estimado costo_usd_final is_valid updated_at""",
    fecha_emision=DateType(),
    duracion_segundos=LongType(),
    costo_usd_real=DoubleType(),
    costo_usd_estimado=DoubleType(),
    costo_usd_final=DoubleType(),
    is_valid=BooleanType(),
    updated_at=TimestampType(),
)

# Table names of the two manually maintained dictionaries.
CHANNEL_TABLE = "ref_canales"
BRAND_TABLE = "ref_marcas"
DICTIONARIES = {CHANNEL_TABLE: CHANNEL_DICTIONARY, BRAND_TABLE: BRAND_DICTIONARY}

# Values of `medio`.
CABLE_TV = "TELEVISION_CABLE"
BROADCAST_TV = "TELEVISION_ABIERTA"
RADIO_FM = "RADIO_FM"
RADIO_AM = "RADIO_AM"
MEDIA = (CABLE_TV, BROADCAST_TV, RADIO_FM, RADIO_AM)

# Values of `segmento_horario`.
PRIMETIME = "Primetime"
DAY = "Day"
GREYTIME = "Greytime"
DAYPARTS = (PRIMETIME, DAY, GREYTIME)
