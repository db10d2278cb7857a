"""Builders for small synthetic tables. Rows are dicts, and omitted columns are null."""

import csv
import io
import random
import uuid
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.markets import BRASIL, MEXICO, Market, RawTables

LOADED_AT = datetime(2024, 9, 1, 10, tzinfo=UTC)

# Approximate total transcript size per source file in `make_long_transcript_rows`.
TRANSCRIPT_BYTES = 2_000_000

INPUT_SCHEMAS = {
    "raw_brasil": schemas.RAW_BRASIL,
    "raw_mexico": schemas.RAW_MEXICO,
    "inbox_lines": schemas.INBOX_LINES,
    "ref_canales": schemas.CHANNEL_DICTIONARY,
    "ref_marcas": schemas.BRAND_DICTIONARY,
    "ref_edits": schemas.DICTIONARY_EDITS,
    "billed_spots": schemas.BILLED_SPOTS,
}


def make_brasil_row(
    file_id: str, fecha: str | None, hora: str | None, **columns
) -> dict:
    """Build a raw row for the Brazil market."""
    defaults = dict(
        updated_at=LOADED_AT,
        medio="TC",
        emisora="SPORT2",
        marca="ACME",
        version="v1",
        duracion=30,
    )
    return {
        **defaults,
        "archivo_fuente": file_id,
        "fecha": fecha,
        "hora": hora,
        **columns,
    }


def make_mexico_row(file_id: str, hora_gmt: str | None, **columns) -> dict:
    """Build a raw row for the Mexico market."""
    defaults = dict(
        updated_at=LOADED_AT,
        medio="Televisión de Paga",
        canal="SPORT 2",
        marca="Acme",
        version="v1",
    )
    return {
        **defaults,
        "archivo_fuente": file_id,
        "hora_gmt": hora_gmt,
        "duracion_programada": 30,
        **columns,
    }


def make_long_transcript_rows() -> list[dict]:
    """Build rows with long random transcripts for three files, including a duplicate, a retraction and a correction."""
    rng = random.Random(4)
    spots = [
        dict(
            fecha=f"{1 + n % 2}/8/2024",
            hora=f"10:{n // 10}:{n % 10 * 6}",
            plaza="Recife",
            valor_dolar=float(n),
        )
        | {"version": rng.randbytes(TRANSCRIPT_BYTES // 1000).hex()}
        for n in range(500)
    ]
    latest_spots = [
        *spots[4:],
        spots[4] | {"plaza": "Natal"},
        spots[3] | {"duracion": 15},
    ]
    files = {"20240803": spots, "20240804": spots, "20240805": latest_spots}
    return [
        make_brasil_row(file_id, **columns)
        for file_id, file_spots in files.items()
        for columns in file_spots
    ]


def make_mart_row(**columns) -> dict:
    """Build a valid mart row, with optional column overrides."""
    return {
        "mercado": "BRASIL",
        "archivo_fuente": "20240901",
        "fecha_emision": date(2024, 8, 31),
        "hora_emision": "20:00:00",
        "segmento_horario": "Primetime",
        "medio": "TELEVISION_CABLE",
        "canal_raw": "SPORT2",
        "canal_normalizado": "Sport 2",
        "localidad": "Recife",
        "marca_raw": "ACME",
        "marca_comercial": "Acme",
        "sector": "BEBIDAS",
        "duracion_segundos": 30,
        "costo_usd_final": 100.0,
        "is_valid": True,
        "updated_at": LOADED_AT,
        **columns,
    }


def to_csv_line(market: Market, row: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize a raw row as a CSV line in the provider's format."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(
        [row.get(name) for name in market.record_schema.names]
    )
    return buffer.getvalue().removesuffix("\r\n")


def make_inbox_rows(
    file_name: str, lines: list, received_at: datetime = LOADED_AT, first_id: int = 1
) -> list[dict]:
    """Build the inbox rows for one delivered file."""
    return [
        {
            "line_id": line_id,
            "file_name": file_name,
            "received_at": received_at,
            "line_text": text,
        }
        for line_id, text in enumerate(lines, first_id)
    ]


def create_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict] | list[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def create_raw_tables(
    spark: SparkSession, brasil_rows: list[dict], mexico_rows: list[dict] | None = None
) -> RawTables:
    return {
        BRASIL: create_df(spark, BRASIL.raw_schema, brasil_rows),
        MEXICO: create_df(spark, MEXICO.raw_schema, mexico_rows or []),
    }


def append_parquet_file(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Append one Parquet file to an input table in a data directory."""
    path = Path(folder, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(
        _to_arrow_table(INPUT_SCHEMAS[table_name], rows),
        path / f"{uuid.uuid4().hex}.parquet",
    )


def write_input_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        append_parquet_file(folder, name, tables.get(name, []))
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def _to_arrow_table(schema: StructType, rows: list[dict]) -> pyarrow.Table:
    return pyarrow.Table.from_pylist(rows, to_arrow_schema(schema))
