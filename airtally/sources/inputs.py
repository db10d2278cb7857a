"""Readers for the input tables. Each is stored in a data directory as `<name>.parquet`, a file or a directory.

Schemas are declared, never inferred: a raw table partitioned by `archivo_fuente` would otherwise be read
with integer file ids. Inputs are read-only and are re-read on every call.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.markets import MARKETS, Market, RawTables
from airtally.sources.dialect import STANDARD_QUOTING
from airtally.sources.location import Location

_AUDIT_FILE_PARTITION = re.compile(r"/archivo_fuente=([0-9]+)/[^/]*$")


@dataclass(frozen=True)
class Dictionaries:
    """The channel and brand lookup tables, maintained manually by the business team."""

    channels: DataFrame
    brands: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table `name` in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_raw(
    spark: SparkSession, data_dir: str, markets: Iterable[Market] = MARKETS
) -> RawTables:
    """Read all audit files received so far, keyed by market."""
    return {
        market: spark.read.schema(market.raw_schema).parquet(
            table_path(data_dir, market.raw_table)
        )
        for market in markets
    }


def read_dictionary(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the channel or brand dictionary by name."""
    return _read_parquet_or_csv(spark, data_dir, name, schemas.DICTIONARIES[name])


def read_dictionaries(spark: SparkSession, data_dir: str) -> Dictionaries:
    """Read the channel and brand dictionaries."""
    return Dictionaries(
        channels=read_dictionary(spark, data_dir, schemas.CHANNEL_TABLE),
        brands=read_dictionary(spark, data_dir, schemas.BRAND_TABLE),
    )


def read_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending dictionary edits."""
    return _read_parquet_or_csv(spark, data_dir, "ref_edits", schemas.DICTIONARY_EDITS)


def read_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the provider's CSV deliveries."""
    return spark.read.schema(schemas.INBOX_LINES).parquet(
        table_path(data_dir, "inbox_lines")
    )


def read_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines that some advertisers share."""
    return spark.read.schema(schemas.BILLED_SPOTS).parquet(
        table_path(data_dir, "billed_spots")
    )


def count_files_per_partition(data_files: Iterable[str]) -> Counter[str] | None:
    """Count `data_files` per `archivo_fuente` partition, or return None if any path lacks a numeric partition value."""
    matches = [_AUDIT_FILE_PARTITION.search(file) for file in data_files]
    return Counter(match[1] for match in matches) if all(matches) else None


def _read_parquet_or_csv(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a manually maintained table from Parquet, falling back to the spreadsheet export `<name>.csv`."""
    parquet_path = table_path(data_dir, name)
    csv_path = f"{data_dir}/{name}.csv"
    reader = spark.read.schema(schema)
    if Location(spark, parquet_path).exists() or not Location(spark, csv_path).exists():
        return reader.parquet(parquet_path)
    return reader.csv(
        csv_path,
        header=True,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **STANDARD_QUOTING,
    )
