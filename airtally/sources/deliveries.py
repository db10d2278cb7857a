"""Parse the provider's CSV deliveries line by line. A delivery is identified by `file_name` and `received_at`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    lit,
    nullif,
    size,
    substring,
    when,
)
from pyspark.sql.types import NumericType

from airtally.functions import clock, text
from airtally.markets import MARKETS, Market
from airtally.sources import dialect

DELIVERY_KEY = ("file_name", "received_at")

# Parse outcomes for a line.
LOADED = "loaded"
SKIPPED = "skipped"
BAD = "bad"

_FILE_NAME_PATTERN = rf"\Amercado_(?:{'|'.join(market.name.lower() for market in MARKETS)})_\d{{8}}\.csv\z"


def parse_file_name(lines: DataFrame) -> DataFrame:
    """Add `mercado` and `archivo_fuente`, parsed from the file name. Both are null if the name is invalid."""
    market_name = coalesce(
        *(when(_is_market_file(market), market.name) for market in MARKETS)
    )
    parsed_columns = {"mercado": market_name, "archivo_fuente": _file_id()}
    return lines.withColumns(
        {
            name: when(_has_valid_file_name(), value)
            for name, value in parsed_columns.items()
        }
    )


def misnamed_lines(lines: DataFrame) -> DataFrame:
    """Return lines from files not named `mercado_<market>_YYYYMMDD.csv` with a valid date, adding a `reason`."""
    reason = when(
        col("file_name").rlike(_FILE_NAME_PATTERN), "no such date in file name"
    ).otherwise("unknown file name")
    return lines.filter(~_has_valid_file_name()).withColumn("reason", reason)


def parse_records(lines: DataFrame, market: Market) -> DataFrame:
    """Parse a market's delivery lines into raw columns, adding an `outcome` and, for malformed lines, a `reason`.

    Each line is parsed independently and the same way regardless of length, so a truncated line or unbalanced quote
    can't affect other lines. Only numeric values are validated; dates and times remain strings until staging.
    """
    fields = market.record_schema.fields
    metadata_columns = {
        "mercado": lit(market.name),
        "archivo_fuente": _file_id(),
        "updated_at": col("received_at"),
    }
    records = lines.filter(_is_market_file(market) & _has_valid_file_name())
    records = records.withColumns(
        {**metadata_columns, "fields": dialect.parse_fields(col("line_text"))}
    )

    parsed_columns = {}
    reason = when(size("fields") != len(fields), f"not {len(fields)} fields")
    for index, field in enumerate(fields):
        parsed_columns[field.name] = raw_value = nullif(get("fields", index), lit(""))
        if isinstance(field.dataType, NumericType):
            parsed_columns[field.name] = text.parse_strict_number(
                raw_value, field.dataType
            )
            reason = reason.when(
                raw_value.isNotNull() & isnull(field.name),
                f"unreadable number in {field.name}",
            )

    validated = records.withColumns(parsed_columns).withColumn(
        "reason", when(~_is_blank_or_header(market), reason)
    )
    outcome = (
        when(_is_blank_or_header(market), SKIPPED)
        .when(isnull("reason"), LOADED)
        .otherwise(BAD)
    )
    return validated.withColumn("outcome", outcome).select(
        *lines.columns, "mercado", "outcome", "reason", *market.raw_schema.names
    )


def _has_valid_file_name() -> Column:
    return (
        col("file_name").rlike(_FILE_NAME_PATTERN)
        & clock.file_date(_file_id()).isNotNull()
    )


def _is_market_file(market: Market) -> Column:
    return col("file_name").startswith(f"mercado_{market.name.lower()}_")


def _file_id() -> Column:
    return substring("file_name", -len("YYYYMMDD.csv"), len("YYYYMMDD"))


def _is_blank_or_header(market: Market) -> Column:
    """Check whether a line is null, empty or a header, regardless of its position in the file."""
    return coalesce("line_text", lit("")).isin("", ",".join(market.record_schema.names))
