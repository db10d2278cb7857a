"""Parsing and normalization of the provider's string fields."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, upper, when
from pyspark.sql.types import DataType, IntegralType

# Accented uppercase letters in Portuguese and Spanish, and their ASCII equivalents.
_ACCENTED_CHARS = "ÁÀÂÃÉÊÍÓÔÕÚÜÇÑ"
_UNACCENTED_CHARS = "AAAAEEIOOOUUCN"

_INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def strict_boolean(text: Column) -> Column:
    """Parse `TRUE` or `FALSE` (case-insensitive), else null. A cast would also accept `yes`, `1` and padded strings."""
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def parse_strict_number(text: Column, data_type: DataType) -> Column:
    """Parse a plain number as `data_type`, else null. A cast would also accept `NaN` and suffixes as in `30d`."""
    pattern = (
        _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _DECIMAL_PATTERN
    )
    return when(text.rlike(pattern), text.try_cast(data_type))


def fold_name(name: Column) -> Column:
    """Normalize a name to A-Z and digits so that matching ignores case, accents and punctuation."""
    return regexp_replace(
        translate(upper(name), _ACCENTED_CHARS, _UNACCENTED_CHARS), "[^A-Z0-9]+", ""
    )
