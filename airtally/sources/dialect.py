"""The CSV dialect used by deliveries, dictionaries and the extract."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Embedded quotes are escaped by doubling. Unlike with Spark's defaults, backslash and NUL are ordinary characters.
STANDARD_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Only a leading quote opens a quoted field. All quantifiers are possessive, so matching works at any input length.
_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_UNQUOTED = '(?!")[^,]*+'
_CLOSED_FIELD = f'(?:"{_INSIDE_QUOTES}"[^,]*+|{_UNQUOTED})'
_CLEAN_FIELD = f'(?:"{_INSIDE_QUOTES}"|{_UNQUOTED})'


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes. An unterminated quote extends to the end of the record."""
    pattern = f',("{_INSIDE_QUOTES}(?:"[^,]*+)?|[^,]*+)'
    return regexp_extract_all(concat(lit(","), record), lit(pattern), 1)


def field_text(field: Column) -> Column:
    """Unquote a field from `split_fields`; null if empty. A field with text after its closing quote is unchanged."""
    quoted_pattern = rf'\A"({_INSIDE_QUOTES})"?\z'
    unescaped = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    text = when(
        field.startswith('"') & field.rlike(quoted_pattern), unescaped
    ).otherwise(field)
    return when(~field.isin("", '"', '""'), text)


def parse_fields(record: Column) -> Column:
    """Parse a record into values, using a plain split if it has no quotes. Empty fields are null or empty strings."""
    return when(
        has_quotes(record), transform(split_fields(record), field_text)
    ).otherwise(split(record, ","))


def has_quotes(text: Column) -> Column:
    """Check whether `text` contains a double quote, and so could open or close a quoted field."""
    return text.contains('"')


def ends_inside_quotes(record_prefix: Column) -> Column:
    """Check whether a record prefix ends inside a quoted field."""
    return record_prefix.rlike(rf'\A(?:{_CLOSED_FIELD},)*+"{_INSIDE_QUOTES}\z')


def is_cleanly_quoted(record_prefix: Column) -> Column:
    """Check whether every closing quote in a record prefix also ends its field."""
    return record_prefix.rlike(
        rf'\A(?:{_CLEAN_FIELD},)*+(?:{_CLEAN_FIELD}\r?|"{_INSIDE_QUOTES})\z'
    )
