"""CSV extracts that round-trip values losslessly."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from airtally.sources.dialect import STANDARD_QUOTING
from airtally.sources.table import ServedTable

_CSV_OPTIONS = {
    **STANDARD_QUOTING,
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

# Values may contain line breaks, so files aren't splittable. Keep each file small enough for a single task.
_ROWS_PER_FILE = 250_000


class CsvExtract(ServedTable):
    """A table stored as CSV files with headers. Nulls are written as empty fields and empty strings as `""`."""

    def _write_files(self, df: DataFrame, path: str) -> None:
        df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)

    def _read_files(self, paths: list[str], schema: StructType) -> DataFrame:
        # Spark replaces unquoted empty fields with `nullValue`, then reads every field equal to it as null. The
        # default would also turn empty strings into null, so use a sentinel that no file contains.
        null_sentinel = uuid.uuid4().hex
        options = {
            **_CSV_OPTIONS,
            "multiLine": True,
            "nullValue": null_sentinel,
            "mode": "FAILFAST",
        }
        return self.spark.read.schema(schema).options(**options).csv(paths)
