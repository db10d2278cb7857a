"""Raw-layer storage for ingested deliveries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructField, StructType

from airtally.markets import MARKETS, Market
from airtally.operators.joins import stack
from airtally.schemas import INBOX_LINES
from airtally.sources import deliveries
from airtally.sources.table import Table
from airtally.sources.warehouse import Warehouse

_QUARANTINE_SCHEMA = StructType(
    [*INBOX_LINES.fields, StructField("reason", StringType())]
)


@dataclass(frozen=True)
class RawStore:
    """One append-only table per market, and one for misnamed files.

    Each market's table is partitioned by line outcome and then by audit file. The raw rows, the invalid
    lines and the record of processed deliveries are therefore written in one pass and committed atomically, so
    they stay consistent after a failure.
    """

    warehouse: Warehouse

    def table(self, market: Market) -> Table:
        return self.warehouse.table(
            "raw", market.raw_table, "outcome", "archivo_fuente"
        )

    @property
    def misnamed(self) -> Table:
        return self.warehouse.table("raw", "misnamed_files")

    def append(self, lines_df: DataFrame, market: Market) -> DataFrame:
        """Parse and append the inbox lines that belong to `market`, and return the newly loaded raw rows."""
        records_df = deliveries.parse_records(lines_df, market)
        invalid_line_text = when(col("outcome") == deliveries.BAD, col("line_text"))
        appended_df = self.table(market).append(
            records_df.withColumn("line_text", invalid_line_text)
        )
        return _filter_by_outcome(appended_df, deliveries.LOADED).selectExpr(
            *market.raw_schema.names
        )

    def loaded_lines(
        self, market: Market, load_range: slice = slice(None)
    ) -> DataFrame:
        """Read the valid lines in `load_range` (default: all loads), with raw columns and source delivery and line."""
        return _filter_by_outcome(
            self.table(market).read(load_range), deliveries.LOADED
        )

    def loaded_files(self, market: Market) -> list[str]:
        """List the data files that contain the valid lines."""
        return [
            file
            for file in self.table(market).read().inputFiles()
            if f"/outcome={deliveries.LOADED}/" in file
        ]

    def set_aside(self) -> DataFrame:
        """Return the quarantined lines (invalid or from misnamed files) as received, each with a `reason`."""
        tables = [self.table(market) for market in MARKETS]
        quarantined_dfs = [
            _filter_by_outcome(table.read(), deliveries.BAD)
            for table in tables
            if table.exists()
        ]
        if self.misnamed.exists():
            quarantined_dfs.append(self.misnamed.read())
        if not quarantined_dfs:
            return self.warehouse.spark.createDataFrame([], _QUARANTINE_SCHEMA)
        return stack(df.selectExpr(*_QUARANTINE_SCHEMA.names) for df in quarantined_dfs)


def _filter_by_outcome(lines_df: DataFrame, outcome: str) -> DataFrame:
    return lines_df.filter(col("outcome") == outcome)
