"""The output directory for jobs, with one subdirectory per layer."""

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from airtally.sources.extract import CsvExtract
from airtally.sources.location import Location
from airtally.sources.scratch import shared_folder
from airtally.sources.table import ServedTable, Table

CATALOG_PREFIX_SETTING = "spark.airtally.catalogPrefix"


@dataclass(frozen=True)
class Warehouse:
    """All stored tables, models and streaming checkpoints of one deployment.

    If `catalog_prefix` is set, each stored model is registered in the session catalog as `<prefix>_<layer>.<table>`.
    """

    spark: SparkSession
    root: str
    catalog_prefix: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse at `root` with catalog registration, or by default a new one in the shared directory."""
        root_path = (
            f"{shared_folder(spark)}/airtally-warehouse-{uuid.uuid4().hex}"
            if root is None
            else str(root)
        )
        warehouse = cls(spark, Location(spark, root_path).qualified())
        return warehouse if root is None else warehouse.in_catalog()

    def in_catalog(self) -> "Warehouse":
        """Return a copy that uses the catalog prefix from the session config (default: `airtally`)."""
        return replace(
            self, catalog_prefix=self.spark.conf.get(CATALOG_PREFIX_SETTING, "airtally")
        )

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def table(self, layer: str, name: str, *partition_by: str) -> Table:
        return Table(self.spark, self.path(layer, name), partition_by)

    def served(self, layer: str, name: str, *partition_by: str) -> ServedTable:
        return ServedTable(self.spark, self.path(layer, name), partition_by)

    def superseded_folders(self) -> list[str]:
        """List unreferenced data directories across all tables, for a retention policy to expire."""
        return [
            folder
            for layer in Location(self.spark, self.root).names()
            for name in Location(self.spark, f"{self.root}/{layer}").names()
            for folder in self.table(layer, name).superseded_folders()
        ]

    def dictionary(self, name: str) -> Table:
        """Return the dictionary snapshot taken when edits were last applied, for manual inspection."""
        return self.table("dictionaries", name)

    @property
    def edits(self) -> Table:
        """The latest edit for each dictionary key that the business team has edited."""
        return self.table("dictionaries", "deciding_edits")

    @property
    def extract(self) -> CsvExtract:
        """The CSV extract of the mart, read by the dashboard."""
        return CsvExtract(self.spark, self.path("extracts", "spots"))
