"""Shared context for jobs, reports and audits: an input directory and the warehouse populated by earlier jobs."""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airtally import models
from airtally.markets import MARKETS, Market, RawTables
from airtally.operators.joins import stack
from airtally.plans import edits, names
from airtally.plans.audit_files import AuditFile, FileRowCounts, count_rows_per_file
from airtally.plans.staging import FILES_PER_CYCLE
from airtally.schemas import CHANNEL_TABLE, DICTIONARIES
from airtally.sources import inputs
from airtally.sources.location import Location
from airtally.sources.raw_store import RawStore
from airtally.sources.table import ManifestMetadata
from airtally.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Workspace:
    """The current view of the inputs. The data directory is read-only, so changes are stored in the warehouse."""

    data_dir: str
    warehouse: Warehouse

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, target: str | None = None
    ) -> "Workspace":
        """Open a workspace with inputs in `data_dir` and the warehouse at `target`; see `Warehouse.open`.

        A warehouse that contains a mart may be passed alone as `data_dir`, since it records its input directory.
        """
        if target is None and (
            build_state := models.MART.built_from(Warehouse(spark, data_dir))
        ):
            data_dir, target = build_state["data_dir"], data_dir
        return cls(data_dir, Warehouse.open(spark, target))

    def raw(self, markets: Iterable[Market] = MARKETS) -> RawTables:
        """Union the data directory's raw rows with all deliveries loaded into the warehouse, per market."""
        return {
            market: stack(df for df, _ in self._raw_parts(market)) for market in markets
        }

    def recent_raw(
        self, markets: Iterable[Market] = MARKETS, files: int = FILES_PER_CYCLE
    ) -> RawTables:
        """Return `raw` rows covering at least each market's latest `files` audit files, pruning partitioned tables."""
        return {
            market: stack(
                (
                    df
                    if file_counts is None
                    else df.filter(
                        col("archivo_fuente").isin(*sorted(file_counts)[-files:])
                    )
                )
                for df, file_counts in self._raw_parts(market)
            )
            for market in markets
        }

    def audit_files(self) -> FileRowCounts:
        """Return all audit files in order, with their size in data files or rows. Scans only unpartitioned tables."""
        sizes, unpartitioned_dfs = Counter(), []
        for market in MARKETS:
            for df, file_counts in self._raw_parts(market):
                if file_counts is None:
                    unpartitioned_dfs.append(
                        df.select(lit(market.name).alias("mercado"), "archivo_fuente")
                    )
                else:
                    sizes.update(
                        {
                            AuditFile(market.name, file_id): size
                            for file_id, size in file_counts.items()
                        }
                    )
        if unpartitioned_dfs:
            sizes.update(count_rows_per_file(stack(unpartitioned_dfs)))
        return dict(sorted(sizes.items()))

    def dictionary(self, name: str) -> DataFrame:
        """Return one of the `dictionaries` by name."""
        if not self.warehouse.edits.exists():
            return inputs.read_dictionary(self.warehouse.spark, self.data_dir, name)
        dictionaries = self.dictionaries()
        return dictionaries.channels if name == CHANNEL_TABLE else dictionaries.brands

    def dictionaries(self) -> inputs.Dictionaries:
        """Read the data directory's current dictionaries and apply the edits stored in the warehouse."""
        base_dictionaries = inputs.read_dictionaries(
            self.warehouse.spark, self.data_dir
        )
        if not self.warehouse.edits.exists():
            return base_dictionaries
        entries_df = names.union_dictionaries(
            base_dictionaries.channels, base_dictionaries.brands
        )
        return edits.split_into_dictionaries(
            edits.overlay(entries_df, self.warehouse.edits.read())
        )

    def state(self) -> ManifestMetadata:
        """Return a fingerprint of the mart's inputs for change detection, without scanning any data."""
        spark = self.warehouse.spark
        store = RawStore(self.warehouse)
        raw_sigs = [
            Location(
                spark, inputs.table_path(self.data_dir, market.raw_table)
            ).signature()
            for market in MARKETS
        ]
        # Unlike raw data, a dictionary may be edited in place, so fingerprint each of its files.
        paths = [
            f"{self.data_dir}/{name}.{extension}"
            for name in DICTIONARIES
            for extension in ("parquet", "csv")
        ]
        folders = [path for path in paths if Location(spark, path).is_folder()]
        paths += [
            f"{folder}/{name}"
            for folder in folders
            for name in Location(spark, folder).names()
        ]
        return {
            "data_dir": Location(spark, self.data_dir).qualified(),
            "raw": [
                *raw_sigs,
                *(store.table(market).manifest().number for market in MARKETS),
            ],
            "names": [
                *(Location(spark, path).signature() for path in paths),
                self.warehouse.edits.manifest().number,
            ],
        }

    def has_current(self, *required_models: models.Model) -> bool:
        """Return whether all given models exist in the warehouse and were built from the current inputs."""
        first, *others = (model.built_from(self.warehouse) for model in required_models)
        return (
            first is not None
            and all(build_state == first for build_state in others)
            and first == self.state()
        )

    def _raw_parts(
        self, market: Market
    ) -> Iterator[tuple[DataFrame, Counter[str] | None]]:
        """Yield each source of a market's raw rows with its `inputs.count_files_per_partition` result."""
        input_df = inputs.read_raw(self.warehouse.spark, self.data_dir, [market])[
            market
        ]
        store = RawStore(self.warehouse)
        yield input_df, inputs.count_files_per_partition(input_df.inputFiles())
        if store.table(market).exists():
            loaded_df = store.loaded_lines(market).selectExpr(*market.raw_schema.names)
            yield loaded_df, inputs.count_files_per_partition(
                store.loaded_files(market)
            )
