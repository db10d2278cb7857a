"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old data before the new data is complete, so a mid-write failure loses both, and a
table cannot be rebuilt from itself. Here every write goes to a new directory, and a small manifest, written
last, lists the directories that make up the table:

    <table>/write=00000002-1f0c9a7e/fecha_emision=2025-03-04/part-....parquet
    <table>/_manifests/00000002.json

Readers never see a partial write. A table supports only one writer at a time.

A process deletes the directories it wrote once neither of the last two versions references them. It never deletes
those written by another run, but `superseded_folders` lists them.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally.sources.location import Location
from airtally.sources.scratch import COMPACT_CODEC

ManifestMetadata = dict[str, Any]

# Data directories written by this process and not yet deleted, keyed by table path.
_written_here: defaultdict[str, set[str]] = defaultdict(set)


@dataclass(frozen=True)
class Manifest:
    """One table version: its schema, its data directories by label, and job-specific metadata."""

    number: int = 0
    schema: dict[str, Any] | None = None
    folders: dict[str, str] = field(default_factory=dict)
    notes: ManifestMetadata = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A versioned table at `path`, which need not exist yet."""

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()

    def manifest(self) -> Manifest:
        """Return the latest manifest, or an empty one before the first write."""
        manifest_dir = f"{self._home}/_manifests"
        latest_file = Location(self.spark, manifest_dir).last_name("*.json")
        if latest_file is None:
            return Manifest()
        return Manifest(
            **json.loads(
                Location(self.spark, f"{manifest_dir}/{latest_file}").read_text()
            )
        )

    def exists(self) -> bool:
        return self.manifest().number > 0

    def folders(self) -> list[str]:
        """List the current data directories, for tools that read the files directly."""
        return [self._place_of(folder) for folder in self.manifest().folders.values()]

    def superseded_folders(self) -> list[str]:
        """List unreferenced data directories from earlier versions, for a retention policy to expire."""
        current = self.manifest()
        referenced = {folder.split("/")[0] for folder in current.folders.values()}
        pending = f"write={current.number + 1:08d}"
        written = [
            name
            for name in Location(self.spark, self._home).names()
            if name.startswith("write=")
        ]
        return [
            f"{self._home}/{name}"
            for name in written
            if name not in referenced and not name.startswith(pending)
        ]

    def read(self, append_range: slice = slice(None)) -> DataFrame:
        """Read the current version, optionally limited to the appends in `append_range`, indexed in write order."""
        current = self.manifest()
        if current.schema is None:
            raise FileNotFoundError(
                f"Nothing has been published at {self.path}; run the job that writes it"
            )
        schema = StructType.fromJson(current.schema)
        paths = [self._place_of(folder) for folder in current.folders.values()][
            append_range
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self._read_files(paths, schema)

    def replace(
        self, df: DataFrame, notes: ManifestMetadata | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and return the stored result."""
        current = self.manifest()
        self._publish(current, df, {"all": self._write(current, df)}, notes)
        return self.read()

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        notes: ManifestMetadata | None = None,
    ) -> DataFrame:
        """Append `df` and return the newly stored rows. Reusing a label replaces the earlier append with that label."""
        current = self.manifest()
        folder = self._write(current, df)
        self._publish(current, df, {**current.folders, label or folder: folder}, notes)
        return self._read_files([self._place_of(folder)], df.schema.toNullable())

    def replace_partitions(
        self,
        df: DataFrame,
        cleared: Iterable[Sequence[str]] = (),
        notes: ManifestMetadata | None = None,
    ) -> None:
        """Overwrite the partitions present in `df` without rewriting the others (dynamic partition overwrite).

        `cleared` lists the values of partitions whose existing rows must be dropped even if `df` has no rows for them.
        """
        current = self.manifest()
        written = {(): self._write(current, df)}
        for column in self.partition_by:
            written = {
                (*values, unquote(name.removeprefix(f"{column}="))): f"{folder}/{name}"
                for values, folder in written.items()
                for name in Location(self.spark, self._place_of(folder)).names()
                if name.startswith(f"{column}=")
            }
        cleared_labels = {"/".join(values) for values in cleared}
        retained = {
            label: folder
            for label, folder in current.folders.items()
            if label not in cleared_labels
        }
        self._publish(
            current,
            df,
            retained | {"/".join(values): path for values, path in written.items()},
            notes,
        )

    @property
    def _home(self) -> str:
        return self.path

    def _place_of(self, folder: str) -> str:
        return f"{self._home}/{folder}"

    def _read_files(self, paths: list[str], schema: StructType) -> DataFrame:
        # Reapply the schema: a scan puts partition columns (including `write`) last and drops their descriptions.
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .to(schema)
        )

    def _write_files(self, df: DataFrame, path: str) -> None:
        df.write.parquet(
            path, partitionBy=list(self.partition_by) or None, compression=COMPACT_CODEC
        )

    def _write(self, current: Manifest, df: DataFrame) -> str:
        folder = f"write={current.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        self._write_files(df, f"{self._home}/{folder}")
        return folder

    def _publish(
        self,
        current: Manifest,
        df: DataFrame,
        folders: dict[str, str],
        notes: ManifestMetadata | None,
    ) -> None:
        schema = df.schema.toNullable().jsonValue()
        self._commit(
            Manifest(current.number + 1, schema, folders, current.notes | (notes or {}))
        )
        old_dirs = set(current.folders.values())
        new_dirs = set(folders.values())
        owned_dirs = _written_here[self.path]
        owned_dirs |= new_dirs - old_dirs
        for folder in owned_dirs - old_dirs - new_dirs:
            Location(self.spark, f"{self._home}/{folder}").remove()
            owned_dirs.remove(folder)

    def _commit(self, manifest: Manifest) -> None:
        manifest_file = Location(
            self.spark, f"{self._home}/_manifests/{manifest.number:08d}.json"
        )
        manifest_file.create(json.dumps(asdict(manifest)).encode())


class ServedTable(Table):
    """A table for readers without manifest support: `path` contains only the current data files.

    Only full overwrites are supported. Writes and manifests go to `<path>.history`, and a committed write is then
    swapped with the previous one. If the swap is interrupted, `read` still finds the data and the next write finishes it.
    """

    @property
    def _home(self) -> str:
        return f"{self.path}.history"

    def _place_of(self, folder: str) -> str:
        staged_path = super()._place_of(folder)
        return staged_path if Location(self.spark, staged_path).exists() else self.path

    def _read_files(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths).to(schema)

    def _publish(
        self,
        current: Manifest,
        df: DataFrame,
        folders: dict[str, str],
        notes: ManifestMetadata | None,
    ) -> None:
        if not current.folders and Location(self.spark, self.path).exists():
            raise FileExistsError(
                f"{self.path} holds files that this table didn't publish"
            )
        self._serve(current)
        super()._publish(
            current,
            df,
            folders,
            {**(notes or {}), "replaces": current.folders.get("all")},
        )
        self._serve(self.manifest())

    def _serve(self, manifest: Manifest) -> None:
        served_dir = Location(self.spark, self.path)
        for folder in manifest.folders.values():
            staged_dir = Location(self.spark, f"{self._home}/{folder}")
            if staged_dir.exists():
                if served_dir.exists():
                    served_dir.move_to(
                        Location(
                            self.spark, f"{self._home}/{manifest.notes['replaces']}"
                        )
                    )
                staged_dir.move_to(served_dir)
