"""File utilities for whichever file system Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, which resolves the same way throughout Spark."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def signature(self) -> list[int]:
        """Return the file count, total size and modification time for change detection, or [] if the path is missing."""
        if not self.exists():
            return []
        summary = self._files.getContentSummary(self._path)
        status = self._files.getFileStatus(self._path)
        return [
            summary.getFileCount(),
            summary.getLength(),
            status.getModificationTime(),
        ]

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or [] if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory that matches the glob `pattern`, or None."""
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(
                f"{self._path.toString()} was created by another writer"
            )

    def move_to(self, destination: "Location") -> None:
        """Move this directory to `destination`, which must not exist yet."""
        if destination.exists() or not self._files.rename(
            self._path, destination._path
        ):
            raise FileExistsError(f"{destination.qualified()} is in the way")

    def remove(self) -> None:
        """Delete this directory recursively. Only use on directories created by this process."""
        self._files.delete(self._path, True)


class TemporaryFolder(Location):
    """A new, uniquely named directory under `parent`, deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/airtally-work-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        self.remove()
        self._files.cancelDeleteOnExit(self._path)
