"""Helpers for running vectorized text processing on Spark's Python workers in size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import airtally
from airtally.sources.location import Location, TemporaryFolder
from airtally.sources.scratch import shared_folder

SLICE_BYTES = 1024 * 1024

_ARCHIVE = "airtally-workers.zip"


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flat-map `func` over the Arrow batches of `df`, split by `slice_batches`. Requires a non-null `text` column."""
    ship_library(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            yield from func(batch)

    return df.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose `text` exceeds `slice_bytes` by at most one document."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // slice_bytes
        )
        boundaries = np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-2))
        for start, stop in pairwise(boundaries.tolist()):
            yield batch.slice(start, stop - start)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets that delimit each text."""
    _, offsets_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into a binary array without copying it. The inverse of `flatten_texts`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@lru_cache(maxsize=8)
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the workers, unless it was loaded from an archive submitted with the job."""
    package_dir = Path(airtally.__file__).parent
    if not package_dir.is_dir() or any(
        file.endswith(_ARCHIVE) for file in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    file = Location(
        spark, f"{TemporaryFolder(spark, shared_folder(spark)).path}/{_ARCHIVE}"
    )
    file.create(buffer.getvalue())
    spark.sparkContext.addPyFile(file.qualified())
