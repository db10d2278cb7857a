"""Shuffle large numbers of small records by packing each batch into one compressed row per bucket."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from airtally.llm.arrays import find_runs

PACKED_SCHEMA = "bucket int, records binary"


def pack(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Group structured `records` by their `bucket_ids` and compress each group into one `PACKED_SCHEMA` row."""
    order = np.argsort(bucket_ids, kind="stable")
    starts, lengths = find_runs(bucket_ids[order])
    record_bytes = (
        records.view(np.uint8)
        .reshape(len(records), records.itemsize)
        .take(order, axis=0)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    # Transpose so that bytes that rarely vary between records are contiguous and compress better.
    payloads = [
        compress(record_bytes[start : start + length].T.tobytes())
        for start, length in zip(starts, lengths)
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int32),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def unpack(packed: pa.Table | pa.RecordBatch, record_dtype: np.dtype) -> np.ndarray:
    """Decompress one or more rows produced by `pack` into a structured array of records."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [
        np.frombuffer(decompress(chunk), np.uint8)
        for chunk in packed["records"].to_pylist()
    ]
    record_bytes = np.concatenate(
        [chunk.reshape(record_dtype.itemsize, -1).T for chunk in chunks]
    )
    return np.ascontiguousarray(record_bytes).view(record_dtype).ravel()


def map_buckets(
    packed: DataFrame,
    record_dtype: np.dtype,
    func: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to the records of each bucket. Record order is not guaranteed."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches([func(unpack(bucket, record_dtype))])

    # Assign buckets round-robin to avoid skew: hashing would give some partitions several times as many as others.
    num_partitions = int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        packed.repartitionById(num_partitions, packed["bucket"])
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )
