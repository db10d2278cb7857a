"""Write a corpus to binary token id files for training, and read them back.

A folder contains shards of consecutive documents and a Parquet `manifest` table that lists them in order:

    <shard>.ids     The documents' concatenated token ids: little-endian, 16 bits each if they fit, otherwise 32.
    <shard>.index   A header followed by two Elias-Fano sequences: the documents' token offsets, and their `doc_id`s
                    relative to the first. Together they take about two bytes per document.

Each task attempt writes to unique file names. The manifest is written last and lists only shards from attempts that
Spark accepted, so executor loss and speculative execution cannot corrupt the output. Workers access the folder
through `pyarrow.fs`.
"""

import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, expr

from airtally.llm import elias_fano
from airtally.llm.arrays import lengths_to_offsets, find_runs
from airtally.llm.corpus import end_phase, select_id_and_text
from airtally.llm.tokenizer import Encoder, broadcast_tokenizer, encoder_for
from airtally.llm.workers import split_at_offsets, ship_library, slice_batches
from airtally.operators.ranking import add_global_rank
from airtally.sources.location import Location

EOS_TOKEN_ID = 2
TOKENS_PER_SHARD = 1 << 28

# Magic bytes, bytes per token id, and the first `doc_id`.
_HEADER = struct.Struct("<4sBq")
_MAGIC_BYTES = b"TEF1"
_MANIFEST_SCHEMA = (
    "shard string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_DOCS_PER_SHARD = 1 << 20
_TOKENS_PER_READ = 1 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = EOS_TOKEN_ID,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, write shards in ascending `doc_id` order, and return the manifest.

    A shard is closed soon after it reaches `shard_tokens` tokens. `folder` must not already contain a manifest.

    Null text is treated as empty and encoded as just `end_id`. Rows with a null `doc_id` cannot be ordered and are
    dropped. Rows with the same `doc_id`, such as upsampled documents in a data mix, are all written, ordered by text.
    Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = Location(spark, folder).qualified()
    if Location(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    definition = broadcast_tokenizer(spark, tokenizer_file)
    ship_library(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches)
        for shard_idx, first in enumerate(slices):
            entry = _write_shard(
                folder,
                chain([first], slices),
                encoder_for(definition.value),
                end_id,
                shard_tokens,
            )
            yield pa.RecordBatch.from_pylist([entry | {"number": shard_idx}])

    sorted_docs = (
        select_id_and_text(docs)
        .dropna()
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards = end_phase(
        sorted_docs.mapInArrow(write_partition, f"{_MANIFEST_SCHEMA}, number long")
    )
    ranked_shards = add_global_rank(
        shards, [asc("first_doc_id"), asc("number")], end=col("n_tokens")
    )
    manifest = ranked_shards.withColumn("start", expr("end - n_tokens")).drop(
        "rank_no", "number", "end"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per `shard` with its `doc_id` range, size and global token offset `start`."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as `doc_id`, global token offset `start`, `n_tokens` and `ids` (little-endian 32-bit integers)."""
    folder = Location(spark, folder).qualified()
    ship_library(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from ShardReader(folder, entry["shard"]).batches(entry["start"])

    shards = read_manifest(spark, folder).select("shard", "start")
    n_partitions = min(shards.count(), 4 * spark.sparkContext.defaultParallelism)
    return shards.repartition(max(n_partitions, 1)).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class ShardReader:
    """Random-access reader for one shard's documents, for use in training. Only the index is held in memory."""

    def __init__(self, folder: str, name: str):
        self._files, self._path = _resolve_shard_path(folder, name)
        with self._files.open_input_stream(f"{self._path}.index") as file:
            index = memoryview(file.read())
        magic, id_bytes, self._first_doc_id = _HEADER.unpack_from(index)
        if magic != _MAGIC_BYTES:
            raise ValueError(f"{self._path}.index is no index of token ids")
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._bounds = elias_fano.EliasFano(index[_HEADER.size :])
        self._id_offsets = elias_fano.EliasFano(
            index[_HEADER.size + self._bounds.n_bytes :]
        )

    def __len__(self) -> int:
        return len(self._id_offsets)

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at zero-based position `number`."""
        return self._ids(*self._bounds.between(number, number + 2).tolist())

    def find(self, doc_id: int) -> int | None:
        """Return the position of the first document with this `doc_id`, or None if it is not in the shard."""
        offset = doc_id - self._first_doc_id
        position = bisect_left(self._id_offsets, offset)
        return (
            position
            if position < len(self) and self._id_offsets[position] == offset
            else None
        )

    def batches(self, shard_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents in the `read_tokens` schema, with token offsets starting at `shard_offset`."""
        offsets = self._bounds.between(0, len(self) + 1).astype(np.int64)
        doc_ids = (
            self._id_offsets.between(0, len(self)).view(np.int64) + self._first_doc_id
        )
        batch_starts, _ = find_runs(offsets[:-1] // _TOKENS_PER_READ)
        for start, stop in pairwise([*batch_starts, len(self)]):
            doc_offsets = offsets[start : stop + 1]
            ids = self._ids(int(doc_offsets[0]), int(doc_offsets[-1])).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": shard_offset + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": split_at_offsets(
                        ids.view(np.uint8), 4 * (doc_offsets - doc_offsets[0])
                    ).cast(pa.binary()),
                }
            )

    def _ids(self, start: int, end: int) -> np.ndarray:
        size = self._id_type.itemsize
        with self._files.open_input_file(f"{self._path}.ids") as file:
            return np.frombuffer(
                file.read_at((end - start) * size, start * size),
                self._id_type,
                end - start,
            )


def _write_shard(
    folder: str,
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
    limit: int,
) -> dict:
    """Write `batches` to a new shard until it is full, and return its manifest entry."""
    name = uuid.uuid4().hex
    fs, path = _resolve_shard_path(folder, name)
    fs.create_dir(path.rpartition("/")[0])
    id_type = np.dtype("<u2" if max(encoder.highest_id, end_id) < 1 << 16 else "<u4")
    doc_ids, lengths, n_docs, n_tokens = [], [], 0, 0
    with fs.open_output_stream(f"{path}.ids") as file:
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            file.write(np.insert(ids.astype(id_type), offsets[1:], end_id))
            doc_ids.append(batch["doc_id"].to_numpy().copy())
            lengths.append(np.diff(offsets) + 1)
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(ids) + len(batch)
            if n_tokens >= limit or n_docs >= _DOCS_PER_SHARD:
                break
    doc_ids = np.concatenate(doc_ids)
    first_id = int(doc_ids[0])
    last_id = int(doc_ids[-1])
    with fs.open_output_stream(f"{path}.index") as file:
        file.write(_HEADER.pack(_MAGIC_BYTES, id_type.itemsize, first_id))
        file.write(elias_fano.encode(lengths_to_offsets(np.concatenate(lengths))))
        file.write(elias_fano.encode((doc_ids - first_id).view(np.uint64)))
    return {
        "shard": name,
        "first_doc_id": first_id,
        "last_doc_id": last_id,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }


def _resolve_shard_path(folder: str, name: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return a shard's file system and its path without an extension, mapping Hadoop's `s3a` scheme to Arrow's `s3`."""
    uri = (
        f"file:{folder}"
        if folder.startswith("/")
        else folder.replace("s3a://", "s3://", 1)
    )
    return pyarrow.fs.FileSystem.from_uri(quote(f"{uri}/{name}", safe=":/@"))
