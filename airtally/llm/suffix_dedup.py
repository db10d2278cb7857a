"""Exact substring deduplication: remove every long byte string that already occurs in an earlier document.

`prefix_free` parses the corpus into phrases, and the job then runs in three phases:

1. Count trigger hashes to find those that occur in multiple documents. Only suffixes at these triggers can be
   duplicates, so only the excerpts around them are passed downstream.
2. Shuffle the excerpts' phrases by closing trigger, then sort and compare each trigger's suffixes. Hashes are only used
   for partitioning; comparisons use the actual bytes, so the result is exact.
3. Merge the duplicates into spans and remove them from the texts.

A trigger that occurs in many documents, or many times in one, is a hot key (the `crowded` field). To limit skew, each
slice of the corpus is first deduplicated locally and emits a string only for the first document that contains it. A hot
trigger's strings are then partitioned individually and compared only once each. Further occurrences in the same
document become back-references (the `echo` field), which are removed only if the first occurrence is.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from airtally.llm.arrays import lengths_to_offsets, run_start_mask, find_runs, mix64
from airtally.llm.buckets import PACKED_SCHEMA, map_buckets, pack
from airtally.llm.corpus import end_phase, select_id_and_text, deduplicate_by_doc_id
from airtally.llm.prefix_free import ParseResult, PrefixFreeParser, compute_fingerprints
from airtally.llm.spans import remove_spans
from airtally.llm.workers import map_texts, split_at_offsets, flatten_texts

MATCH_BYTES = 50
BUCKET_BYTES = 12 * 1024 * 1024

_SLICE_HOT_KEY_THRESHOLD = 8
_CORPUS_HOT_KEY_THRESHOLD = 2048
_SLICE_OCCURRENCE_THRESHOLD = 256
# A phrase record takes more memory than a trigger occurrence, so phrases are spread over more buckets.
_SORT_BUCKETS_PER_COUNT_BUCKET = 4
_PHRASES_PER_BATCH = 1 << 17
# Larger slices send more records to each bucket, which improves compression.
_SLICE_BYTES = 3 * 1024 * 1024
_OCCURRENCE_DTYPE = np.dtype([("key", "<i8"), ("doc_id", "<i8"), ("crowded", "?")])
_SHARED_KEY_DTYPE = np.dtype([("key", "<i8"), ("doc_id", "<i8")])
_RANGE_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("length", "<i4"), ("echo", "<i4")]
)


def remove_repeated_strings(
    docs: DataFrame, match_bytes: int = MATCH_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove duplicate substrings and return `doc_id`, UTF-8 input `n_bytes`, removed byte `spans` and `kept` bytes.

    A byte is removed if it lies in a substring of `match_bytes` bytes that also occurs in a document with a smaller id.
    Matches are computed on the original input, never cross documents, and may start or end mid-character. Substrings
    repeated only within one document are kept. `bucket_bytes` is the amount of text whose triggers a task processes at
    a time.

    Null text is treated as empty. Ids are handled as in `deduplicate_by_doc_id`, other columns are ignored, and empty
    input returns no rows.
    """
    texts = select_id_and_text(deduplicate_by_doc_id(docs))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    job = _SuffixDedupJob(
        PrefixFreeParser(match_bytes),
        max(math.ceil(n_bytes / bucket_bytes), n_partitions),
    )

    occurrences = map_texts(texts, job.sight_triggers, PACKED_SCHEMA, _SLICE_BYTES)
    shared_keys = map_buckets(
        occurrences, _OCCURRENCE_DTYPE, job.find_shared_triggers, PACKED_SCHEMA
    )
    shared_keys = map_buckets(
        shared_keys,
        _SHARED_KEY_DTYPE,
        _group_keys_by_document,
        "doc_id long, keys array<long>",
    )
    schema = "doc_id long, start long, text binary, crowded array<long>"
    excerpts = end_phase(
        map_texts(texts.join(shared_keys, "doc_id"), job.cut_excerpts, schema)
    )

    phrases = map_texts(excerpts, job.route_phrases, PACKED_SCHEMA, _SLICE_BYTES)
    duplicates = map_buckets(
        phrases, job.phrase_record, job.find_repeats, PACKED_SCHEMA
    )
    spans = map_buckets(
        duplicates,
        _RANGE_DTYPE,
        _group_spans_by_document,
        "doc_id long, spans array<struct<start: int, end: int>>",
    )
    return remove_spans(texts, end_phase(spans))


@dataclass(frozen=True)
class _SuffixDedupJob:
    """Executor-side steps. A trigger key has its count bucket in the high bits and an even hash in the low 32 bits."""

    parser: PrefixFreeParser
    buckets: int

    @property
    def phrase_record(self) -> np.dtype:
        """The dtype of a phrase occurrence, with bitmasks of unresolved (`open`) and duplicate (`repeated`) suffixes.

        A nonzero `echo` is a back-reference: the record's single suffix is a duplicate only if the identical suffix
        that many bytes earlier is.
        """
        fields = [
            ("doc_id", "<i8"),
            ("trigger", "<i4"),
            ("open", "<u4"),
            ("repeated", "<u4"),
            ("echo", "<i4"),
        ]
        return np.dtype([*fields, ("context", "u1", self.parser.context)])

    def sight_triggers(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Emit one record per trigger and document. For a hot key, all but one record are bucketed by `doc_id`."""
        parsed, keys = self._parse(*flatten_texts(batch["text"]))
        order = np.argsort(keys, kind="stable")
        _, n_occurrences = find_runs(keys[order])
        order = order[run_start_mask(keys[order], parsed.texts[order])]
        keys = keys[order]
        doc_ids = batch["doc_id"].to_numpy()[parsed.texts[order]]
        _, n_docs = find_runs(keys)
        is_hot = np.repeat(
            (n_docs > _SLICE_HOT_KEY_THRESHOLD)
            | (n_occurrences > _SLICE_OCCURRENCE_THRESHOLD),
            n_docs,
        )
        buckets = keys >> 32
        needs_salting = is_hot & ~run_start_mask(keys)
        buckets[needs_salting] = _hash_to_buckets(doc_ids[needs_salting], self.buckets)
        yield pack(
            np.rec.fromarrays([keys, doc_ids, is_hot], _OCCURRENCE_DTYPE), buckets
        )

    def find_shared_triggers(self, occurrences: np.ndarray) -> pa.RecordBatch:
        """Return each document's shared or hot trigger keys, with the low bit set on hot keys."""
        order = np.argsort(occurrences["key"])
        keys = occurrences["key"][order]
        run_starts, counts = find_runs(keys)
        is_hot = np.logical_or.reduceat(occurrences["crowded"][order], run_starts) | (
            counts > _CORPUS_HOT_KEY_THRESHOLD
        )
        is_shared = np.repeat(is_hot | (counts > 1), counts)
        keys = (keys + np.repeat(is_hot, counts))[is_shared]
        doc_ids = occurrences["doc_id"][order[is_shared]]
        return pack(
            np.rec.fromarrays([keys, doc_ids], _SHARED_KEY_DTYPE),
            _hash_to_buckets(doc_ids, self.buckets),
        )

    def cut_excerpts(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Extract the excerpts covering every match at the documents' shared `keys`, each with its hot keys."""
        data, offsets = flatten_texts(batch["text"])
        parsed, keys = self._parse(data, offsets)
        shared_keys = np.sort(batch["keys"].flatten().to_numpy())
        shared_keys = shared_keys[
            np.searchsorted(shared_keys, keys).clip(max=len(shared_keys) - 1)
        ]
        is_shared = shared_keys >> 1 == keys >> 1
        text_idx = parsed.texts[is_shared]
        hot_idx = np.flatnonzero(shared_keys[is_shared] & 1)
        starts, ends = (
            parsed.triggers[is_shared] + delta
            for delta in self.parser.extent(parsed.suffixes[is_shared])
        )
        first_idx, last_idx = _find_overlapping_runs(text_idx, starts, ends)
        excerpts_and_gaps = split_at_offsets(
            data, np.column_stack([starts[first_idx], ends[last_idx]]).ravel()
        )
        hot_key_offsets = np.searchsorted(
            hot_idx, np.append(first_idx, len(text_idx))
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx[first_idx]),
                "start": starts[first_idx] - offsets[text_idx[first_idx]],
                "text": excerpts_and_gaps[::2].cast(pa.binary()),
                "crowded": pa.ListArray.from_arrays(
                    hot_key_offsets, keys[is_shared][hot_idx]
                ),
            }
        )

    def route_phrases(self, excerpts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Parse `excerpts` into phrases, flag duplicates within the batch, and assign the phrases to buckets."""
        data, offsets = flatten_texts(excerpts["text"])
        parsed, keys = self._parse(data, offsets)
        keys += np.isin(keys, excerpts["crowded"].flatten().to_numpy())
        doc_shifts = excerpts["start"].to_numpy() - offsets[:-1]
        for start in range(0, len(keys), _PHRASES_PER_BATCH):
            chunk = slice(start, start + _PHRASES_PER_BATCH)
            text_idx = parsed.texts[chunk]
            triggers = parsed.triggers[chunk]
            suffixes = parsed.suffixes[chunk]
            doc_ids = excerpts["doc_id"].to_numpy()[text_idx]
            contexts = self.parser.contexts(data, triggers, suffixes)
            repeated = self.parser.repeated(contexts, suffixes, doc_ids)
            backrefs = np.zeros_like(triggers)
            columns = [
                doc_ids,
                triggers + doc_shifts[text_idx],
                suffixes & ~repeated,
                repeated,
                backrefs,
                contexts,
            ]
            records, shuffle_keys = zip(
                *self._routes(
                    np.rec.fromarrays(columns, self.phrase_record), keys[chunk]
                )
            )
            buckets = _hash_to_buckets(
                np.concatenate(shuffle_keys),
                _SORT_BUCKETS_PER_COUNT_BUCKET * self.buckets,
            )
            yield pack(np.concatenate(records), buckets)

    def find_repeats(self, phrases: np.ndarray) -> pa.RecordBatch:
        """Return the byte ranges covered by matches at the phrases' duplicate suffixes, bucketed by `doc_id`."""
        suffixes = self.parser.repeated(
            phrases["context"], phrases["open"].copy(), phrases["doc_id"].copy()
        )
        suffixes |= phrases["repeated"]
        has_match = suffixes > 0
        start, end = (
            phrases["trigger"][has_match] + delta
            for delta in self.parser.extent(suffixes[has_match])
        )
        doc_ids = phrases["doc_id"][has_match]
        backrefs = phrases["echo"][has_match]
        return pack(
            np.rec.fromarrays([doc_ids, start, end - start, backrefs], _RANGE_DTYPE),
            _hash_to_buckets(doc_ids, self.buckets),
        )

    def _parse(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[ParseResult, np.ndarray]:
        parsed = self.parser.parse(data, offsets)
        hashes = compute_fingerprints(data, parsed.triggers, self.parser.width)
        return parsed, (hashes % np.uint64(self.buckets << 32)).view(np.int64) & ~1

    def _routes(
        self, phrases: np.ndarray, keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield records and shuffle keys for `phrases`. Records that must be compared share a shuffle key."""
        yield _build_passthrough_records(phrases[phrases["repeated"] > 0])
        phrases["repeated"] = 0
        is_cold = (keys & 1 == 0) & (phrases["open"] > 0)
        yield phrases[is_cold], keys[is_cold]
        hot_phrases = phrases[(keys & 1 == 1) & (phrases["open"] > 0)]
        for lookback in range(self.parser.reach):
            yield from self._string_routes(
                hot_phrases[hot_phrases["open"] >> lookback & 1 == 1], lookback
            )

    def _string_routes(
        self, phrases: np.ndarray, lookback: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield records and shuffle keys for the individual strings starting `lookback` bytes before each trigger."""
        start = self.parser.reach - 1 - lookback
        match_bytes = self.parser.match
        strings = phrases["context"][:, start : start + match_bytes].ravel()
        shuffle_keys = compute_fingerprints(
            strings, np.arange(len(phrases)) * match_bytes, match_bytes
        ).view(np.int64)
        order = np.lexsort((phrases["trigger"], shuffle_keys))
        run_starts, counts = find_runs(
            phrases["doc_id"][order], strings.view(f"S{match_bytes}")[order]
        )
        triggers = phrases["trigger"][order]
        phrases["echo"][order] = triggers - np.repeat(triggers[run_starts], counts)
        is_original = phrases["echo"] == 0
        originals = phrases[is_original]
        backrefs = phrases[~is_original]
        originals["open"] = backrefs["repeated"] = 1 << lookback
        yield originals, shuffle_keys[is_original]
        yield _build_passthrough_records(backrefs)


def _build_passthrough_records(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return records and shuffle keys for `phrases` that need no comparison, with their context bytes zeroed."""
    phrases["open"], phrases["context"] = 0, 0
    return phrases, phrases["doc_id"] + phrases["trigger"] // _PHRASES_PER_BATCH


def _group_keys_by_document(shared: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(shared["doc_id"])
    return _collect_by_document(
        shared["doc_id"][order], "keys", pa.array(shared["key"][order])
    )


def _group_spans_by_document(ranges: np.ndarray) -> pa.RecordBatch:
    order = np.lexsort((ranges["start"], ranges["doc_id"]))
    order = order[
        _is_confirmed_repeat(
            *(ranges[name][order] for name in ("doc_id", "start", "echo"))
        )
    ]
    doc_ids = ranges["doc_id"][order]
    starts = ranges["start"][order]
    # Ranges from the same phrase can be nested, so replace each end with the running maximum within its document.
    doc_offsets = np.cumsum(run_start_mask(doc_ids)) << 32
    ends = (
        np.maximum.accumulate(doc_offsets + starts + ranges["length"][order])
        - doc_offsets
    ).astype(np.int32)
    first_idx, last_idx = _find_overlapping_runs(doc_ids, starts, ends)
    spans = pa.StructArray.from_arrays(
        [starts[first_idx], ends[last_idx]], ["start", "end"]
    )
    return _collect_by_document(doc_ids[first_idx], "spans", spans)


def _is_confirmed_repeat(
    doc_ids: np.ndarray, starts: np.ndarray, backrefs: np.ndarray
) -> np.ndarray:
    """Flag ranges that are duplicates or back-references to one. Input must be sorted by document and start."""
    positions = (np.cumsum(run_start_mask(doc_ids)) << 32) + starts
    confirmed = backrefs == 0
    duplicates = positions[confirmed]
    targets = (positions - backrefs)[~confirmed]
    confirmed[~confirmed] = np.searchsorted(duplicates, targets) < np.searchsorted(
        duplicates, targets, side="right"
    )
    return confirmed


def _find_overlapping_runs(
    text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of overlapping or adjacent ranges.

    Both `starts` and `ends` must be ascending within each text.
    """
    is_run_start = run_start_mask(text_ids) | (starts > np.roll(ends, 1))
    return np.flatnonzero(is_run_start), np.flatnonzero(np.roll(is_run_start, -1))


def _collect_by_document(
    doc_ids: np.ndarray, column_name: str, values: pa.Array
) -> pa.RecordBatch:
    run_starts, counts = find_runs(doc_ids)
    lists = pa.ListArray.from_arrays(
        lengths_to_offsets(counts).astype(np.int32), values
    )
    return pa.record_batch({"doc_id": doc_ids[run_starts], column_name: lists})


def _hash_to_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return mix64(keys.view(np.uint64)) % np.uint64(n_buckets)
