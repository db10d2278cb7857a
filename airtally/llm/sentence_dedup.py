"""Sentence-level deduplication of repeated passages across a corpus.

Every sentence starts one span of consecutive sentences and ends one. Span hashes are compared across the whole corpus,
and a sentence is removed if any span covering it occurred earlier, either in a document with a smaller `doc_id` or
earlier in the same document. The first occurrence of a passage is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from airtally.llm.arrays import run_start_mask
from airtally.llm.corpus import end_phase, select_id_and_text, deduplicate_by_doc_id
from airtally.llm.spans import remove_spans, merge_ranges
from airtally.llm.words import Words
from airtally.llm.workers import map_texts

_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")


@dataclass(frozen=True)
class SpanRule:
    """Thresholds for grouping consecutive sentences into spans.

    A span is the shortest run with at least `sentences` sentences and `min_words` words, or at least `enough_words`
    words. `min_words` excludes runs of very short sentences, which repeat by chance. `enough_words` allows a passage
    of one or two long sentences to form a span.

    Sentences longer than `max_sentence_words` are split into chunks that are treated as sentences. A chunk starts at
    the word with the minimum hash in each sliding window of `piece_words` words, so a passage is split the same way
    wherever it appears. With the defaults, any 51 words without a sentence boundary contain a complete span that is
    independent of the surrounding text.
    """

    sentences: int = 3
    min_words: int = 16
    enough_words: int = 24
    max_sentence_words: int = 50
    piece_words: int = 8


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove duplicate passages and return `doc_id`, the remaining `text`, input `n_bytes` and removed byte `spans`.

    A sentence ends at a line feed, or at a word ending in `.`, `!` or `?` with an optional closing quote or bracket.
    Sentences are removed along with their trailing whitespace. Spans are compared by a 128-bit hash of their words.

    Null text is treated as empty. Ids are handled as in `deduplicate_by_doc_id`, other columns are ignored, and empty
    input returns no rows. Texts shorter than one span are left unchanged.
    """
    texts = select_id_and_text(deduplicate_by_doc_id(docs))
    schema = "doc_id long, start int, end int, hash_high long, hash_low long, repeated boolean"
    spans = map_texts(texts, partial(_hash_spans, rule), schema)
    # Each batch leaves one occurrence of each span unresolved. The known duplicates are salted to avoid hot keys.
    hash_window = Window.partitionBy(
        "hash_high", "hash_low", when(col("repeated"), col("doc_id"))
    )
    duplicates = spans.withColumn("first", F.min("doc_id").over(hash_window)).filter(
        "repeated OR doc_id > first"
    )
    deduplicated = remove_spans(texts, end_phase(merge_ranges(duplicates)))
    return deduplicated.selectExpr("doc_id", "string(kept) AS text", "n_bytes", "spans")


def _hash_spans(rule: SpanRule, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each span's byte range and hash, flagging duplicates within the batch as `repeated`."""
    words = Words.of(batch["text"])
    starts, stops = _find_spans(words, rule)
    word_hashes = memoryview(words.hashes)
    digests = b"".join(
        xxhash.xxh3_128_digest(word_hashes[i:j])
        for i, j in zip(starts.tolist(), stops.tolist())
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    text_idx = words.owners[starts]
    doc_ids = batch["doc_id"].to_numpy()[text_idx]
    text_starts = words.text_bounds[text_idx]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[stops], words.text_bounds[text_idx + 1]
    )
    order = np.lexsort((doc_ids, high))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~run_start_mask(high[order], low[order])
    yield pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": (words.starts[starts] - text_starts).astype(np.int32),
            "end": (byte_ends - text_starts).astype(np.int32),
            "hash_high": high,
            "hash_low": low,
            "repeated": is_duplicate,
        }
    )


def _find_spans(words: Words, rule: SpanRule) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word index of each span, sorted by start."""
    bounds = _split_long_sentences(words, _find_sentence_bounds(words), rule)
    start_idx = np.arange(len(bounds) - 1)
    default_end_idx = np.maximum(
        start_idx + rule.sentences,
        np.searchsorted(bounds, bounds[:-1] + rule.min_words),
    )
    end_idx = np.minimum(
        default_end_idx, np.searchsorted(bounds, bounds[:-1] + rule.enough_words)
    )
    # Span ends can skip a short sentence. Add a span ending there, or it would remain when its passage is removed.
    skipped = np.flatnonzero(
        np.bincount(end_idx, minlength=len(bounds))[: len(bounds)] == 0
    )
    start_idx = np.append(start_idx, np.searchsorted(end_idx, skipped) - 1)
    end_idx = np.append(end_idx, skipped)
    order = np.argsort(start_idx, kind="stable")
    order = order[(start_idx[order] >= 0) & (end_idx[order] < len(bounds))]
    starts = bounds[start_idx[order]]
    stops = bounds[end_idx[order]]
    within_document = stops <= words.bounds[words.owners[starts] + 1]
    return starts[within_document], stops[within_document]


def _split_long_sentences(
    words: Words, bounds: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Extend the sentence `bounds` with content-defined chunk boundaries for sentences over the length limit."""
    lengths = np.diff(bounds)
    too_long = lengths > rule.max_sentence_words
    word_idx = np.flatnonzero(np.repeat(too_long, lengths))
    window_starts = word_idx[
        word_idx + rule.piece_words
        <= np.repeat(bounds[1:][too_long], lengths[too_long])
    ]
    windows = words.hashes[window_starts[:, None] + np.arange(rule.piece_words)]
    return np.union1d(bounds, window_starts + windows.argmin(axis=1))


def _find_sentence_bounds(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last = words.data[words.ends - 1]
    before_last = words.data[np.maximum(words.ends - 2, words.starts)]
    is_start = np.zeros(len(words.starts) + 1, bool)
    is_start[1:] = np.isin(
        np.where(np.isin(last, _CLOSING_PUNCTUATION), before_last, last),
        _SENTENCE_TERMINATORS,
    )
    is_start[np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))] = (
        True
    )
    is_start[words.bounds] = True
    return np.flatnonzero(is_start)
