"""Detect benchmark contamination in training documents and remove the affected passages or documents.

The benchmark's word windows (n-grams) are broadcast as a hash set. Every document window is probed against it during
the scan, and each hash match is verified by comparing the words. Only matches are shuffled. The implementation uses
only built-in Spark functions.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from airtally.llm.corpus import (
    end_phase,
    select_id_and_text,
    deduplicate_by_doc_id,
    sanitize_text,
)
from airtally.operators.joins import stack

WINDOW_WORDS = 13
# A document is contaminated if at least 1/N of its words are matched.
CONTAMINATION_THRESHOLD_DENOMINATOR = 20
MAX_BROADCAST_BYTES = 128 * 1024 * 1024

# Non-alphanumeric ASCII characters. Everything else is part of a word.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_CHUNK_WORDS = 256
_BYTES_PER_ELEMENT = 24


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words`, `item_ids` and a `contaminated` flag for each document.

    Words are compared after lowercasing A-Z. Each benchmark item (`item_id`, `text`) is split into sliding windows of
    `window_words` words; a shorter item forms one window. `hit_words` holds the sorted, zero-based positions of the
    words in any matching window. `item_ids` holds the ids of the matching items as sorted, distinct strings.

    Null text has no words and never matches; a null `item_id` is treated as an empty string. Duplicate items count
    once, and an empty benchmark matches nothing. Documents are deduplicated with `deduplicate_by_doc_id`, and other
    columns are ignored. If the benchmark windows exceed `max_broadcast_bytes`, they are matched in multiple scans.
    """
    return _compute_contamination(
        deduplicate_by_doc_id(docs), benchmark, window_words, max_broadcast_bytes
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents that `find_contamination` flags as contaminated, leaving all columns unchanged."""
    docs = deduplicate_by_doc_id(docs)
    contamination = _compute_contamination(
        docs, benchmark, window_words, MAX_BROADCAST_BYTES
    )
    contaminated_ids = end_phase(contamination.filter("contaminated").select("doc_id"))
    return docs.join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


def remove_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove each word matched by `find_contamination`, and its trailing separators, from every document.

    Text without matches (including null) and all other columns are unchanged.
    """
    docs = deduplicate_by_doc_id(docs)
    contamination = _compute_contamination(
        docs, benchmark, window_words, MAX_BROADCAST_BYTES
    )
    matches = end_phase(
        contamination.filter("size(hit_words) > 0").select("doc_id", "hit_words")
    )
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        matches, "doc_id", "left"
    )
    text = when(col("hit_words").isNotNull(), sanitize_text("row.text"))
    joined = joined.withColumns(
        {
            "lead": regexp_extract(text, f"^[{_SEPARATORS}]*", 0),
            "pieces": regexp_extract_all(
                text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
            ),
        }
    )
    remaining_text = expr(
        "array_join(transform(array_except(sequence(0, size(pieces) - 1), hit_words), i -> pieces[i]), '')"
    )
    cleaned_row = col("row").withField(
        "text", coalesce(concat("lead", remaining_text), "row.text")
    )
    return joined.select(cleaned_row.alias("row")).select("row.*")


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_broadcast_bytes: int
) -> DataFrame:
    windows = end_phase(_build_benchmark_windows(benchmark, window_words))
    elements = concat("window", "items")
    size_estimate = windows.agg(
        F.sum(
            octet_length(array_join(elements, ""))
            + _BYTES_PER_ELEMENT * (size(elements) + 2)
        )
    )
    num_scans = math.ceil((size_estimate.first()[0] or 1) / max_broadcast_bytes)
    word_positions = _explode_word_positions(select_id_and_text(docs), window_words)
    matches_per_scan = [
        _match_windows(
            word_positions, windows.filter(pmod("hash", lit(num_scans)) == scan)
        )
        for scan in range(num_scans)
    ]
    matches = (
        matches_per_scan[0]
        if num_scans == 1
        else stack(map(end_phase, matches_per_scan))
    )
    matches_per_doc = matches.groupBy("doc_id", "n_words").agg(
        expr("sort_array(array_distinct(flatten(collect_list(covered)))) AS hit_words"),
        expr("sort_array(array_distinct(flatten(collect_set(items)))) AS item_ids"),
    )
    num_hit_words = size("hit_words").cast("long")
    return matches_per_doc.withColumn(
        "contaminated",
        (num_hit_words > 0)
        & (CONTAMINATION_THRESHOLD_DENOMINATOR * num_hit_words >= col("n_words")),
    )


def _tokenize_words(text: Column) -> Column:
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(f"[^{_SEPARATORS}]+"), 0)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct `window` with its `hash` and the benchmark `items` that contain it."""
    items = benchmark.select(
        expr("coalesce(string(item_id), '') AS item"),
        _tokenize_words(sanitize_text()).alias("words"),
    )
    window_starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = items.select(
        "item",
        explode(
            transform(
                window_starts, lambda start: F.slice("words", start, window_words)
            )
        ).alias("window"),
    )
    distinct_windows = (
        windows.filter("size(window) > 0")
        .groupBy("window")
        .agg(collect_set("item").alias("items"))
    )
    return distinct_windows.withColumn("hash", xxhash64("window"))


def _explode_word_positions(docs: DataFrame, window_words: int) -> DataFrame:
    """Explode documents into one row per `word`, with its chunk (`stretch`) and its offset in that chunk (`at`).

    A document with no words still produces one row.
    """
    tokenized = docs.select("doc_id", _tokenize_words(col("text")).alias("words"))
    chunk_starts = sequence(lit(1), greatest(size("words"), lit(1)), lit(_CHUNK_WORDS))
    overlapping_chunks = transform(
        chunk_starts,
        lambda start: F.slice("words", start, _CHUNK_WORDS + window_words - 1),
    )
    chunks = tokenized.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        posexplode(overlapping_chunks).alias("number", "stretch"),
    )
    return chunks.select(
        "*", posexplode_outer(F.slice("stretch", 1, _CHUNK_WORDS)).alias("at", "word")
    )


def _match_windows(word_positions: DataFrame, windows: DataFrame) -> DataFrame:
    """Return a row per verified match, plus each document's first position so that unmatched documents are kept."""
    first_words = windows.selectExpr(
        "window[0] AS word", "size(window) AS width"
    ).distinct()
    candidate = F.slice("stretch", col("at") + 1, col("width"))
    joined = word_positions.join(broadcast(first_words), "word", "left").withColumn(
        "hash", xxhash64(candidate)
    )
    joined = joined.join(broadcast(windows), "hash", "left")
    is_match = col("window") == candidate
    position = col("number") * _CHUNK_WORDS + zeroifnull("at")
    return joined.filter(is_match | (position == 0)).select(
        "doc_id",
        "n_words",
        when(is_match, sequence(position, position + size("window") - 1)).alias(
            "covered"
        ),
        when(is_match, col("items")).alias("items"),
    )
