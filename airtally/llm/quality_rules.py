"""Document quality filtering with human-readable rules learned from labels.

Two base rules always apply: a document fails if it has fewer than 20 words, or if more than 30% of its words are in
repeated 8-grams. The remaining documents are classified by a decision list over simple text statistics.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, struct, xxhash64

from airtally.llm.arrays import count_per_segment, run_start_mask, find_runs, mix64
from airtally.llm.corpus import end_phase, select_id_and_text, sanitize_text
from airtally.llm.decision_list import Rule, first_matching_rule, learn_rules
from airtally.llm.words import Words
from airtally.llm.workers import ship_library, slice_batches

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MAX_EXAMPLES = 20_000

# The ASCII characters counted by each statistic.
_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".",
    "n_exclamations": "!?",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
STATISTICS += tuple(_COUNTED_CHARACTERS)

# Ratio features available to rules, as (numerator, denominator) statistics.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules to reject documents that pass the base rules but have `quality` 0 in `labels`.

    Samples at most `max_examples` labeled documents by a hash of `doc_id`. Labels with a null id, null quality or no
    matching document are ignored, and a document with several labels gets the lowest. For duplicate ids, the row with
    the fewest words is used. Returns no rules unless there are both good and bad examples.
    """
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(expr("min(quality) = 0 AS bad"))
    )
    sampled_labels = end_phase(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    doc_stats = (
        _with_text_counts(texts)
        .groupBy("row.doc_id", "row.bad")
        .agg(F.min("counts").alias("counts"))
    )
    features = [column.alias(name) for name, column in _build_feature_columns().items()]
    examples = (
        doc_stats.filter(~_fails_base_rules())
        .select("doc_id", "bad", *features)
        .toArrow()
        .sort_by("doc_id")
    )
    return learn_rules(
        {name: examples[name].to_numpy() for name in FEATURES},
        examples["bad"].to_numpy(),
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `doc_id`, the `STATISTICS`, `base_failed`, `kept` and the first matching `rule` for each row.

    `word_chars` counts the code points in words. `n_lines` counts non-blank lines, and `n_dup_lines` counts those that
    duplicate an earlier line. Null text has no words and therefore fails. Rows are evaluated independently, even if
    their ids are null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    return _with_text_counts(docs).select(
        "row.doc_id",
        "counts.*",
        _fails_base_rules().alias("base_failed"),
        _passes_all_rules(rules).alias("kept"),
        first_matching_rule(rules, _build_feature_columns()).alias("rule"),
    )


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all columns unchanged. Requires no shuffle."""
    return _with_text_counts(docs).filter(_passes_all_rules(rules)).select("row.*")


def _with_text_counts(docs: DataFrame) -> DataFrame:
    """Return each input row as a `row` struct, with its text statistics in a `counts` struct."""
    ship_library(docs.sparkSession)

    @arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def text_statistics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_statistics(batch["text"])
                for batch in slice_batches([pa.record_batch({"text": texts})])
            ]
        )

    return docs.select(
        struct("*").alias("row"), text_statistics(sanitize_text()).alias("counts")
    )


def _build_feature_columns() -> dict[str, Column]:
    return {
        name: expr(f"counts.{numer} / greatest(counts.{denom}, 1)")
        for name, (numer, denom) in FEATURES.items()
    }


def _fails_base_rules() -> Column:
    n_words = col("counts.n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("counts.n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _passes_all_rules(rules: Sequence[Rule]) -> Column:
    return (
        ~_fails_base_rules()
        & first_matching_rule(rules, _build_feature_columns()).isNull()
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    word_bytes = np.bincount(
        words.owners, words.ends - words.starts, len(texts)
    ).astype(np.int64)
    continuation_bytes = count_per_segment(words.data & 0xC0 == 0x80, words.text_bounds)
    lines = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": word_bytes - continuation_bytes,
        "n_distinct_words": _count_distinct_words(words),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": [len(doc_lines) for doc_lines in lines],
        "n_dup_lines": [len(doc_lines) - len(set(doc_lines)) for doc_lines in lines],
    }
    for name, characters in _COUNTED_CHARACTERS.items():
        byte_mask = np.isin(np.arange(256), list(characters.encode()))
        counts[name] = count_per_segment(byte_mask.take(words.data), words.text_bounds)
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in STATISTICS], STATISTICS
    )


def _count_distinct_words(words: Words) -> np.ndarray:
    n_texts = len(words.bounds) - 1
    id_bits = np.uint64(n_texts.bit_length())
    sorted_keys = np.sort(
        words.owners.view(np.uint64) << (np.uint64(64) - id_bits)
        | words.hashes >> id_bits
    )
    return count_per_segment(run_start_mask(sorted_keys), words.bounds)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    keys = words.window_hashes(REPEAT_WINDOW)[starts] ^ mix64(
        words.owners[starts].view(np.uint64)
    )
    order = np.argsort(keys)
    _, run_lengths = find_runs(keys[order])
    repeated_starts = starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    is_covered = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return count_per_segment(is_covered, words.bounds)
