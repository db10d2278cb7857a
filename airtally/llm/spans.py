"""Utilities for removing byte ranges from texts. Ranges are half-open: `start` is inclusive and `end` is exclusive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted array of `spans` per `doc_id`.

    A range that starts later than another must not end earlier. This holds for any sliding window.
    """
    sorted_ranges = ranges.groupBy("doc_id").agg(
        expr("sort_array(collect_list(struct(start, end))) AS ranges")
    )
    return sorted_ranges.selectExpr(
        "doc_id",
        """zip_with(
            filter(ranges, (range, i) -> coalesce(range.start > get(ranges, i - 1).end, true)),
            filter(ranges, (range, i) -> coalesce(range.end < get(ranges, i + 1).start, true)),
            (opening, closing) -> named_struct('start', opening.start, 'end', closing.end)
        ) AS spans""",
    )


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans from `texts` and return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes."""
    # Force a sort-merge join: the spans table grows with the corpus, so it must not be broadcast.
    joined = texts.join(spans.hint("merge"), "doc_id", "left").selectExpr(
        "doc_id", "binary(text) AS bytes", "coalesce(spans, array()) AS spans"
    )
    # array_join only accepts strings. The casts preserve the bytes, even when a span ends mid-character.
    return joined.selectExpr(
        "doc_id",
        "bigint(length(bytes)) AS n_bytes",
        "spans",
        """binary(array_join(zip_with(
            array_prepend(spans.end, 0),
            array_append(spans.start, length(bytes)),
            (start, end) -> string(substr(bytes, start + 1, end - start))
        ), '')) AS kept""",
    )
