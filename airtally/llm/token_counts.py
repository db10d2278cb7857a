"""Exact token statistics computed in a single pass over a corpus.

Documents are counted by token length. A corpus of T tokens has fewer than sqrt(2 T) + 1 distinct lengths, so the
histogram is small, and all length statistics can be derived from its suffix sums without tokenizing again.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from airtally.llm.corpus import end_phase, sanitize_text
from airtally.llm.tokenizer import broadcast_tokenizer, encoder_for
from airtally.llm.workers import map_texts
from airtally.operators.ranking import add_global_rank, with_totals


def compute_length_histogram(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize `text` and return one row per distinct document length `n_tokens`.

    - `n_docs`: number of documents of this length.
    - `docs_at_least`, `tokens_at_least`: number of documents of this length or longer, and their total tokens.
    - `share_at_most`: fraction of documents of this length or shorter.
    - `truncated_total`: total tokens remaining if every document is truncated to this length.

    Null text is treated as empty, with length 0. Rows are not deduplicated, and only `text` is read. Empty input
    returns an empty histogram.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def count_lengths(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, offsets = encoder_for(definition.value).encode(batch["text"])
        lengths, counts = np.unique(np.diff(offsets), return_counts=True)
        yield pa.record_batch({"n_tokens": lengths, "n_docs": counts})

    partial_counts = map_texts(
        docs.select(sanitize_text().alias("text")),
        count_lengths,
        "n_tokens long, n_docs long",
    )
    counts = end_phase(
        partial_counts.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    )
    cumulative = add_global_rank(
        counts,
        [desc("n_tokens")],
        docs_at_least=col("n_docs"),
        tokens_at_least=expr("n_docs * n_tokens"),
    )
    return with_totals(
        end_phase(cumulative),
        docs=F.max("docs_at_least"),
        tokens=F.max("tokens_at_least"),
    ).selectExpr(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        "(docs - docs_at_least + n_docs) / docs AS share_at_most",
        "tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_total",
    )


def compute_totals(histogram: DataFrame) -> DataFrame:
    """Return a single row with the corpus totals `n_docs` and `n_tokens`."""
    return histogram.selectExpr(
        "zeroifnull(max(docs_at_least)) AS n_docs",
        "zeroifnull(max(tokens_at_least)) AS n_tokens",
    )


def compute_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the nearest-rank document length `n_tokens` for each quantile (`share`), or null for an empty corpus."""
    histogram_with_total = with_totals(histogram, docs=F.max("docs_at_least"))
    docs_at_most = expr("docs - docs_at_least + n_docs")
    agg_exprs = [
        struct(
            lit(float(quantile)).alias("share"),
            F.min(
                when(
                    docs_at_most >= col("docs") * Decimal(str(quantile)),
                    col("n_tokens"),
                )
            ).alias("n_tokens"),
        )
        for quantile in quantiles
    ]
    return histogram_with_total.agg(array(*agg_exprs).alias("answers")).select(
        inline("answers")
    )


def compute_truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the remaining tokens (`tokens_kept`) and truncated documents (`docs_cut`) for each `context_limit`."""
    agg_exprs = []
    for limit in limits:
        n_long_docs, long_doc_tokens = (
            zeroifnull(F.max(when(col("n_tokens") > limit, col(name))))
            for name in ("docs_at_least", "tokens_at_least")
        )
        tokens_kept = (
            zeroifnull(F.max("tokens_at_least")) - long_doc_tokens + limit * n_long_docs
        )
        limit_col = lit(limit).cast("long").alias("context_limit")
        agg_exprs.append(
            struct(
                limit_col,
                tokens_kept.alias("tokens_kept"),
                n_long_docs.alias("docs_cut"),
            )
        )
    return histogram.agg(array(*agg_exprs).alias("answers")).select(inline("answers"))
