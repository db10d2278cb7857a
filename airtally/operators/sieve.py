"""Pre-deduplication: find the top-ranked row for each key without shuffling full rows.

A wide row takes several times more space in a shuffle than in Parquet, so only its key fingerprint, rank and file
position are shuffled. The results are encoded as bitmaps of row positions, which filter a second scan. For keys that
rank alone doesn't resolve, all rows are returned to the caller.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    flatten,
    isnull,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from airtally.operators.joins import stack
from airtally.sources.location import Location
from airtally.sources.scratch import COMPACT_CODEC, materialize

# Below this input size, shuffling full rows is faster than running the extra jobs that avoid it.
SMALL_INPUT_SETTING = "spark.airtally.smallInputBytes"
SMALL_INPUT_BYTES = 8 * 1024 * 1024

# Broadcast up to 256 MB of bitmaps; use a sort-merge join above that.
MAX_BROADCAST_BITMAPS = 65_536

# Maximum rows per key that a task shuffles. Keys with at least this many rows are left unresolved.
HOT_KEY_ROWS = 64

FINGERPRINT_COLUMNS = ("_print_high", "_print_low")
TAGS_COLUMN = "_tags"

# Spark's bitmaps have 2 ** 15 bits. An array of 64-bit words allows reading one bit without copying the bitmap.
_BLOCK_BITS = 15
_BITMAP_WORDS_EXPR = f"""transform(sequence(1, {2**_BLOCK_BITS // 8}, 8),
                       start -> bigint(conv(hex(substring(bitmap, start, 8)), 16, -10)))"""
_EMPTY_TAGS_EXPR = "CAST(array() AS ARRAY<STRING>)"


class DedupCandidates(NamedTuple):
    """Rows to deduplicate by `key`, keeping the highest `rank`, with an optional array of string `tags` per row.

    Rows from a single Parquet table are read in place, so they must not have been joined or exploded.
    Any other input, such as a union, is materialized first.
    """

    rows: DataFrame
    key: Sequence[Column | str]
    rank: Column
    tags: Column | None = None


class DedupResult(NamedTuple):
    """The result of pre-deduplicating one input.

    Attributes:
        settled: Rows that outrank all others with the same key, with the key's sorted tags in `TAGS_COLUMN`.
        contested: All rows of unresolved keys, which the caller must deduplicate.
    """

    settled: DataFrame
    contested: DataFrame


def pre_deduplicate(*inputs: DedupCandidates) -> list[DedupResult]:
    """Deduplicate by rank across all `inputs`, whose key types must match, and return one result per input."""
    if is_small_input(*(src.rows for src in inputs)):
        return [
            DedupResult(
                src.rows.limit(0).withColumn(TAGS_COLUMN, expr(_EMPTY_TAGS_EXPR)),
                src.rows,
            )
            for src in inputs
        ]

    indexed_inputs = [
        src._replace(rows=_with_row_positions(src.rows)) for src in inputs
    ]
    bitmaps_df = materialize(_build_bitmaps(_mark_row_positions(indexed_inputs)))
    n_bitmaps, n_tags = (
        bitmaps_df.selectExpr("sum(size(_tagged) + 2) AS n", "max(size(_tagged)) AS m")
        .fillna(0)
        .first()
    )
    bitmaps_df = bitmaps_df.hint(
        "broadcast" if n_bitmaps <= MAX_BROADCAST_BITMAPS else "merge"
    )
    entries = (f"get(_tagged, {i})" for i in range(n_tags))
    tag_exprs = [
        f"IF({_is_bit_set(f'{entry}.words')}, array({entry}.tag), {_EMPTY_TAGS_EXPR})"
        for entry in entries
    ]
    all_tags = f"concat({', '.join([_EMPTY_TAGS_EXPR, *tag_exprs])}) AS {TAGS_COLUMN}"

    def apply_bitmaps(rows: DataFrame, columns: list[str]) -> DedupResult:
        df = rows.join(bitmaps_df, "_block", "left")
        is_unresolved = f"NOT ({_is_bit_set('_won')} OR {_is_bit_set('_lost')})"
        return DedupResult(
            df.filter(_is_bit_set("_won")).selectExpr(*columns, all_tags),
            df.filter(is_unresolved)[columns],
        )

    return [
        apply_bitmaps(indexed.rows, src.rows.columns)
        for src, indexed in zip(inputs, indexed_inputs)
    ]


def fingerprint_columns(key: Sequence[Column | str]) -> list[Column]:
    """Build the `FINGERPRINT_COLUMNS`, a null-safe 128-bit hash of `key`."""
    # xxhash64 skips nulls, so also hash a null indicator for each key column.
    values = [*key, *map(isnull, key)]
    return [
        xxhash64(lit(name), *values[::step]).alias(name)
        for name, step in zip(FINGERPRINT_COLUMNS, (1, -1))
    ]


def is_small_input(*tables: DataFrame) -> bool:
    """Return whether the total input file size of `tables` is below the `SMALL_INPUT_SETTING` threshold."""
    spark = tables[0].sparkSession
    threshold = int(spark.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES)))
    sizes = (
        Location(spark, unquote(file)).size()
        for rows in tables
        for file in rows.inputFiles()
    )
    return all(total < threshold for total in accumulate(sizes, initial=0))


def _with_row_positions(rows: DataFrame) -> DataFrame:
    """Add each row's file position as a `_block` ID and a `_bit` offset. Both are independent of file splits."""
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return _with_row_positions(materialize(rows, COMPACT_CODEC))
    block = xxhash64(
        metadata["file_path"], shiftright(metadata["row_index"], _BLOCK_BITS)
    )
    return rows.select(
        "*",
        block.alias("_block"),
        (metadata["row_index"] % 2**_BLOCK_BITS).cast("int").alias("_bit"),
    )


def _mark_row_positions(inputs: Sequence[DedupCandidates]) -> DataFrame:
    """Mark the row positions of resolved keys as `won` or `lost`, repeating each retained position once per `tag`."""
    narrow_df = stack(
        rows.select(
            *fingerprint_columns(key),
            rank.alias("rank"),
            "_block",
            "_bit",
            *([] if tags is None else [tags.alias(TAGS_COLUMN)]),
        )
        for rows, key, rank, tags in inputs
    )
    by_rank = Window.partitionBy(*FINGERPRINT_COLUMNS).orderBy(desc("rank"))
    per_key = by_rank.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked_df = narrow_df.withColumns(
        {"place": row_number().over(by_rank), "won": F.rank().over(by_rank) == 1}
    )
    is_resolved = (count_if("won").over(per_key) == 1) & (
        count("*").over(per_key) < HOT_KEY_ROWS
    )
    tags = (
        flatten(collect_list(TAGS_COLUMN).over(per_key))
        if TAGS_COLUMN in narrow_df.columns
        else expr(_EMPTY_TAGS_EXPR)
    )
    return (
        ranked_df.filter(col("place") <= HOT_KEY_ROWS)
        .withColumns(
            {
                "settled": is_resolved,
                "gathered": when(col("won"), tags).otherwise(expr(_EMPTY_TAGS_EXPR)),
            }
        )
        .filter("settled")
        .selectExpr(
            "_block", "_bit", "won", "explode(array_prepend(gathered, NULL)) AS tag"
        )
        .selectExpr(
            "_block",
            "_bit",
            "IF(tag IS NULL, IF(won, 'won', 'lost'), 'tagged') AS mark",
            "tag",
        )
    )


def _build_bitmaps(marks_df: DataFrame) -> DataFrame:
    # The leading hash speeds up the sort in this sort-based aggregation.
    group_cols = ["_block", "mark", "tag"]
    bitmaps_df = marks_df.groupBy(xxhash64(*group_cols), *group_cols).agg(
        expr("bitmap_construct_agg(_bit) AS bitmap")
    )
    return (
        bitmaps_df.withColumn("words", expr(_BITMAP_WORDS_EXPR))
        .groupBy("_block")
        .agg(
            expr("any_value(words) FILTER (WHERE mark = 'won') AS _won"),
            expr("any_value(words) FILTER (WHERE mark = 'lost') AS _lost"),
            expr(
                "sort_array(collect_list(struct(tag, words)) FILTER (WHERE mark = 'tagged')) AS _tagged"
            ),
        )
    )


def _is_bit_set(words: str) -> str:
    """Build a SQL predicate that tests the row's bit in a bitmap. Words are big-endian."""
    return (
        f"coalesce(getbit({words}[shiftright(_bit, 6)], (_bit & 63) ^ 56) = 1, false)"
    )
