"""An exact edit-distance join that uses blocking keys to avoid a cross join.

Each candidate is split into equal segments. Two edits affect at most two segments, so a text within distance two
contains all the others unchanged: those before the first edit as a prefix, those after the second as a suffix, and
those in between shifted by at most one position. For each pair of segments, both sides hash the remaining segments
into a blocking key, and distances are computed only for pairs that share a key. The number of keys per text is
independent of its length.
"""

from collections.abc import Iterable
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein

from airtally.operators.joins import repartition_for_explode
from airtally.sources.scratch import materialize

MAX_DISTANCE = 2

# With six segments a key covers two thirds of the text, so a common prefix or suffix alone doesn't produce a pair.
_PARTS = 6


def find_fuzzy_matches(texts_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return all distinct (`text`, `candidate`) pairs with a Levenshtein `distance` of at most two."""
    probe_df = _generate_blocking_keys(texts_df, "text", length_changes=(-1, 0, 1))
    index_df = materialize(
        _generate_blocking_keys(candidates_df, "candidate", length_changes=(0,))
    )
    distance = levenshtein("text", "candidate", MAX_DISTANCE).alias("distance")
    return (
        probe_df.join(index_df, "key")
        .select("text", "candidate", distance)
        .filter("distance >= 0")
        .distinct()
    )


def _generate_blocking_keys(
    df: DataFrame, column: str, length_changes: Iterable[int]
) -> DataFrame:
    """Generate blocking keys for each distinct value of `column`, allowing `length_changes` in each edited segment."""
    edit_patterns = {
        (
            first,
            second,
            first_delta + second_delta,
            first_delta if second > first + 1 else 0,
        )
        for first, second in combinations(range(_PARTS), 2)
        for first_delta, second_delta in product(length_changes, repeat=2)
    }
    patterns_sql = ", ".join(f"struct{pattern}" for pattern in sorted(edit_patterns))
    original_length = f"(length({column}) - growth)"

    def offset(segment: str) -> str:
        return f"int(({segment}) * {original_length} DIV {_PARTS})"

    prefix = f"left({column}, {offset('first')})"
    middle = f"substr({column}, {offset('first + 1')} + shift + 1, {offset('second')} - {offset('first + 1')})"
    suffix = f"right({column}, {original_length} - {offset('second + 1')})"
    return (
        repartition_for_explode(df.select(column).distinct(), [column])
        .selectExpr(
            column, f"inline(array({patterns_sql})) AS (first, second, growth, shift)"
        )
        .selectExpr(
            column,
            f"xxhash64({original_length}, first, second, {prefix}, {middle}, {suffix}) AS key",
        )
    )
