"""Join, union and repartitioning helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from airtally.sources.location import Location

# A join side gets a broadcast hint only if its input files are within these limits.
MAX_BROADCAST_BYTES = 2 * 1024 * 1024
MAX_BROADCAST_FILES = 32


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def repartition_for_explode(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition to full parallelism before an explode, since Spark otherwise sizes tasks by their input."""
    spark = rows.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(n_partitions, xxhash64(*key))


def lookup(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may be skewed, to a `summary` with one row per `key`.

    The summary is broadcast if its input files are small; materialize it first to base that decision on its own
    size. Otherwise this falls back to `shuffle_lookup`.
    """
    if _has_small_input_files(summary):
        return rows.join(broadcast(summary), list(key), how)
    return shuffle_lookup(rows, summary, key, how)


def shuffle_lookup(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a large `summary`. Both sides may be shuffled, and AQE splits skewed partitions.

    Spark skips skew handling when an aggregation before or after the join shares its partitioning, so the key's
    hash is added to the join key to give the join a distinct partitioning.
    """
    left, right = (df.withColumn("_key_hash", xxhash64(*key)) for df in (rows, summary))
    return left.join(right, ["_key_hash", *key], how).drop("_key_hash")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match, as they do when grouping."""
    aliases = {name: f"_right_{name}" for name in key}
    condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _has_small_input_files(rows: DataFrame) -> bool:
    files = rows.inputFiles()
    if not 0 < len(files) <= MAX_BROADCAST_FILES:
        return False
    return (
        sum(Location(rows.sparkSession, unquote(file)).size() for file in files)
        <= MAX_BROADCAST_BYTES
    )
