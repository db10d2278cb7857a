"""Document table conventions and helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    to_json,
)

from airtally.operators.dedup import first_per_key
from airtally.sources.inputs import table_path
from airtally.sources.scratch import materialize

_PARTITIONS_PER_FILE = 8
_PHASE_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches are held off-heap, with one copy in the JVM and one in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to the replacement character."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators that use it as a unique key.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts first (nulls last) is kept, with ties
    broken by the other columns. Ids are normally unique, so the id column is checked first to avoid shuffling text
    when there are no duplicates.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs_with_id
    rows = docs_with_id.select("doc_id", struct("*").alias("row"))
    return first_per_key(
        rows, ["doc_id"], [asc_nulls_last("row.text"), to_json("row")]
    ).select("row.*")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text` to avoid name collisions with an operator's own columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def coalesce_for_write(shuffled_df: DataFrame) -> DataFrame:
    """Coalesce several shuffle partitions into each output file, keeping enough partitions to use every core."""
    spark = shuffled_df.sparkSession
    num_files = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // _PARTITIONS_PER_FILE
    )
    return shuffled_df.coalesce(max(num_files, spark.sparkContext.defaultParallelism))


def end_phase(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared directory and clean up the upstream shuffle files.

    A multi-phase job then needs only the disk space of its largest phase, and recomputes at most one phase after
    losing an executor.
    """
    conf = rows.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _PHASE_SPARK_CONF}
    try:
        for name, value in _PHASE_SPARK_CONF.items():
            conf.set(name, value)
        return materialize(rows)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)
