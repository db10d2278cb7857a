"""Pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a Spark session, the previous stage's output documents, and the data directory with the other tables.
"""

from pyspark.sql import DataFrame, SparkSession

from airtally.llm.corpus import end_phase, read_table
from airtally.llm.decontamination import remove_contaminated
from airtally.llm.jaccard_join import JaccardJoin
from airtally.llm.quality_rules import filter_by_quality, learn_quality_rules
from airtally.llm.queries import standard_mix, store_and_verify


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and those learned from the labelled documents in `sf_dir`."""
    rules = learn_quality_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, rules)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return JaccardJoin().keep_one_per_class(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their content in the benchmark table in `sf_dir`."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears zero to three times."""
    return standard_mix(docs).documents()


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files in `doc_id` order, then read back and summarize each."""
    return store_and_verify(docs, folder)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results as Parquet.

    Token files are written to `folder`. If it is omitted, they are deleted when the application exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    for _, stage in transform_stages:
        docs = end_phase(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, folder)
