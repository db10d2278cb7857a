"""Queries that run each operator with production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from airtally.llm import (
    decontamination,
    html_extraction,
    mixing,
    quality_rules,
    token_counts,
    token_files,
)
from airtally.llm.corpus import coalesce_for_write, read_table
from airtally.llm.jaccard_join import JaccardJoin
from airtally.llm.sentence_dedup import remove_repeated_sentences
from airtally.llm.suffix_dedup import remove_repeated_strings
from airtally.sources.location import TemporaryFolder
from airtally.sources.scratch import shared_folder

# Weights assigned round-robin to the sources, ordered by name.
SOURCE_WEIGHTS = (5, 2, 1)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token lengths, with the tokens retained if each length were the context limit."""
    return token_counts.compute_length_histogram(
        read_table(spark, data_dir, "documents")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the rules learned from labels."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality_rules.learn_quality_rules(
        docs, read_table(spark, data_dir, "labels")
    )
    return quality_rules.evaluate_quality(docs, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read them back and summarize each document."""
    return store_and_verify(read_table(spark, data_dir, "documents"), output_dir)


def store_and_verify(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write `docs` as token files, read them back, and return each document's offset, token count and checksum.

    If `output_dir` is omitted, the files are written to the shared folder and kept until the application ends.
    """
    spark = docs.sparkSession
    output_dir = output_dir or TemporaryFolder(spark, shared_folder(spark)).path
    token_files.write_tokens(docs, output_dir)
    tokens = token_files.read_tokens(spark, output_dir)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def without_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that occur earlier in the corpus, returning each document's text and removal counts."""
    return coalesce_for_write(
        remove_repeated_sentences(read_table(spark, data_dir, "documents"))
    ).selectExpr(
        "doc_id",
        "text",
        "n_bytes",
        "n_bytes - octet_length(text) AS n_removed",
        "bigint(size(spans)) AS n_spans",
    )


def without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents.

    Returns each document's removal counts and a digest of its remaining bytes.
    """
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target and the number of words it contributes to the mix."""
    return standard_mix(read_table(spark, data_dir, "documents")).summary()


def standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix weighted by `SOURCE_WEIGHTS`, sampling each document at most three times."""
    return mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = html_extraction.extract_main_text(
        pages, html_extraction.learn_weights(pages)
    )
    return texts.withColumn("n_chars", length("text").cast("long"))
