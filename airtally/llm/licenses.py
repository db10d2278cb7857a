"""License detection for every file in a directory tree.

File passages are compared with license templates by the cosine similarity of sparse TF-IDF vectors. A prefilter skips
only those passages that provably cannot reach the minimum score. A file with no license of its own inherits one from
the nearest ancestor directory with a recognized license file. Uses only Spark built-in functions.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    expr,
    flatten,
    from_json,
    greatest,
    isnull,
    lit,
    log,
    lower,
    map_from_entries,
    max_by,
    md5,
    posexplode,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from airtally.llm.corpus import end_phase, sanitize_text
from airtally.llm.license_templates import ALL_RIGHTS_RESERVED, get_standard_templates
from airtally.operators.joins import lookup

MIN_SCORE = 0.7
MAX_TEMPLATE_CHARS = 4_000_000

# Exceeds the largest error that rounding can add to a score.
_SCORE_TOLERANCE = 1e-6
_LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_.](mit|apache|bsd|gpl|lesser)[-_.0-9]*)?(\.(txt|md|rst))?$"
# A paragraph ends at a line without letters or digits, such as a blank comment line.
_PARAGRAPH_BREAK = r"\n[^\n\p{L}\p{N}]*+\n"
_COMMENT_BLOCK = r"(?md)(?:^[ \t]*+(?:[#*;%]|//|/\*|--).*+\n?)++"
_SENTENCE_BREAK = r"\n|(?<=[.!?]) "
_TERM = r"\p{L}+\p{N}*|\p{N}+(?:\.\p{N}+)?"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Annotate `files` (`path`, `text`) with the detected `license`, its cosine `score` and source path `stated_in`.

    `templates` are (license, text) pairs and default to those in `license_templates`.
    The highest-scoring passage that reaches `min_score` determines the license, even if the file bundles several, but
    any license grant takes precedence over a bare "All rights reserved". Ties are broken by license name, then by path
    among a directory's license files. The three output columns are null if nothing matches and overwrite existing
    columns of the same names. All other columns except `text` are preserved.

    Paths are compared by their slash-separated components. Null text is treated as empty, and a file with a null path
    neither inherits nor propagates a license. Returns one row per input row, including duplicates, so empty input
    gives empty output.
    """
    index = _index(
        files.sparkSession, get_standard_templates() if templates is None else templates
    )
    df = files.select(
        struct("*").dropFields("text").alias("row"), sanitize_text().alias("text")
    )
    df = df.withColumn(
        "text", when(_may_match(col("text"), index, min_score), col("text"))
    )
    df = end_phase(df.withColumn("digest", sha2("text", 256)))
    texts = df.dropna(subset="digest").select("digest", "text").distinct()
    best_matches = _find_best_matches(texts, index, min_score)

    parts = array_remove(split(col("row.path").cast("string"), "/"), "")
    df = df.drop("text").withColumn(
        "directory", F.slice(parts, 1, greatest(size(parts) - 1, lit(0)))
    )
    candidate_files = lookup(
        df.dropna(subset="digest"), end_phase(best_matches), ["digest"]
    )
    df = end_phase(
        candidate_files.unionByName(
            df.filter("digest IS NULL"), allowMissingColumns=True
        )
    )
    df = lookup(df, end_phase(_find_inherited_licenses(df)), ["directory"])

    resolved = coalesce(
        when(col("match").isNotNull(), _match_with_path()), col("inherited")
    )
    row = (
        col("row")
        .withField("license", resolved["match"]["license"])
        .withField("score", -resolved["match"]["shortfall"])
    )
    return df.select(row.withField("stated_in", resolved["path"]).alias("row")).select(
        "row.*"
    )


@dataclass(frozen=True)
class _TemplateIndex:
    """Inverted index of the license templates.

    `postings` holds the templates' unit vectors by term, `rarest` is the IDF of out-of-vocabulary terms, and `shares`
    holds each term's squared weight per template.
    """

    postings: DataFrame
    rarest: Column
    shares: list[dict]


def _index(spark: SparkSession, templates: Sequence[tuple[str, str]]) -> _TemplateIndex:
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates are broadcast, and may have {MAX_TEMPLATE_CHARS} characters at most"
        )
    template_array = array(
        *(array(lit(name), lit(text)) for name, text in templates)
    ).cast("array<array<string>>")
    texts = spark.range(1).select(posexplode(template_array))
    texts = texts.selectExpr("struct(pos, col[0] AS license) AS key", "col[1] AS text")
    weights = end_phase(_compute_term_weights(texts))

    # Document frequency is counted per license, so out-of-vocabulary terms get the maximum IDF.
    max_idf = log(lit(len({name for name, _ in templates}) + 1)) + 1
    idf = weights.groupBy("term").agg(
        (max_idf - log(count_distinct("key.license") + 1)).alias("idf")
    )
    weights = weights.join(idf, "term").selectExpr(
        "key AS template", "term", "idf", "weight * idf AS weight"
    )
    norms = weights.groupBy("template").agg(
        expr("sqrt(sum(weight * weight)) AS length")
    )
    postings = weights.join(norms, "template").groupBy("term", "idf")
    postings = end_phase(
        postings.agg(
            expr("collect_list(struct(template, weight / length AS unit)) AS postings")
        )
    )
    shares = "transform(postings, posting -> struct(posting.template.pos AS template, pow(posting.unit, 2) AS share))"
    term_rows = postings.selectExpr("term", f"sort_array({shares}) AS shares").collect()
    return _TemplateIndex(
        postings, max_idf, [row.asDict(recursive=True) for row in term_rows]
    )


def _may_match(text: Column, index: _TemplateIndex, min_score: float) -> Column:
    """Build a prefilter that is false only if neither `text` nor any of its passages can reach `min_score`.

    By the Cauchy-Schwarz inequality, cosine similarity is bounded by the norm of the template's unit vector restricted
    to the passage's terms. The squared weights (shares) of those terms must therefore sum to at least `min_score`
    squared for some template. Passages are spans of whole words, so a text contains every term of its passages.
    """
    schema = (
        "array<struct<term: long, shares: array<struct<template: int, share: double>>>>"
    )
    shares = map_from_entries(from_json(lit(json.dumps(index.shares)), schema))
    known_terms = array_distinct(
        F.filter(
            _hash_terms(text),
            lambda term: term.isin([row["term"] for row in index.shares]),
        )
    )
    sorted_shares = sort_array(
        flatten(transform(known_terms, lambda term: shares[term]))
    )
    threshold = max(min_score - _SCORE_TOLERANCE, 0) ** 2

    def add_share(acc: Column, entry: Column) -> Column:
        subtotal = when(acc["template"] == entry["template"], acc["share"]).otherwise(0)
        return when(acc["share"] >= threshold, acc).otherwise(
            entry.withField("share", entry["share"] + subtotal)
        )

    return (
        aggregate(
            sorted_shares, expr("struct(-1 AS template, 0D AS share)"), add_share
        )["share"]
        >= threshold
    )


def _match_with_path() -> Column:
    return struct("match", col("row.path").cast("string").alias("path"))


def _find_best_matches(
    texts: DataFrame, index: _TemplateIndex, min_score: float
) -> DataFrame:
    """Return the best `match` for each text `digest`, as a struct that sorts better matches first."""
    candidates = concat(
        array("text"),
        split("text", _PARAGRAPH_BREAK),
        regexp_extract_all("text", lit(_COMMENT_BLOCK), 0),
        split("text", _SENTENCE_BREAK),
    )
    candidates = F.filter(
        array_distinct(candidates),
        lambda passage: _may_match(passage, index, min_score),
    )
    passages = texts.select("digest", explode(candidates).alias("text"))
    passages = end_phase(passages.withColumn("key", unhex(md5("text"))))
    scores = _compute_cosine_similarities(
        passages.select("key", "text").distinct(), index
    ).filter(col("score") >= min_score)
    match = struct(
        (col("license") == ALL_RIGHTS_RESERVED).alias("reserved"),
        (-col("score")).alias("shortfall"),
        "license",
    )
    matches = end_phase(scores.groupBy("key").agg(F.min(match).alias("match")))
    return (
        lookup(passages, matches, ["key"], "inner")
        .groupBy("digest")
        .agg(F.min("match").alias("match"))
    )


def _compute_cosine_similarities(
    passages: DataFrame, index: _TemplateIndex
) -> DataFrame:
    """Return the `license` and cosine `score` for each passage-template pair that shares a term."""
    vectors = _compute_term_weights(passages).join(
        broadcast(index.postings), "term", "left"
    )
    vectors = vectors.withColumn(
        "weight", col("weight") * coalesce("idf", index.rarest)
    )
    # A passage's dot product with itself, stored under a null template, is its squared norm.
    self_posting = "array(struct(NULL AS template, weight AS unit))"
    products = vectors.selectExpr(
        "key", "weight", f"inline(coalesce(postings, array()) || {self_posting})"
    )
    products = products.groupBy("key", "template").agg(
        expr("sum(weight * unit) AS product")
    )
    norm = sqrt(
        F.max(when(isnull("template"), col("product"))).over(Window.partitionBy("key"))
    )
    # Round so that floating-point summation order can't affect tie-breaking.
    return products.select(
        "key", "template.license", F.round(col("product") / norm, 9).alias("score")
    ).dropna()


def _hash_terms(text: Column) -> Column:
    """Hash the word unigrams and bigrams of `text`."""

    def hash_ngrams(words: Column) -> Column:
        bigrams = transform(
            F.slice(words, 2, size(words)), lambda word, i: xxhash64(words[i], word)
        )
        return concat(transform(words, lambda word: xxhash64(word)), bigrams)

    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    # Bind the words to a lambda argument so they are extracted once rather than once per bigram.
    return transform(array(regexp_extract_all(normalized, lit(_TERM), 0)), hash_ngrams)[
        0
    ]


def _compute_term_weights(texts: DataFrame) -> DataFrame:
    """Compute the log-scaled frequency of each hashed unigram and bigram `term` per `key`.

    Terms are counted within each row from the run lengths of their sorted hashes, which avoids a shuffle.
    """
    run_ends = "filter(transform(terms, (term, i) -> i), i -> NOT terms[i] <=> get(terms, i + 1))"
    weighted_term = "struct(terms[last] AS term, 1 + ln(last - coalesce(get(ends, run - 1), -1)) AS weight)"
    return (
        texts.select("key", sort_array(_hash_terms(col("text"))).alias("terms"))
        .withColumn("ends", expr(run_ends))
        .selectExpr("key", f"inline(transform(ends, (last, run) -> {weighted_term}))")
    )


def _find_inherited_licenses(files: DataFrame) -> DataFrame:
    """For each `directory` containing files, return the match from the nearest license file at or above it."""
    license_files = files.filter(
        col("match").isNotNull() & col("row.path").rlike(_LICENSE_FILE)
    )
    grants = license_files.groupBy(col("directory").alias("ancestor")).agg(
        F.min(_match_with_path()).alias("grant")
    )
    directories = files.select("directory").dropna().distinct()
    ancestors = expr(
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    matches = lookup(
        directories.withColumn("ancestor", explode(ancestors)),
        end_phase(grants),
        ["ancestor"],
        "inner",
    )
    return matches.groupBy("directory").agg(
        max_by("grant", size("ancestor")).alias("inherited")
    )
