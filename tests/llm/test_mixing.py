from collections import Counter, defaultdict
from fractions import Fraction
from math import comb
from statistics import pvariance

import pytest
from pyspark.sql.functions import avg, col, lit, var_samp

from airtally.llm import queries
from airtally.llm.corpus import deduplicate_by_doc_id, read_table
from airtally.llm.mixing import MixConfig, plan_mix
from airtally.llm.splitting_tree import sample_hypergeometric, split_quotas
from tests.llm.samples import collect_by_id


def brute_force_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining = {}, sum(sizes.values())
    while weights:
        shares = {
            source: Fraction(remaining * weight, sum(weights.values()))
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if shares[source] > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(shares[source], 3 * sizes[source])
            remaining -= targets[source]
            del weights[source]
    return targets


def assert_matches_mixing_weights(docs_df, summary_df):
    actual = collect_by_id(summary_df, "size", "source_size", "target", "taken")
    doc_sizes_by_source = defaultdict(dict)
    for row in docs_df.collect():
        doc_sizes_by_source[row.source][row.doc_id] = len(
            (row.text or "").encode().split()
        )
    targets = brute_force_targets(
        {
            source: sum(doc_sizes.values())
            for source, doc_sizes in doc_sizes_by_source.items()
        }
    )
    assert len(actual) == sum(map(len, doc_sizes_by_source.values()))
    for source, doc_sizes in doc_sizes_by_source.items():
        for doc_id, size in doc_sizes.items():
            assert actual[doc_id][:3] == (
                size,
                sum(doc_sizes.values()),
                pytest.approx(float(targets[source])),
            )
        repeats = [
            actual[doc_id][3] / size for doc_id, size in doc_sizes.items() if size
        ] or [0]
        assert set(repeats) <= {0, 1, 2, 3} and max(repeats) - min(repeats) <= 1
        assert (
            abs(sum(actual[doc_id][3] for doc_id in doc_sizes) - targets[source])
            <= max(doc_sizes.values()) / 2
        )


def test_samples_follow_hypergeometric_distribution(spark):
    seeds_df = spark.range(20_000)
    actual = dict(
        seeds_df.groupBy(sample_hypergeometric(lit(12), lit(8), lit(6), col("id")))
        .count()
        .collect()
    )
    expected = {
        count: 20_000 * comb(8, count) * comb(4, 6 - count) / comb(12, 6)
        for count in range(2, 7)
    }
    assert actual == pytest.approx(expected, abs=220)
    large_sample_col = sample_hypergeometric(
        lit(100_000), lit(30_000), lit(50_000), col("id")
    ).alias("count")
    mean, variance = (
        spark.range(600)
        .select(large_sample_col)
        .agg(avg("count"), var_samp("count"))
        .first()
    )
    assert mean == pytest.approx(15_000, abs=12) and variance == pytest.approx(
        5250, rel=0.2
    )


def assign_shards_and_verify(spark, quotas, n_shards, **options):
    quotas_df = spark.createDataFrame(quotas.items(), "source_key long, n_blocks long")
    assignments = split_quotas(quotas_df, n_shards, **options).collect()
    blocks = [
        (row.source_key, row.first_block + offset)
        for row in assignments
        for offset in range(row.n_blocks)
    ]
    assert sorted(blocks) == [
        (source, block) for source, quota in quotas.items() for block in range(quota)
    ]
    shard_sizes = Counter(row.shard for row in assignments for _ in range(row.n_blocks))
    assert (
        sorted(shard_sizes) == list(range(n_shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    return assignments


@pytest.mark.parametrize("shards", [1, 5, 70])
def test_split_quotas_assigns_each_block_exactly_once(spark, shards):
    assign_shards_and_verify(spark, {1: 3000, 2: 601, 3: 0, 4: 2}, shards)


def test_split_quotas_handles_nested_source_groups(spark):
    assign_shards_and_verify(
        spark, {source: source % 7 for source in range(60)}, 5, family_sources=4
    )


def test_shard_variance_matches_full_shuffle_with_many_sources(spark):
    quotas = {0: 20_000} | {source: 1 + source % 3 for source in range(1, 20_001)}
    hot_source_counts = [
        row.n_blocks
        for row in assign_shards_and_verify(spark, quotas, 200)
        if row.source_key == 0
    ]
    assert len(hot_source_counts) == 200 and pvariance(
        hot_source_counts
    ) == pytest.approx(300 * (1 / 3) * (2 / 3), rel=0.3)


def test_excess_over_cap_is_redistributed_and_order_is_deterministic(spark):
    sources = ["big"] * 900 + ["mid"] * 80 + ["tiny"] * 10 + ["unweighted"] * 10
    docs_df = spark.createDataFrame(
        enumerate(sources), "doc_id long, source string"
    ).withColumn("text", lit("a b"))
    weight_rows = [("big", 3), ("mid", 1), ("mid", 1), ("tiny", 5), ("absent", 9)]
    weights_df = spark.createDataFrame(weight_rows, "source string, weight int")
    config = MixConfig(block_words=4, shard_blocks=125)
    mix = plan_mix(docs_df, weights_df, config)
    rows = mix.by_shard().collect()
    assert Counter(row.document.source for row in rows) == {
        "big": 730,
        "mid": 240,
        "tiny": 30,
    }
    assert [row.shard for row in rows] == [
        shard for shard in range(4) for _ in range(250)
    ]
    assert all(
        35 <= n <= 85
        for n in Counter(
            row.shard for row in rows if row.document.source == "mid"
        ).values()
    )
    assert (
        plan_mix(docs_df.repartition(7), weights_df, config).by_shard().collect()
        == rows
    )


def test_handles_edge_case_rows(odd):
    mix = queries.standard_mix(odd)
    assert_matches_mixing_weights(deduplicate_by_doc_id(odd), mix.summary())
    assert mix.documents().columns == odd.columns
    sample_counts = Counter(row.doc_id for row in mix.documents().collect())
    assert sample_counts == {
        row.doc_id: len(row.shards) for row in mix.summary().collect() if row.shards
    }


def test_handles_empty_texts_and_empty_input(odd, nothing):
    empty_text_mix = queries.standard_mix(odd.filter("doc_id IN (1, 2)"))
    assert collect_by_id(empty_text_mix.summary(), "target", "taken") == {
        1: (0, 0),
        2: (0, 0),
    }
    assert queries.standard_mix(nothing).summary().isEmpty()


def test_query_matches_mixing_weights_on_sample_data(spark, sample_dir):
    assert_matches_mixing_weights(
        read_table(spark, sample_dir, "documents"),
        queries.source_mix(spark, sample_dir),
    )
