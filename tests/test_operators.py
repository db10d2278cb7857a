"""Tests comparing the generic operators to brute-force results, sized so each group spans many blocks and passes."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, count, desc

from airtally.operators import intervals
from airtally.operators.dedup import first_per_key, tie_break_order, min_row_per_key
from airtally.operators.fuzzy import find_fuzzy_matches
from airtally.operators.graphs import connected_components, resolve_chains
from airtally.operators.median import exact_medians
from airtally.operators.ranking import add_global_rank, top_rows
from tests import brute_force
from tests.builders import create_df, collect_sorted_rows


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def spans(rng):
    starts = [(rng.choice("aab"), rng.randrange(-500, 3000)) for _ in range(400)]
    rows = [
        (feed, start, start + rng.choice([1, 1, 2, 5, 5, 10] * 8 + [170]))
        for feed, start in starts
    ]
    return rows + rows[:20]


def test_dedup_operators_keep_same_rows(spark):
    df = create_df(
        spark,
        "key string, a string, b int",
        [
            (None, None, 1),
            (None, "", 9),
            ("", "😀", 1),
            ("", "￮", None),
            ("", "￮", 3),
            ("x", None, None),
        ],
    )
    expected = [("", "￮", 3), ("x", None, None), (None, "", 9)]
    assert (
        collect_sorted_rows(first_per_key(df, ["key"], tie_break_order(["a", "b"])))
        == expected
    )
    assert collect_sorted_rows(min_row_per_key(df, ["key"], n=count("*"))) == [
        (*row, n) for row, n in zip(expected, [3, 1, 2])
    ]


def test_global_ranks_are_consecutive_across_partitions(spark, rng, settings):
    amounts = rng.sample(range(-100, 900), 300)
    df = create_df(spark, "amount long", [(amount,) for amount in amounts])
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        }
    )
    amounts_desc = sorted(amounts, reverse=True)
    ranked_df = add_global_rank(df, [desc("amount")], so_far=col("amount"))
    assert collect_sorted_rows(ranked_df) == list(
        zip(range(1, 301), amounts_desc, accumulate(amounts_desc))
    )
    assert collect_sorted_rows(top_rows(df, 3, [desc("amount")])) == list(
        zip([1, 2, 3], amounts_desc)
    )


@pytest.mark.parametrize("block_length", [7, 10_000])
def test_label_runs_matches_brute_force(spark, spans, block_length):
    expected, max_ends, run_starts = [], {}, {}
    for feed, start, end in sorted(spans):
        if feed not in max_ends or start > max_ends[feed] + 3:
            run_starts[feed] = start
        max_ends[feed] = max(max_ends.get(feed, end), end)
        expected.append((feed, start, end, run_starts[feed]))
    labelled_df = intervals.label_runs(
        create_df(spark, "feed string, start long, end long", spans),
        ["feed"],
        3,
        block_length,
    )
    assert (
        collect_sorted_rows(labelled_df, "feed", "start", "end", "run_start")
        == expected
    )


@pytest.mark.parametrize("block_length", [7, 10_000])
def test_find_overlaps_matches_brute_force(spark, spans, block_length):
    def count_overlaps(target_feed, target_start, target_end):
        return (
            sum(
                feed == target_feed and start < target_end and target_start < end
                for feed, start, end in spans
            )
            - 1
        )

    spans_with_counts = [(*span, count_overlaps(*span)) for span in spans]
    overlaps_df = intervals.find_overlaps(
        create_df(spark, "feed string, start long, end long", spans),
        ["feed"],
        block_length,
    )
    assert collect_sorted_rows(overlaps_df) == sorted(
        row for row in spans_with_counts if row[3]
    )


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, rng, accuracy):
    groups = {
        size: [rng.gauss(0, 5) for _ in range(size)]
        for size in (1, 2, 3, 4, 101, 20_000)
    }
    groups[0] = [1.0] * 500 + [2.0] * 500
    df = create_df(
        spark,
        "g int, x double",
        [(g, x) for g, values in groups.items() for x in values],
    ).repartition(5)
    expected = [
        (g, len(values), statistics.median(values))
        for g, values in sorted(groups.items())
    ]
    assert collect_sorted_rows(exact_medians(df, ["g"], "x", accuracy)) == expected


def test_connected_components_on_path_star_and_random_graphs(spark, rng):
    edges = list(pairwise(rng.sample(range(60), 60))) + [
        (199, leaf) for leaf in range(100, 160)
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)] + [
        (999, 999)
    ]
    expected = sorted(
        (node, min(component))
        for component in brute_force.components(edges)
        for node in component
    )
    assert (
        collect_sorted_rows(
            connected_components(create_df(spark, "a int, b int", edges))
        )
        == expected
    )


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    chain = list(pairwise(range(38)))
    cycle = [(100, 101), (101, 102), (102, 100)]
    path_to_cycle = [(98, 99), (99, 100)]
    resolved_df = resolve_chains(
        create_df(spark, "node int, successor int", chain + cycle + path_to_cycle)
    )
    unresolved_rows = [(node, None, None) for node in range(98, 103)]
    assert (
        collect_sorted_rows(resolved_df)
        == [(node, 37, 37 - node) for node in range(37)] + unresolved_rows
    )


def test_edit_distance_join_matches_brute_force(spark, rng):
    def apply_random_edits(word):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(word) + 1)
            word = (
                word[:index]
                + rng.choice(["", "A", "B", "C"])
                + word[index + rng.randrange(2) :]
            )
        return word

    words = {
        "".join(rng.choices("ABC", k=length))
        for length in [*range(15), 23, 60]
        for _ in range(4)
    }
    variants = {apply_random_edits(word) for word in sorted(words) for _ in range(12)}
    candidates_by_length = defaultdict(list)
    for word in words:
        for length in range(len(word) - 2, len(word) + 3):
            candidates_by_length[length].append(word)
    pairs = [
        (text, word) for text in variants for word in candidates_by_length[len(text)]
    ]
    pairs_with_distance = [(*pair, brute_force.edit_distance(*pair)) for pair in pairs]

    texts_df = create_df(spark, "text string", [(text,) for text in variants])
    candidates_df = create_df(spark, "candidate string", [(word,) for word in words])
    assert collect_sorted_rows(find_fuzzy_matches(texts_df, candidates_df)) == sorted(
        pair for pair in pairs_with_distance if pair[2] <= 2
    )
