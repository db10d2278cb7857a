import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col

from airtally.llm import queries
from airtally.llm.corpus import read_table
from airtally.llm.decision_list import Condition, Rule, learn_rules
from airtally.llm.quality_rules import (
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
)
from tests.llm.samples import (
    collect_by_id,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
    generate_words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def brute_force_quality_metrics(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_base_metrics_at_boundary_values(spark):
    phrase = " ".join(generate_words(1, 9))
    texts = {
        1: generate_text(1, 19),
        2: generate_text(1, 20),
        3: f"{phrase} {generate_text(2, 42)} {phrase}",
        4: f"{phrase} {generate_text(2, 41)} {phrase}",
        5: "a\n \na\r\n\n \na\x0b<b>\x0c\x1cé\na",
        6: "x " * 8,
        7: "x " * 9,
    }
    actual = collect_by_id(
        evaluate_quality(create_docs_df(spark, texts).coalesce(1), []), *BASE_COLUMNS
    )
    assert actual == {
        doc_id: brute_force_quality_metrics(text) for doc_id, text in texts.items()
    }
    assert [actual[doc_id][-2:] for doc_id in (1, 2, 3, 4)] == [
        (0, True),
        (0, False),
        (18, False),
        (18, True),
    ]


def test_learn_rules_finds_conjunctions_despite_noisy_labels():
    rng = np.random.default_rng(1)
    train, test = ({name: rng.random(4000) for name in "abcd"} for _ in range(2))

    def true_labels(features):
        return (features["a"] > 0.9) | ((features["b"] > 0.6) & (features["c"] <= 0.3))

    rules = learn_rules(train, true_labels(train) ^ (rng.random(4000) < 0.02))
    assert len(rules) <= 4
    assert (
        np.any([rule.holds(test) for rule in rules], axis=0) == true_labels(test)
    ).mean() > 0.98


def test_learns_no_rules_from_noise_or_constant_data():
    rng = np.random.default_rng(2)
    assert learn_rules({"a": rng.random(5000)}, rng.random(5000) < 0.05) == []
    assert learn_rules({"a": np.ones(10)}, np.arange(10) < 5) == []
    assert learn_rules({"a": np.arange(10.0)}, np.ones(10, bool)) == []


def test_first_matching_rule_is_reported_as_rejection_reason(spark):
    rules = [
        Rule((Condition("symbols_per_word", True, 0.5),)),
        Rule((Condition("stops_per_word", False, 0.01),)),
    ]
    texts = {
        1: "# ".join(generate_words(1, 30)),
        2: " ".join(generate_words(2, 30)),
        3: generate_text(3, 30),
    }
    assert collect_by_id(
        evaluate_quality(create_docs_df(spark, texts), rules), "kept", "rule"
    ) == {
        1: (False, "symbols_per_word > 0.5"),
        2: (False, "stops_per_word <= 0.01"),
        3: (True, None),
    }


def test_handles_edge_case_rows_and_labels(spark, odd, nothing):
    labels_df = spark.createDataFrame(
        [(4, 1), (4, 0), (None, 0), (5, None), (6, 1), (99, 0)],
        "doc_id long, quality int",
    )
    assert (
        learn_quality_rules(odd, labels_df)
        == learn_quality_rules(nothing, labels_df.limit(0))
        == []
    )
    actual = evaluate_quality(odd, []).select("doc_id", *BASE_COLUMNS).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, *brute_force_quality_metrics(text))
        for doc_id, text, _ in make_edge_case_rows()
    )
    filtered_df = filter_by_quality(odd, [])
    assert filtered_df.columns == odd.columns
    assert Counter(row[:3] for row in filtered_df.collect()) == Counter(
        r for r in make_edge_case_rows() if not brute_force_quality_metrics(r[1])[-1]
    )
    assert evaluate_quality(nothing, []).isEmpty()


def test_accuracy_on_held_out_labels(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    labels_df = read_table(spark, sample_dir, "labels")
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    evaluated_df = (
        evaluate_quality(docs_df, rules)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    keep_rates = dict(
        evaluated_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    actual = collect_by_id(
        queries.quality_verdicts(spark, sample_dir), *BASE_COLUMNS, "kept"
    )
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == {
        i: brute_force_quality_metrics(t) for i, t in sample_texts.items()
    }
    assert not any(base_failed and kept for *_, base_failed, kept in actual.values())
