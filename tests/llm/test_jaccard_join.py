import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from airtally.llm import queries
from airtally.llm.jaccard_join import JaccardJoin
from airtally.llm.lsh_forest import LSHForest
from tests.llm.samples import (
    collect_by_id,
    create_docs_df,
    make_edge_case_texts,
    generate_words,
)


def brute_force_jaccard_join(texts):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().encode().split()
        shingle_sets[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    class_ids, link_counts = {doc_id: doc_id for doc_id in shingle_sets}, Counter()
    for (left_id, right_id), overlap in overlaps.items():
        if 5 * overlap >= 4 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            link_counts.update((left_id, right_id))
            low, high = sorted((class_ids[left_id], class_ids[right_id]))
            if low != high:
                class_ids = {
                    doc_id: low if class_id == high else class_id
                    for doc_id, class_id in class_ids.items()
                }
    return {doc_id: (class_ids[doc_id], link_counts[doc_id]) for doc_id in shingle_sets}


def get_representative_ids(texts):
    return {class_id for class_id, _ in brute_force_jaccard_join(texts).values()}


@pytest.fixture(scope="module")
def families():
    """Build a large near-duplicate cluster with outliers, a chain, exact duplicates and texts sharing a passage."""
    rng = random.Random(1)
    base_words = generate_words(1, 120)
    chain_words = generate_words(2, 400)
    texts = []
    for n in range(90):
        replacements = dict.fromkeys(
            rng.sample(range(120), rng.choice([1, 1, 1, 2, 3])), f"new{n}"
        )
        texts.append([replacements.get(i, word) for i, word in enumerate(base_words)])
    texts += [chain_words[start : start + 104] for start in range(0, 290, 10)]
    texts += [texts[3]] * 40 + [
        generate_words(3, 60) + generate_words(100 + n, 25) for n in range(40)
    ]
    rng.shuffle(texts)
    return {doc_id: " ".join(words) for doc_id, words in enumerate(texts)}


def test_threshold_is_inclusive_and_exact_duplicates_count_as_links(spark):
    words = generate_words(1, 104)
    texts = {
        1: words,
        2: words[:84],
        3: words[21:],
        4: words,
        5: ["Two", "Words"],
        6: ["two\n", "words"],
        7: ["two"],
    }
    result_df = JaccardJoin().classes(
        create_docs_df(
            spark, {doc_id: " ".join(text) for doc_id, text in texts.items()}
        )
    )
    expected = {
        1: (1, 2),
        2: (1, 2),
        3: (3, 0),
        4: (1, 2),
        5: (5, 1),
        6: (5, 1),
        7: (7, 0),
    }
    assert collect_by_id(result_df, "class_id", "n_links") == expected


@pytest.mark.parametrize("block_docs", [1024, 8])
def test_finds_all_links_across_blocks(spark, families, block_docs):
    join = JaccardJoin(block_docs=block_docs)
    docs_df = create_docs_df(spark, families)
    assert collect_by_id(
        join.classes(docs_df), "class_id", "n_links"
    ) == brute_force_jaccard_join(families)
    assert set(
        collect_by_id(join.keep_one_per_class(docs_df))
    ) == get_representative_ids(families)


def test_counts_near_duplicates_without_pairwise_comparison(spark, monkeypatch):
    base_words = generate_words(1, 150)
    original_verify = JaccardJoin._verify
    probe_counts = []
    texts = {
        n: " ".join([*base_words[: n % 150], f"new{n}", *base_words[n % 150 + 1 :]])
        for n in range(600)
    }

    def verify_spy(join, texts_df, members_df, probes_df):
        probe_counts.append(probes_df.count())
        return original_verify(join, texts_df, members_df, probes_df)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    result_df = JaccardJoin(block_docs=50).classes(create_docs_df(spark, texts))
    assert collect_by_id(result_df, "class_id", "n_links") == dict.fromkeys(
        texts, (0, 599)
    )
    assert probe_counts == [0]


def test_compares_texts_exceeding_block_size_without_truncation(spark):
    texts = {n: " ".join(generate_words(1, 300)[n:]) for n in (0, 1, 50, 120)}
    result_df = JaccardJoin(block_shingles=40).classes(create_docs_df(spark, texts))
    assert collect_by_id(result_df, "class_id", "n_links") == brute_force_jaccard_join(
        texts
    )


@pytest.mark.parametrize(
    "forest", [LSHForest(recall=0.9999, trees=32), LSHForest(recall=0.9, trees=6)]
)
def test_lsh_meets_target_recall_at_threshold(forest):
    hashes = np.random.default_rng(0).integers(0, 2**64, (600, 100), np.uint64)
    shingle_sets = np.concatenate([hashes[:, :90], hashes[:, 10:]])
    labels = forest.labels(
        shingle_sets.ravel(), np.arange(0, shingle_sets.size + 1, 90)
    )
    levels = list(forest.candidates(labels, np.eye(1200, k=600, dtype=bool)))
    assert len(levels) > 1
    assert sum(len(left) for left, _ in levels) >= 600 * forest.recall


def test_lsh_search_stops_when_leaves_cover_all_pairs():
    assert (
        len(
            list(
                LSHForest().candidates(
                    np.ones((3, 48), np.int64), np.tri(3, k=-1, dtype=bool)
                )
            )
        )
        == 1
    )
    with pytest.raises(ValueError):
        LSHForest(threshold=0.1, trees=4)


def test_handles_edge_case_rows(odd):
    assert collect_by_id(
        JaccardJoin().classes(odd), "class_id", "n_links"
    ) == brute_force_jaccard_join(make_edge_case_texts())
    deduplicated_df = JaccardJoin().keep_one_per_class(odd)
    assert deduplicated_df.columns == odd.columns
    assert set(collect_by_id(deduplicated_df)) == get_representative_ids(
        make_edge_case_texts()
    )


def test_handles_empty_input(nothing):
    assert JaccardJoin().classes(nothing).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    assert collect_by_id(
        queries.similar_documents(spark, sample_dir), "class_id", "n_links"
    ) == brute_force_jaccard_join(sample_texts)
