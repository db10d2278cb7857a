import hashlib
import re

import pytest

from airtally.llm import queries
from airtally.llm.corpus import read_table
from airtally.llm.decontamination import (
    find_contamination,
    remove_contaminated,
    remove_contaminated_passages,
)
from tests.llm.samples import (
    collect_by_id,
    create_docs_df,
    make_edge_case_texts,
    generate_text,
    generate_words,
)


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(texts, items):
    ngram_index = {}
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(
                "" if item_id is None else str(item_id)
            )
    results = {}
    for doc_id, text in texts.items():
        words = split(text)
        hit_positions = set()
        item_ids = set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(words) - ngram_size + 1):
                if matched_ids := ngram_index.get(
                    tuple(words[start : start + ngram_size])
                ):
                    hit_positions.update(range(start, start + ngram_size))
                    item_ids |= matched_ids
        results[doc_id] = (
            len(words),
            sorted(hit_positions),
            sorted(item_ids),
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        )
    return results


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def collect_contamination_results(result_df):
    return collect_by_id(result_df, "n_words", "hit_words", "item_ids", "contaminated")


@pytest.mark.parametrize("limits", [{}, {"max_broadcast_bytes": 5000}])
def test_matches_ngrams_of_any_length_at_any_offset(spark, limits):
    passage = generate_words(1, 30)
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[5:18])),
        (2, "Élan, VITAL"),
        (3, "zzz"),
    ]
    items += [(4, "?!"), (5, None)]
    texts = {
        offset: " ".join(generate_words(offset, offset) + passage[3:20])
        for offset in (0, 243, 250, 255, 256, 512)
    }
    texts |= {
        1: " ".join(passage[:12]),
        2: "élan vital",
        3: "x Élan--vital_ZZZ",
        4: "Élan",
    }
    result_df = find_contamination(
        create_docs_df(spark, texts),
        create_benchmark_df(spark, items + items[:1]),
        **limits,
    )
    assert collect_contamination_results(result_df) == brute_force_contamination(
        texts, items
    )


def test_five_percent_overlap_counts_as_contaminated(spark):
    docs_df = create_docs_df(
        spark, {1: "zzz " + generate_text(1, 19), 2: "zzz " + generate_text(2, 20)}
    )
    assert list(
        collect_by_id(
            remove_contaminated(docs_df, create_benchmark_df(spark, [(1, "zzz")]))
        )
    ) == [2]


def test_removes_contaminated_passages_from_original_text(spark):
    docs_df = create_docs_df(
        spark,
        {1: "- Keep THIS, Red; Fox! and\nthat", 2: "red fox", 3: "A red hen.", 4: None},
    )
    cleaned_df = remove_contaminated_passages(
        docs_df, create_benchmark_df(spark, [(1, "red fox")])
    )
    assert collect_by_id(cleaned_df, "text") == {
        1: ("- Keep THIS, and\nthat",),
        2: ("",),
        3: ("A red hen.",),
        4: (None,),
    }


def test_handles_edge_case_rows(spark, odd):
    items = [(None, generate_text(4, 20)), (1, make_edge_case_texts()[6][-200:])]
    assert collect_contamination_results(
        find_contamination(odd, create_benchmark_df(spark, items))
    ) == brute_force_contamination(make_edge_case_texts(), items)
    filtered_df = remove_contaminated(odd, create_benchmark_df(spark, items))
    cleaned_df = remove_contaminated_passages(odd, create_benchmark_df(spark, items))
    assert filtered_df.columns == cleaned_df.columns == odd.columns
    assert (
        set(collect_by_id(filtered_df))
        == set(collect_by_id(cleaned_df)) - {4}
        == set(make_edge_case_texts()) - {4}
    )


def test_handles_empty_input(spark, nothing):
    assert find_contamination(nothing, create_benchmark_df(spark, [(1, "a")])).isEmpty()
    assert collect_contamination_results(
        find_contamination(
            create_docs_df(spark, {1: "a b"}), create_benchmark_df(spark, [])
        )
    ) == {1: (2, [], [], False)}


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    expected = brute_force_contamination(
        sample_texts, read_table(spark, sample_dir, "benchmark").collect()
    )
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert collect_by_id(result_df, *result_df.columns[1:]) == {
        doc_id: (
            n_words,
            len(hit_positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, (n_words, hit_positions, item_ids, contaminated) in expected.items()
    }
    assert any(row[-1] for row in expected.values())
