import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from airtally.llm import queries
from airtally.llm.buckets import unpack
from airtally.llm.prefix_free import PrefixFreeParser
from airtally.llm.suffix_dedup import (
    _SHARED_KEY_DTYPE,
    _OCCURRENCE_DTYPE,
    _SuffixDedupJob,
    remove_repeated_strings,
)
from tests.llm.samples import (
    collect_by_id,
    create_docs_df,
    make_edge_case_texts,
    generate_text,
)


def brute_force_suffix_dedup(texts, min_match_bytes=50):
    first_seen, results = {}, {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_match_bytes + 1):
            if (
                first_seen.setdefault(data[start : start + min_match_bytes], doc_id)
                < doc_id
            ):
                removal_mask[start : start + min_match_bytes] = b"x" * min_match_bytes
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        results[doc_id] = (
            len(data),
            spans,
            bytes(byte for byte, removed in zip(data, removal_mask) if not removed),
        )
    return results


def collect_dedup_results(df):
    return collect_by_id(df, "n_bytes", "spans", "kept")


def test_matches_are_byte_exact(spark):
    text = "".join(f"{i:03d}" for i in range(40))
    texts = {
        1: text,
        2: f"[{text[10:59]}]",
        3: f"<{text[10:60]}>",
        4: text[70:] + text[:50],
        5: "q" * 200,
        6: "é" + "x" * 49,
        7: "©" + "x" * 49,
        8: text[:25],
        9: text[25:50],
    }
    actual = collect_dedup_results(
        remove_repeated_strings(
            create_docs_df(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
        )
    )
    assert actual == brute_force_suffix_dedup(texts)
    assert {doc_id: row[1:] for doc_id, row in actual.items() if row[1]} == {
        3: ([(1, 51)], b"<>"),
        4: ([(0, 100)], b""),
        7: ([(1, 51)], b"\xc2"),
    }


@pytest.mark.parametrize("match", [12, 33, 50, 100])
def test_highly_repetitive_text_with_dense_triggers(spark, match):
    rng = random.Random(match)
    fragments = [
        "".join(rng.choices("ab\x00", k=rng.randint(1, 2 * match))) for _ in range(12)
    ]
    fragments += ["a" * match, "ab" * match, "\x00" * match, generate_text(1, 30)]
    texts = {
        doc_id: "".join(
            fragment[rng.randrange(4) :]
            for fragment in rng.choices(fragments, k=rng.randrange(6))
        )
        for doc_id in range(-100, 300)
    }
    assert collect_dedup_results(
        remove_repeated_strings(create_docs_df(spark, texts), match, bucket_bytes=4000)
    ) == brute_force_suffix_dedup(texts, match)


def test_within_slice_matches_can_contain_cross_slice_matches(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    texts = {}
    for i in range(200):
        text = generate_text(i, 20).encode("ascii", "ignore").decode()[:52]
        texts.update(enumerate([text[1:51], text[:50], text[2:], text], 4 * i))
    assert collect_dedup_results(
        remove_repeated_strings(create_docs_df(spark, texts))
    ) == brute_force_suffix_dedup(texts)


def test_handles_long_run_of_one_byte(spark):
    actual = collect_dedup_results(
        remove_repeated_strings(
            create_docs_df(spark, {1: "z" * 300_000, 2: "a" + "z" * 300_000})
        )
    )
    assert actual[1][1] == [] and actual[2] == (300_001, [(1, 300_001)], b"a")


def test_repeats_within_document_are_all_removed_or_all_kept(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    phrase = generate_text(1, 12)
    other_phrase = generate_text(2, 12)
    texts = {
        1: phrase[5:70] + "=" * 50,
        2: "".join(f"{phrase}{i}{other_phrase}" for i in range(400)),
        3: "=" * 5000 + "-" * 5000 + "=" * 49,
        4: other_phrase + "-" * 50,
    }
    assert collect_dedup_results(
        remove_repeated_strings(create_docs_df(spark, texts))
    ) == brute_force_suffix_dedup(texts)


def test_repeated_phrase_is_routed_for_comparison_once_per_slice():
    job = _SuffixDedupJob(PrefixFreeParser(50), 8)
    batch = pa.record_batch({"doc_id": [1], "text": ["z" * 100_000]})
    (occurrences,) = job.sight_triggers(batch)
    (shared_trigger,) = unpack(
        job.find_shared_triggers(unpack(occurrences, _OCCURRENCE_DTYPE)),
        _SHARED_KEY_DTYPE,
    )
    (excerpts,) = job.cut_excerpts(
        batch.append_column("keys", pa.array([[shared_trigger["key"]]]))
    )
    (routed_phrases,) = job.route_phrases(excerpts)
    assert np.count_nonzero(unpack(routed_phrases, job.phrase_record)["open"]) == 1


def test_handles_edge_case_rows_and_empty_input(odd, nothing):
    assert collect_dedup_results(
        remove_repeated_strings(odd)
    ) == brute_force_suffix_dedup(make_edge_case_texts())
    assert remove_repeated_strings(nothing).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    result_df = queries.without_repeated_strings(spark, sample_dir)
    assert collect_by_id(
        result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == {
        doc_id: (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, kept_bytes) in brute_force_suffix_dedup(
            sample_texts
        ).items()
    }
