import os
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airtally.llm import elias_fano, queries, token_counts
from airtally.llm.token_files import ShardReader, read_tokens, write_tokens
from airtally.llm.tokenizer import DEFAULT_FILE, Encoder
from tests.llm.samples import create_docs_df, make_edge_case_rows, generate_text

FRAGMENTS = [
    *"ab Z19.,'-\n\t\r\x00\x1c\x7f\x85\xa0é€  　語😀",
    " ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [DEFAULT_FILE, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=8,
        )
    )
    def assert_encodings_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        actual = [token_ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), min_size=1).map(sorted))
def test_elias_fano_round_trip(values):
    encoded = elias_fano.EliasFano(
        elias_fano.encode(np.array(values, np.uint64)) + b"more"
    )
    assert encoded.between(0, len(values)).tolist() == list(encoded) == values


def test_elias_fano_is_compact_and_supports_random_access():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2000, 5120))
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    assert 8 * encoded.n_bytes / len(values) < 2.2 + np.log2(1000)
    assert [encoded[index] for index in (0, 255, 256, 257, 5119)] == values[
        [0, 255, 256, 257, 5119]
    ].tolist()
    assert encoded.between(250, 1030).tolist() == values[250:1030].tolist()
    with pytest.raises(ValueError):
        elias_fano.encode(values[::-1])


def test_computes_totals_quantiles_and_truncated_totals_from_histogram(spark):
    lengths = [0, 2, 2, 2, 5, 5, 7, 9, 9, 20]
    histogram_df = token_counts.compute_length_histogram(
        create_docs_df(spark, dict(enumerate(" the" * n for n in lengths)))
    )
    assert sorted(histogram_df.collect()) == [
        (0, 1, 10, 61, 0.1, 0),
        (2, 3, 9, 61, 0.4, 18),
        (5, 2, 6, 55, 0.6, 36),
        (7, 1, 4, 45, 0.7, 44),
        (9, 2, 3, 38, 0.9, 50),
        (20, 1, 1, 20, 1.0, 61),
    ]
    assert token_counts.compute_totals(histogram_df).collect() == [(10, 61)]
    quantiles = token_counts.compute_quantiles(
        histogram_df, [0, 0.4, 0.41, 0.7, 1]
    ).collect()
    assert quantiles == [(0, 0), (0.4, 2), (0.41, 5), (0.7, 7), (1, 20)]
    assert token_counts.compute_truncated_totals(histogram_df, range(22)).collect() == [
        (limit, sum(min(n, limit) for n in lengths), sum(n > limit for n in lengths))
        for limit in range(22)
    ]


def test_histogram_handles_edge_case_rows_and_empty_input(odd, nothing, encode):
    actual = (
        token_counts.compute_length_histogram(odd)
        .select("n_tokens", "n_docs")
        .collect()
    )
    assert dict(actual) == Counter(
        len(encode(text)) for _, text, _ in make_edge_case_rows()
    )
    empty_df = token_counts.compute_length_histogram(nothing)
    assert token_counts.compute_totals(empty_df).collect() == [(0, 0)]
    assert token_counts.compute_quantiles(empty_df, [0.5]).collect() == [(0.5, None)]
    assert token_counts.compute_truncated_totals(empty_df, [8]).collect() == [(8, 0, 0)]


def test_token_files_round_trip_edge_case_rows(spark, odd, encode, tmp_path):
    output_dir = str(tmp_path / "with space 100%")
    write_tokens(odd, output_dir)
    rows = sorted(
        (doc_id, text or "")
        for doc_id, text, _ in make_edge_case_rows()
        if doc_id is not None
    )
    actual = read_tokens(spark, output_dir).orderBy("start").collect()
    assert [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual] == [
        (doc_id, [*encode(text), 2]) for doc_id, text in rows
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_tokens(odd, output_dir)


def test_token_files_round_trip_empty_input(spark, nothing, tmp_path):
    assert write_tokens(nothing, str(tmp_path)).isEmpty()
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_shards_roll_over_and_support_random_access(spark, settings, encode, tmp_path):
    settings({"spark.sql.shuffle.partitions": "1"})
    body = generate_text(1, 300)
    texts = {3 * i: f"{i} {body}" for i in range(3000)}
    manifest = (
        write_tokens(
            create_docs_df(spark, texts), str(tmp_path), end_id=70_000, shard_tokens=1
        )
        .sort("start")
        .collect()
    )
    assert len(manifest) > 1 and sum(entry.n_docs for entry in manifest) == 3000
    entry = manifest[1]
    assert entry.start == manifest[0].n_tokens
    assert (tmp_path / f"{entry.shard}.index").stat().st_size < 2.2 * entry.n_docs
    shard = ShardReader(str(tmp_path), entry.shard)
    doc_id = entry.first_doc_id + 900
    assert shard[shard.find(doc_id)].tolist() == [*encode(texts[doc_id]), 70_000]
    assert shard.find(doc_id + 1) is shard.find(-1) is shard.find(10**6) is None


def test_ignores_orphaned_files_from_failed_attempt(spark, tmp_path):
    (tmp_path / "lost.ids").write_bytes(b"\x01\x02\x03")
    write_tokens(create_docs_df(spark, {1: "a"}), str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).drop("ids").collect() == [(1, 0, 2)]


def test_queries_match_reference_encoding_on_sample_data(
    spark, sample_dir, sample_texts, encode
):
    tokens_by_doc = {
        doc_id: [*encode(text), 2] for doc_id, text in sorted(sample_texts.items())
    }
    starts = [0, *accumulate(map(len, tokens_by_doc.values()))]
    assert sorted(queries.stored_tokens(spark, sample_dir).collect()) == [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, token_ids), start in zip(tokens_by_doc.items(), starts)
    ]
    histogram_df = queries.token_lengths(spark, sample_dir).select("n_tokens", "n_docs")
    assert dict(histogram_df.collect()) == Counter(
        len(token_ids) - 1 for token_ids in tokens_by_doc.values()
    )
