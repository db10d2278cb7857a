import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from airtally.llm.corpus import end_phase, read_table
from airtally.llm.token_files import read_tokens
from tests.llm.samples import generate_text, generate_words

CLEAN_DOCS = {doc_id: generate_text(doc_id, 100) for doc_id in range(24)}
DIRTY_DOCS = {
    **{30 + i: "### ".join(generate_words(30 + i, 60)) for i in range(6)},
    40: "too short",
    41: CLEAN_DOCS[1],
    42: CLEAN_DOCS[2] + " and a tail",
    43: f"{generate_text(43, 100)} {generate_text(99, 20)}",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents = [
        (doc_id, text, "abc"[doc_id % 3])
        for doc_id, text in (CLEAN_DOCS | DIRTY_DOCS).items()
    ]
    tables = {
        "documents": (documents, "doc_id long, text string, source string"),
        "labels": (
            [(i, int(i in CLEAN_DOCS)) for i in (*range(12), 30, 31, 32, 33)],
            "doc_id long, quality int",
        ),
        "benchmark": ([(1, generate_text(99, 20))], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def iter_stage_outputs(spark, docs_df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = end_phase(stage(spark, docs_df, data_dir))
        yield docs_df


def test_each_stage_consumes_previous_stage_output(spark, data_dir, encode, tmp_path):
    docs_df = read_table(spark, data_dir, "documents")
    quality_filtered, deduplicated, decontaminated, mixed, tokenized = (
        Counter(row.doc_id for row in stage_df.collect())
        for stage_df in iter_stage_outputs(spark, docs_df, data_dir)
    )
    assert quality_filtered == Counter([*CLEAN_DOCS, 41, 42, 43])
    assert deduplicated == Counter([*CLEAN_DOCS, 43])
    assert decontaminated == Counter(list(CLEAN_DOCS))
    assert Counter(doc_id % 3 for doc_id in mixed.elements()) == {0: 15, 1: 6, 2: 3}
    assert tokenized == mixed

    assert corpus_pipeline.run(spark, data_dir, str(tmp_path)).count() == 24
    token_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in token_rows] == [
        [*encode(CLEAN_DOCS[doc_id]), 2] for doc_id in sorted(mixed.elements())
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, odd, nothing, capsys, name, stage
):
    result_df = stage(spark, odd, data_dir)
    assert 6 in {row.doc_id for row in result_df.collect()}
    assert name == "token_files" or result_df.dtypes == odd.dtypes
    assert stage(spark, nothing, data_dir).isEmpty()
    result_df.explain()
    assert not re.search("CartesianProduct|NestedLoop", capsys.readouterr().out)
