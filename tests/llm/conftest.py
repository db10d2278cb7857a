import os

import pyarrow.parquet
import pytest
from tokenizers import Tokenizer

from airtally.llm.tokenizer import DEFAULT_FILE
from airtally.sources.scratch import materialize
from tests.llm.samples import create_edge_case_df


@pytest.fixture(scope="session")
def odd(spark):
    return materialize(create_edge_case_df(spark))


@pytest.fixture(scope="session")
def nothing(odd):
    return materialize(odd.limit(0))


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    table = pyarrow.parquet.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that converts a whole text to token IDs with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
