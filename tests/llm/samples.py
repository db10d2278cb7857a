"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "row",
    "size",
    "kept",
    "words",
    "hash",
    "spans",
    "keys",
    "block",
    "shard",
    "n_words",
    "_place",
    "a.b",
)
_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "tu",
    "ren",
    "sa",
    "vé",
    "ño",
    "Di",
    "pol",
    "ü",
    "x7",
    "be",
    "nor",
    "qui",
    "fa",
]


def generate_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    """Generate `n_words` random words, grouped into eight-word sentences."""
    return " ".join(
        word + "." * (i % 8 == 7)
        for i, word in enumerate(generate_words(seed, n_words))
    )


def create_docs_df(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    rows = list(texts.items())
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string")


def make_edge_case_rows() -> list[tuple[int | None, str | None, str | None]]:
    """Build rows with nulls in each column, empty and very long texts, a duplicate, an ID conflict and extreme IDs."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n ", "b"),
        (4, generate_text(4, 60), "a"),
        (4, generate_text(4, 60), "a"),
        (5, "b " + generate_text(5, 40), "b"),
        (5, "a " + generate_text(6, 40), None),
        (None, generate_text(7, 50), "a"),
        (None, None, None),
        (6, generate_text(8, 150_000), "c"),
        (7, "\x00 😀 ǅ İ <|endoftext|> it's", "é"),
        (-(2**63), generate_text(9, 30), "b"),
        (2**63 - 1, generate_text(9, 30), "b"),
    ]


def make_edge_case_texts() -> dict[int, str | None]:
    """Return the `make_edge_case_rows` texts by non-null ID, as seen by operators that deduplicate on ID."""
    sorted_rows = sorted(
        (row for row in make_edge_case_rows() if row[0] is not None),
        key=lambda row: row[1] or "",
        reverse=True,
    )
    return {doc_id: text for doc_id, text, _ in sorted_rows}


def create_edge_case_df(spark: SparkSession) -> DataFrame:
    df = spark.createDataFrame(
        make_edge_case_rows(), "doc_id long, text string, source string"
    )
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by the first column of `df`, asserting that the keys are unique."""
    rows = df.collect()
    values_by_id = {row[0]: tuple(row[name] for name in columns) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id
