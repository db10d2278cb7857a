"""Tests for parsing and ingesting delivery files. All lines, including malformed ones, are synthetic."""

import csv
import random

import pytest
from airtally.markets import BRASIL, MEXICO
from airtally.schemas import INBOX_LINES
from airtally.sources import deliveries
from tests.builders import to_csv_line, make_inbox_rows, create_df, collect_sorted_rows

BRAZILIAN_FILE = "mercado_brasil_20240901.csv"
MEXICAN_FILE = "mercado_mexico_20240901.csv"
VALID_CSV_LINE = to_csv_line(
    BRASIL, {"marca": "ACME", "duracion": 30, "valor_dolar": 12.5}
)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_special_characters_round_trip_through_csv(spark, quoting):
    rng = random.Random(quoting)
    chars = [
        '"',
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "\n",
        "\r",
        "#",
        "\0",
        "\uffff",
        "'",
        "é",
        "😀",
        "a",
    ]
    columns = ["pais", "fecha", "version", "es_primera"]
    records = [
        {name: "".join(rng.choices(chars, k=rng.randrange(5))) for name in columns}
        for _ in range(3000)
    ]
    lines_df = create_df(
        spark,
        INBOX_LINES,
        make_inbox_rows(
            BRAZILIAN_FILE, [to_csv_line(BRASIL, row, quoting) for row in records]
        ),
    )
    parsed = collect_sorted_rows(
        deliveries.parse_records(lines_df, BRASIL), "line_id", "outcome", *columns
    )
    assert parsed == [
        (n, "loaded", *(row[name] or None for name in columns))
        for n, row in enumerate(records, 1)
    ]


def test_malformed_lines_do_not_fail_job_or_corrupt_next_line(spark):
    rng = random.Random(9)
    quoted_line = VALID_CSV_LINE.replace("ACME", '"A ""B"", C"')
    bad_lines = [
        "".join(rng.choices('"",,\\ \r\n\0a\uffff', k=rng.randrange(1, 18)))
        for _ in range(5000)
    ]
    lines_df = create_df(
        spark,
        INBOX_LINES,
        make_inbox_rows(
            BRAZILIAN_FILE,
            [line for bad_line in bad_lines for line in (bad_line, quoted_line)],
        ),
    )
    parsed = collect_sorted_rows(
        deliveries.parse_records(lines_df, BRASIL), "line_id", "outcome", "marca"
    )
    assert {outcome for _, outcome, _ in parsed[0::2]} == {"bad"}
    assert {row[1:] for row in parsed[1::2]} == {("loaded", 'A "B", C')}


def test_lines_are_validated_independently(spark):
    expected = {
        VALID_CSV_LINE: ("loaded", None),
        VALID_CSV_LINE.replace("ACME", 'PIZZA 12"'): ("loaded", None),
        VALID_CSV_LINE.replace("ACME", '"' + 'bla, ""bla"" ' * 30_000 + '"'): (
            "loaded",
            None,
        ),
        "," * 18: ("loaded", None),
        ",".join(BRASIL.record_schema.names): ("skipped", None),
        "": ("skipped", None),
        None: ("skipped", None),
        " ": ("bad", "not 19 fields"),
        VALID_CSV_LINE[:-1]: ("bad", "not 19 fields"),
        VALID_CSV_LINE + ",": ("bad", "not 19 fields"),
        "," * 30_000: ("bad", "not 19 fields"),
        VALID_CSV_LINE.replace("ACME", '"ACME'): ("bad", "not 19 fields"),
        VALID_CSV_LINE.replace("30", "30s"): ("bad", "unreadable number in duracion"),
        VALID_CSV_LINE.replace("12.5", '"12,5"'): (
            "bad",
            "unreadable number in valor_dolar",
        ),
    }
    parsed_df = deliveries.parse_records(
        create_df(spark, INBOX_LINES, make_inbox_rows(BRAZILIAN_FILE, list(expected))),
        BRASIL,
    )
    assert {
        row.line_text: (row.outcome, row.reason) for row in parsed_df.collect()
    } == expected


def test_file_name_requires_exact_pattern_and_valid_date(spark):
    invalid_names = [
        "mercado_brasil_20250229.csv",
        "Mercado_brasil_20240901.csv",
        "mercado_chile_20240901.csv",
    ]
    invalid_names += [
        BRAZILIAN_FILE + "\n",
        BRAZILIAN_FILE + ".bak",
        "mercado_brasil_120240901.csv",
        "",
    ]
    lines_df = create_df(
        spark,
        INBOX_LINES,
        [
            line
            for name in [MEXICAN_FILE, *invalid_names]
            for line in make_inbox_rows(name, [VALID_CSV_LINE])
        ],
    )
    parsed = {
        row.file_name: (row.mercado, row.archivo_fuente)
        for row in deliveries.parse_file_name(lines_df).collect()
    }
    assert parsed == {MEXICAN_FILE: ("MEXICO", "20240901")} | dict.fromkeys(
        invalid_names, (None, None)
    )


def test_parsing_is_independent_of_record_length(spark):
    expected_brands = {
        "ACME": "ACME",
        '"A, ""B"""': 'A, "B"',
        '"ACME" SA': '"ACME" SA',
        '"ACME" ': '"ACME" ',
        "A,B": None,
    }
    cases = [
        (raw_brand, length)
        for raw_brand in expected_brands
        for length in (100, 21_000, 300_000)
    ]
    lines = [
        to_csv_line(MEXICO, {"marca": "@", "version": "y," * (n // 2)}).replace(
            "@", brand
        )
        for brand, n in cases
    ]
    parsed_df = deliveries.parse_records(
        create_df(spark, INBOX_LINES, make_inbox_rows(MEXICAN_FILE, lines)), MEXICO
    )
    for (raw_brand, length), row in zip(
        cases, parsed_df.orderBy("line_id").collect(), strict=True
    ):
        if expected_brands[raw_brand]:
            assert (row.outcome, row.marca, len(row.version)) == (
                "loaded",
                expected_brands[raw_brand],
                length,
            )
        else:
            assert (row.outcome, row.reason) == ("bad", "not 17 fields")
