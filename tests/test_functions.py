"""Boundary-value tests for column expressions. The malformed values are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import DoubleType, LongType

from airtally.functions import classify, clock, text
from tests.builders import create_df


@pytest.fixture
def assert_maps(spark):
    """Return a helper that asserts a column function maps each key of `cases` to its value."""

    def check(column_fn, cases, input_type="string"):
        input_df = create_df(
            spark, f"given {input_type}", [(value,) for value in cases]
        )
        assert (
            dict(input_df.select("given", column_fn(F.col("given"))).collect()) == cases
        )

    return check


def test_day_first_date(assert_maps):
    valid_cases = {
        "04/03/2025": date(2025, 3, 4),
        "4/3/2025": date(2025, 3, 4),
        "29/02/2024": date(2024, 2, 29),
    }
    invalid_inputs = [
        "29/02/2025",
        "04/03/25",
        "2025-03-04",
        " 4/3/2025",
        "4/3/2025\n",
        "0/3/2025",
        "1/1/0000",
        "",
        None,
    ]
    assert_maps(clock.day_first_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_padded_time(assert_maps):
    valid_cases = {
        "23:59:59": "23:59:59",
        "9:05:00": "09:05:00",
        "0:0:0": "00:00:00",
        "10:5:7": "10:05:07",
    }
    invalid_inputs = [
        "24:00:00",
        "12:60:00",
        "12:00:60",
        "19:45",
        "21h30",
        "001:00:00",
        "9:05:00 ",
        "",
        None,
    ]
    assert_maps(clock.padded_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_local_time_ignores_offsets_and_daylight_saving(assert_maps):
    time_in_dst_gap = (date(2025, 3, 9), "02:30:00")
    valid_cases = {
        f"2025-03-09 02:30:00{suffix}": time_in_dst_gap
        for suffix in (" -06:00", " CST", "")
    }
    invalid_inputs = [
        "2025-02-30 10:00:00",
        "2025-03-09 25:00:00",
        "2025-03-09T02:30:00",
        "2025-03-07 7:05 -06:00",
        None,
    ]
    assert_maps(
        lambda col: struct(*clock.parse_datetime_prefix(col)),
        valid_cases | dict.fromkeys(invalid_inputs, (None, None)),
    )


def test_local_epoch_seconds_round_trip(assert_maps):
    seconds = [-86_401, -1, 0, 59, 3_600, 1_741_487_400, 253_402_300_799]
    assert_maps(
        lambda col: clock.to_local_epoch_seconds(*clock.from_local_epoch_seconds(col)),
        dict(zip(seconds, seconds)),
        "long",
    )


def test_file_date(assert_maps):
    invalid_inputs = ["20250229", "2025031", "202503011", ""]
    assert_maps(
        clock.file_date, {"20240229": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs)
    )


def test_strict_boolean(assert_maps):
    invalid_inputs = [" TRUE", "yes", "1", "t", "", None]
    assert_maps(
        text.strict_boolean,
        {"TRUE": True, "fAlSe": False} | dict.fromkeys(invalid_inputs),
    )


def test_parse_strict_number(assert_maps):
    integer_cases = {"30": 30, "-4": -4} | dict.fromkeys(
        ["30s", "30.5", "1e3", "9" * 20, " "]
    )
    assert_maps(lambda col: text.parse_strict_number(col, LongType()), integer_cases)
    double_cases = {"12.5": 12.5, "-3": -3.0, "1e3": 1000.0} | dict.fromkeys(
        ["1.234,5", "12,5", "30d", "NaN", "$4"]
    )
    assert_maps(lambda col: text.parse_strict_number(col, DoubleType()), double_cases)


def test_fold_name(assert_maps):
    assert_maps(
        text.fold_name,
        {"Peñón  São-João 2+": "PENONSAOJOAO2", "Ação": "ACAO", "®": "", None: None},
    )


def test_daypart(assert_maps):
    daypart_by_hour = (
        ["Primetime"] * 2 + ["Greytime"] * 6 + ["Day"] * 10 + ["Primetime"] * 6
    )
    assert_maps(
        classify.daypart, dict(enumerate(daypart_by_hour)) | {None: None}, "int"
    )


def test_duration_range(assert_maps):
    cases = {
        -1: "0-15",
        15: "0-15",
        16: "16-30",
        30: "16-30",
        31: "31-45",
        46: "46-60",
        60: "46-60",
        61: "61+",
    }
    assert_maps(classify.duration_range, cases | {None: None}, "long")


def test_radio_band(assert_maps):
    am_cases = dict.fromkeys(
        ["RADIO ITATIAIA BH", "Radio Sul am", "Radio America FM"], "RADIO_AM"
    )
    assert_maps(
        classify.radio_band,
        am_cases
        | dict.fromkeys(["AM 980", "Radio Itatiaia BH", "SAMBA FM", None], "RADIO_FM"),
    )


def test_medium_codes_are_market_specific(assert_maps):
    cases = {
        "Radio - AM": "RADIO_AM",
        "TC": "UNMAPPED_MEXICO_TC",
        "RD": "UNMAPPED_MEXICO_RD",
        None: None,
    }
    assert_maps(
        lambda code: classify.map_medium_code(lit("MEXICO"), code, lit("ONDA AM")),
        cases,
    )
