"""Tests for the provider audits, using synthetic data with hand-computed expected values."""

from datetime import date

from airtally.plans import cycles
from airtally.quality import files, provider
from tests.builders import (
    make_brasil_row,
    make_mexico_row,
    create_raw_tables,
    collect_sorted_rows,
)


def collect_uncovered_retractions(spark, airings_by_file):
    rows = [
        make_brasil_row(file_id, day, time)
        for file_id, airings in airings_by_file.items()
        for day, time in airings
    ]
    flags_df = cycles.cycle_flags(
        cycles.extract_spot_keys(create_raw_tables(spark, rows))
    )
    return collect_sorted_rows(
        provider.uncovered_retractions(flags_df), "fecha_emision", "retracted"
    )


def make_air_times(*days):
    return [(f"{day}/8/2024", "10:00:00") for day in days]


def test_retracted_day_within_coverage_is_not_flagged_as_uncovered(spark):
    assert (
        collect_uncovered_retractions(
            spark,
            {
                "20240815": make_air_times(1, 2, 7, 14),
                "20240816": make_air_times(2, 14, 15),
            },
        )
        == []
    )


def test_skipped_file_causes_uncovered_retraction_despite_outlier_on_same_date(spark):
    newer_airings = [*make_air_times(3, 14), ("2/8/2024", "23:00:00")]
    assert collect_uncovered_retractions(
        spark, {"20240815": make_air_times(1, 2, 3, 14), "20240817": newer_airings}
    ) == [(date(2024, 8, 2), 1)]


def test_early_outlier_causes_uncovered_retraction_on_true_edge_date(spark):
    older_airings = [("1/1/2024", "10:00:00"), *make_air_times(1, 2)]
    assert collect_uncovered_retractions(
        spark, {"20240815": older_airings, "20240816": make_air_times(2)}
    ) == [(date(2024, 8, 1), 1)]


def test_multi_city_airings_reports_cost_dropped_by_deduplication(spark):
    city_costs = [
        ("Belem", 10),
        ("Belem", 10),
        ("Sao Paulo", 1000),
        ("Sao Paulo", 1000),
        ("Vitoria", 0),
    ]
    brazilian_rows = [
        make_brasil_row(
            "20240901", "31/08/2024", "20:00:00", plaza=city, valor_dolar=cost
        )
        for city, cost in city_costs
    ]
    mexican_rows = [
        make_mexico_row("20240901", "2024-08-31 20:00:00", localidad=city)
        for city in ("Leon", "Puebla", None)
    ]
    mexican_rows += [
        make_mexico_row("20240901", "2024-08-31 21:00:00", localidad="Leon")
    ]
    multi_city_df = provider.multi_city_airings(
        create_raw_tables(spark, brazilian_rows, mexican_rows)
    )
    assert collect_sorted_rows(
        multi_city_df, "mercado", "spots", "extra_airings", "uncounted_cost"
    ) == [
        ("BRASIL", 1, 2, 1000 + 10),
        ("MEXICO", 1, 1, 10),
    ]


def test_reinstated_spot_is_reported_once_per_gap(spark):
    file_days_by_brand = {"back": "1346", "gone": "12", "steady": "123456"}
    rows = [
        make_brasil_row(f"2024090{day}", "31/08/2024", "10:00:00", marca=brand)
        for brand, days in file_days_by_brand.items()
        for day in days
    ]
    reinstated_df = provider.reinstated_spots(
        cycles.extract_spot_keys(create_raw_tables(spark, rows))
    )
    assert collect_sorted_rows(
        reinstated_df, "marca_raw", "dropped_in", "returned_in"
    ) == [
        ("back", "20240902", "20240903"),
        ("back", "20240905", "20240906"),
    ]


def test_file_id_with_invalid_date_fails_check(spark):
    rows = [
        make_brasil_row(file_id, None, None)
        for file_id in ("20240901", "20240901", "20240902", "20240231", "copy")
    ]
    assert collect_sorted_rows(
        files.file_id_report(
            create_raw_tables(spark, rows, [make_mexico_row("20240901", None)])
        )
    ) == [
        ("BRASIL", 4, 2, 2, "copy", False),
        ("MEXICO", 1, 1, 0, None, True),
    ]
