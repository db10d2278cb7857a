"""Multi-step tests on synthetic data, where each step sees the warehouse state left by earlier steps."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from airtally import models
from airtally.jobs import queries as jobs
from airtally.markets import BRASIL, MARKETS
from airtally.quality import queries as audits
from airtally.reports import queries as reports
from airtally.sources.inputs import table_path
from airtally.streaming import queries as streams
from tests.builders import (
    LOADED_AT,
    append_parquet_file,
    make_brasil_row,
    to_csv_line,
    make_inbox_rows,
    make_mexico_row,
    create_raw_tables,
    collect_sorted_rows,
    write_input_tables,
)

BRANDS = ("EDITED", "DELETED", "BY HAND")


def make_daily_spots(file_id):
    return [
        make_brasil_row(file_id, f"{file_id[-1]}/8/2024", "10:00:00", marca=brand)
        for brand in BRANDS
    ]


def append_inbox_delivery(data_dir, file_id):
    lines = [to_csv_line(BRASIL, row) for row in make_daily_spots(file_id)]
    append_parquet_file(
        data_dir,
        "inbox_lines",
        make_inbox_rows(
            f"mercado_brasil_{file_id}.csv", lines, first_id=10 * int(file_id)
        ),
    )


def test_every_reader_sees_the_current_mart(spark, tmp_path, warehouse):
    base_edit = {
        "edited_at": LOADED_AT,
        "tabla": "ref_marcas",
        "nombre_nuevo": "Edited",
    }
    data_dir = write_input_tables(
        tmp_path / "inputs",
        raw_brasil=make_daily_spots("20240801") + make_daily_spots("20240802"),
        ref_marcas=[
            {"marca_raw": name, "marca_comercial": "Old"}
            for name in ("EDITED", "DELETED")
        ],
        ref_edits=[
            {**base_edit, "edit_id": 1, "accion": "upsert", "nombre_raw": "EDITED"},
            {**base_edit, "edit_id": 2, "accion": "delete", "nombre_raw": "DELETED"},
        ],
    )
    warehouse_dir = warehouse.root
    columns = ("archivo_fuente", "marca_comercial")

    def assert_mart_rows(file_ids, brand_names):
        expected_rows = sorted(
            (file_id, name) for file_id in file_ids for name in brand_names
        )
        assert (
            collect_sorted_rows(spark.table("airtally_marts.spots"), *columns)
            == expected_rows
        )
        assert (
            collect_sorted_rows(
                spark.read.parquet(f"{warehouse_dir}/marts/spots"), *columns
            )
            == expected_rows
        )
        return expected_rows

    jobs.build_mart(spark, data_dir, warehouse_dir)
    assert_mart_rows(["20240801", "20240802"], ["Old", "Old", "BY HAND"])
    with pytest.raises(FileNotFoundError, match="extracts/spots"):
        jobs.dashboard_refresh(spark, data_dir, warehouse_dir)
    jobs.export_mart_csv(spark, data_dir, warehouse_dir)
    jobs.relabel_mart(spark, data_dir, warehouse_dir)
    assert_mart_rows(["20240801", "20240802"], ["Edited", "DELETED", "BY HAND"])

    brand_names = ["Edited", "DELETED", "By hand"]
    append_parquet_file(
        data_dir, "ref_marcas", [{"marca_raw": "BY HAND", "marca_comercial": "By hand"}]
    )
    assert collect_sorted_rows(
        reports.top_brands(spark, data_dir, warehouse_dir), "marca_comercial"
    ) == sorted(zip(brand_names))
    append_inbox_delivery(data_dir, "20240803")
    jobs.daily_refresh(spark, data_dir, warehouse_dir)
    expected_rows = assert_mart_rows(["20240802", "20240803"], brand_names)
    assert (
        collect_sorted_rows(
            spark.read.csv(f"{warehouse_dir}/extracts/spots", header=True), *columns
        )
        == expected_rows
    )
    assert (
        collect_sorted_rows(spark.table("airtally_intermediate.with_brands"), *columns)
        == expected_rows
    )

    published_manifest = models.MART.table(warehouse).manifest()
    assert collect_sorted_rows(
        audits.current_audit_cycle(spark, warehouse_dir), "archivo_dia2"
    ) == [("20240803",)]
    assert collect_sorted_rows(
        audits.unmapped_names(spark, warehouse_dir).filter("nombre_raw <> 'SPORT2'"),
        "nombre_raw",
    ) == [("DELETED",)]
    assert audits.audit_cycle_summary(spark, warehouse_dir).count() == 2
    assert all(
        "/marts/spots/" in file
        for file in reports.top_brands(spark, warehouse_dir).inputFiles()
    )
    audits.run_checks(spark, data_dir, warehouse_dir)
    streams.stream_mart_refresh(spark, data_dir, warehouse_dir)
    assert models.MART.table(warehouse).manifest() == published_manifest

    append_inbox_delivery(data_dir, "20240804")
    assert streams.stream_audit_files(spark, data_dir, warehouse_dir).count() == 6
    streams.stream_mart_refresh(spark, data_dir, warehouse_dir)
    assert_mart_rows(["20240803", "20240804"], brand_names)


def test_incremental_run_does_not_scan_old_files(spark, tmp_path, warehouse):
    lookup_dir = write_input_tables(tmp_path / "dictionaries")
    data_dir = tmp_path / "inputs"
    for name in ("ref_canales", "ref_marcas"):
        spark.read.parquet(table_path(lookup_dir, name)).write.parquet(
            table_path(str(data_dir), name)
        )

    def append_raw_files(day_offsets):
        file_dates = [date(2024, 1, 1) + timedelta(n) for n in day_offsets]
        date_pairs = [
            (file_date, file_date - timedelta(lag_days))
            for file_date in file_dates
            for lag_days in (1, 2)
        ]
        brasil_rows = [
            make_brasil_row(f"{file_date:%Y%m%d}", f"{air_date:%d/%m/%Y}", "10:00:00")
            for file_date, air_date in date_pairs
        ]
        mexico_rows = [
            make_mexico_row(f"{file_date:%Y%m%d}", f"{air_date} 10:00:00")
            for file_date, air_date in date_pairs[-4:]
        ]
        for market, raw_df in create_raw_tables(
            spark, brasil_rows, mexico_rows
        ).items():
            raw_df.coalesce(1).write.parquet(
                table_path(str(data_dir), market.raw_table), "append", "archivo_fuente"
            )

    append_raw_files(range(60))
    for job in (jobs.reconcile_increment, jobs.merge_spot_history):
        job(spark, str(data_dir), warehouse.root)
    # Corrupt the old files so that any scan of them fails.
    for market in MARKETS:
        for file in sorted(
            Path(table_path(str(data_dir), market.raw_table)).glob("*/*.parquet")
        )[:-1]:
            file.write_bytes(b"ruined")

    append_raw_files([60])
    assert jobs.reconcile_increment(
        spark, str(data_dir), warehouse.root
    ).count() == 3 * (60 + 2)
    assert (
        jobs.merge_spot_history(spark, str(data_dir), warehouse.root).count() == 62 + 4
    )
    assert jobs.build_mart(spark, str(data_dir), warehouse.root).count() == 3 + 3
    assert (
        audits.audit_cycle_summary(spark, str(data_dir), warehouse.root).count()
        == 60 + 2
    )
