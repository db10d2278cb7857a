"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from airtally.markets import MARKETS
from airtally.plans import cycles, names
from airtally.plans.audit_files import AuditFile, in_files
from airtally.plans.mart import mart_from_folder, valid_spots
from airtally.plans.reconcile import reconcile_raw
from airtally.reports import dashboard
from airtally.sources.inputs import read_raw, table_path
from tests.compare import assert_same_rows, run_sql_statement


@pytest.fixture
def final_plan(capsys, settings):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def get_executed_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.fixture(scope="module")
def partitioned_dir(spark, tangled_dir, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("partitioned"))
    for market, df in read_raw(spark, tangled_dir).items():
        df.write.parquet(
            table_path(data_dir, market.raw_table), partitionBy="archivo_fuente"
        )
    return data_dir


def test_reconciliation_prunes_partitions_and_deduplicates_before_shuffle(
    spark, tangled_dir, partitioned_dir, final_plan
):
    spots_df = reconcile_raw(read_raw(spark, partitioned_dir))
    plan = final_plan(spots_df)

    partition_filters = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
    assert partition_filters and all(
        "20250309" in predicate for predicate in partition_filters
    )
    partial_group_limits = re.findall(r"WindowGroupLimit .* Partial", plan)
    assert (
        len(partial_group_limits)
        == plan.count("Exchange hashpartitioning")
        == len(MARKETS) + 1
    )
    assert_same_rows(spots_df, run_sql_statement("reconcile_audits", tangled_dir))


def test_new_cycle_scans_only_its_file_partitions(spark, partitioned_dir, final_plan):
    files = [
        AuditFile("BRASIL", "20250309"),
        AuditFile("BRASIL", "20250310"),
        AuditFile("MEXICO", "20250307"),
    ]
    plan = final_plan(
        cycles.extract_spot_keys(read_raw(spark, partitioned_dir)).filter(
            in_files(files)
        )
    )
    partition_filters = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
    assert [re.findall(r"2025\d{4}", predicate) for predicate in partition_filters] == [
        ["20250309", "20250310"],
        ["20250307"],
    ]


def test_report_prunes_unused_columns_and_lookup_joins(spark, tangled_dir, final_plan):
    unpriced_df = mart_from_folder(
        spark, tangled_dir, columns=["mercado", "hora_emision", "is_valid"]
    )
    assert all("/raw_" in file for file in unpriced_df.inputFiles())

    spots_df = valid_spots(
        mart_from_folder(
            spark, tangled_dir, None, ["marca_comercial", "costo_usd_final", "is_valid"]
        )
    )
    assert all(
        "version" not in spark.read.parquet(file).columns
        for file in spots_df.inputFiles()
    )
    ranking_plan = final_plan(dashboard.top_by_spend(spots_df, "marca_comercial"))
    # The price and brand lookups are joined, but the channel lookup is not.
    assert re.findall(r"\w+Join", ranking_plan) == ["BroadcastHashJoin"] * 2
    assert "TakeOrderedAndProject" in ranking_plan


def test_dictionary_too_large_to_broadcast_uses_skew_join(spark, settings, final_plan):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_key_expr = "string(IF(id % 3 = 0, 0, id % 5000)) AS marca_raw"
    spots_df = spark.range(90_000, numPartitions=8).selectExpr(
        skewed_key_expr, "md5(string(id)) AS version"
    )
    brands_df = spark.range(5000).selectExpr(
        "string(id) AS marca_raw", "'Acme' AS marca_comercial"
    )
    # By default, Spark skips skew join optimization when the join is followed by an aggregation on the join key.
    normalized_df = names.normalize_brands(spots_df, brands_df).distinct()
    assert "SortMergeJoin(skew=true)" in final_plan(normalized_df)
    assert normalized_df.filter("marca_comercial = 'Acme'").count() == 90_000
