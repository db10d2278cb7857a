"""Audits of deliveries and raw files, to detect upstream changes before they reach the mart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    get,
    isnotnull,
    lead,
    least,
    length,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from airtally.functions import clock
from airtally.functions.measures import total
from airtally.markets import MARKETS, Market, RawTables
from airtally.operators.joins import lookup, stack
from airtally.plans import staging
from airtally.plans.cycles import AUDIT_FILE_KEY
from airtally.sources import deliveries
from airtally.sources.deliveries import DELIVERY_KEY
from airtally.sources.scratch import materialize


def delivery_report(lines: DataFrame) -> DataFrame:
    """Return one row per delivery with its file name validity, line counts by outcome and a resend flag."""
    parsed = [
        deliveries.parse_records(lines, market).select(*DELIVERY_KEY, "outcome")
        for market in MARKETS
    ]
    outcomes = (deliveries.SKIPPED, deliveries.BAD, deliveries.LOADED)
    counts = (
        stack([*parsed, deliveries.misnamed_lines(lines).select(*DELIVERY_KEY)])
        .groupBy(*DELIVERY_KEY)
        .agg(
            count("*").alias("n_lines"),
            *(
                count_if(col("outcome") == outcome).alias(f"{outcome}_lines")
                for outcome in outcomes
            ),
        )
    )
    arrival_rank = row_number().over(
        Window.partitionBy("file_name").orderBy("received_at")
    )
    return deliveries.parse_file_name(counts).select(
        *DELIVERY_KEY,
        isnotnull("mercado").alias("accepted"),
        *AUDIT_FILE_KEY,
        *counts.columns[len(DELIVERY_KEY) :],
        (arrival_rank > 1).alias("is_repeat"),
    )


def find_unparseable_values(raw: RawTables) -> DataFrame:
    """Return the non-null values that staging would parse to null, with row counts per file and column."""
    unparseable = stack(
        _unparseable_market_values(table, market) for market, table in raw.items()
    )
    return unparseable.groupBy(*AUDIT_FILE_KEY, "column_name", "raw_value").agg(
        count("*").alias("n_rows")
    )


def duplicate_report(raw: RawTables) -> DataFrame:
    """Report what deduplication drops from each file: exact duplicates and conflicting rows with the same key."""
    return stack(_count_duplicates(table, market) for market, table in raw.items())


def file_coverage(raw: RawTables) -> DataFrame:
    """Report each file's airing date coverage, its overlap with the previous file, and whether it was loaded late.

    Reconciliation assumes daily files of consecutive dates that drop one date each. Where `missing_dates` isn't 0,
    or `days_since_previous` or `dropped_dates` isn't 1, real spots may be flagged as false positives.
    """
    parsed = stack(staging.parse(table, market) for market, table in raw.items())
    files = (
        parsed.groupBy(*AUDIT_FILE_KEY, "fecha_emision")
        .agg(F.min("updated_at").alias("loaded"))
        .groupBy(*AUDIT_FILE_KEY)
        .agg(
            collect_list("fecha_emision").alias("dates"),
            F.min("loaded").alias("loaded"),
        )
        .withColumn("file_date", clock.file_date(col("archivo_fuente")))
    )
    newest_first = Window.partitionBy("mercado").orderBy(desc("archivo_fuente"))
    window_columns = {
        "previous": lead(struct("archivo_fuente", "file_date", "dates")).over(
            newest_first
        ),
        "first_load_from_here": F.min("loaded").over(newest_first),
    }
    return files.withColumns(window_columns).selectExpr(
        *AUDIT_FILE_KEY,
        "file_date",
        "array_min(dates) AS first_date",
        "array_max(dates) AS last_date",
        "bigint(array_size(dates)) AS n_dates",
        "datediff(array_max(dates), array_min(dates)) + 1L - array_size(dates) AS missing_dates",
        "previous.archivo_fuente AS previous_file",
        "datediff(file_date, previous.file_date) AS days_since_previous",
        "bigint(array_size(array_intersect(previous.dates, dates))) AS shared_dates",
        "bigint(array_size(array_except(previous.dates, dates))) AS dropped_dates",
        "first_load_from_here < loaded AS loaded_late",
    )


def file_id_report(raw: RawTables) -> DataFrame:
    """Count each market's raw, staged and undated files. The check fails if any file id is not a valid date.

    Staging takes the two lexicographically greatest ids, so a non-date id can permanently displace a real file.
    """
    file_id = col("archivo_fuente")
    undated_id = when(clock.file_date(file_id).isNull(), file_id)
    return stack(
        table.select(file_id)
        .distinct()
        .agg(
            _market_column(market),
            count("*").alias("raw_files"),
            least(count("*"), lit(staging.FILES_PER_CYCLE)).alias("staged_files"),
            count(undated_id).alias("undated_files"),
            F.max(undated_id).alias("greatest_undated"),
            (count(undated_id) == 0).alias("passed"),
        )
        for market, table in raw.items()
    )


def column_profile(raw: RawTables) -> DataFrame:
    """Profile provider columns per file: null and exact distinct counts, plus empty count and max length for strings."""
    return stack(_profile_columns(table, market) for market, table in raw.items())


def _market_column(market: Market) -> Column:
    return lit(market.name).alias("mercado")


def _unparseable_market_values(table: DataFrame, market: Market) -> DataFrame:
    staged = market.derived()
    failed = [
        when(staged[target].isNull(), col(name)).alias(name)
        for name, target in market.parsed_into.items()
    ]
    values = table.select(_market_column(market), "archivo_fuente", *failed)
    return values.unpivot(
        list(AUDIT_FILE_KEY), list(market.parsed_into), "column_name", "raw_value"
    ).dropna()


def _profile_columns(table: DataFrame, market: Market) -> DataFrame:
    """Profile all columns in one scan. With partial aggregation, a task shuffles each distinct column value once."""
    names = market.record_schema.names
    text_flags = [field.dataType == StringType() for field in market.record_schema]
    # Adding 0 normalizes -0.0 to 0.0, so equal numbers cast to the same string.
    values_sql = ", ".join(
        name if is_text else f"string({name} + 0)"
        for name, is_text in zip(names, text_flags)
    )
    values = table.selectExpr(
        "archivo_fuente", f"posexplode(array({values_sql})) AS (position, value)"
    )
    is_text = get(lit(text_flags), "position")
    return (
        values.groupBy(*values.columns)
        .count()
        .groupBy(_market_column(market), "archivo_fuente", "position")
        .agg(
            get(lit(names), "position").alias("column_name"),
            F.sum("count").alias("n_rows"),
            expr("sum(IF(value IS NULL, count, 0)) AS n_null"),
            count("value").alias("n_distinct"),
            when(is_text, expr("sum(IF(value = '', count, 0))")).alias("n_empty"),
            when(is_text, F.max(length("value"))).alias("max_length"),
        )
        .drop("position")
    )


def _count_duplicates(table: DataFrame, market: Market) -> DataFrame:
    """Count duplicates per file. A unique key hash rules out a duplicate, so only the other rows are shuffled."""
    dedup_key = ["archivo_fuente", *market.repeat_key]
    city_column = market.raw_names.get("localidad", "localidad")
    hashed = table.withColumn("key_hash", xxhash64(*dedup_key))
    duplicate_hashes = materialize(
        hashed.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    duplicates = (
        lookup(hashed, duplicate_hashes, ["key_hash"], "left_semi")
        .groupBy("key_hash", "archivo_fuente", *market.record_schema.names)
        .count()
        .groupBy("key_hash", *dedup_key)
        .agg(
            F.sum("count").alias("reports"),
            count("*").alias("variants"),
            (F.min(city_column) < F.max(city_column)).alias("in_several_cities"),
        )
    )
    row_counts = table.groupBy("archivo_fuente").agg(count("*").alias("file_rows"))
    return (
        stack([row_counts, duplicates])
        .groupBy(_market_column(market), "archivo_fuente")
        .agg(
            F.sum("file_rows").alias("n_rows"),
            (F.sum("file_rows") - total(col("reports") - 1)).alias("n_keys"),
            total(col("reports") - col("variants")).alias("surplus_copies"),
            count_if(col("variants") > 1).alias("conflicting_keys"),
            count_if("in_several_cities").alias("multi_city_keys"),
        )
    )
