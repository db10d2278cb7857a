"""Entry points for running checks and audits on a data folder and the `target` warehouse; see `Workspace.open`."""

from pyspark.sql import DataFrame, SparkSession

from airtally import models
from airtally.jobs.build import build_layers
from airtally.jobs.incremental import get_current_flags
from airtally.plans import cycles, staging
from airtally.plans.mart import (
    SOURCE_COLUMNS,
    assign_daypart,
    mart_from_folder,
    valid_spots,
)
from airtally.plans.reconcile import get_audit_cycle, reconcile
from airtally.plans.unify import unify
from airtally.quality import checks, corrections, dictionaries, files, provider
from airtally.quality.suite import SUITE, check_warehouse
from airtally.schemas import BRAND_TABLE
from airtally.sources.inputs import read_inbox
from airtally.sources.scratch import materialize
from airtally.sources.workspace import Workspace

# Columns needed to trace a spot back to the provider's files.
TRACE_COLUMNS = tuple(
    "mercado archivo_fuente fecha_emision hora_emision canal_raw marca_raw version duracion_segundos".split()
)

_RAW_NAME_COLUMNS = ("mercado", "canal_raw", "marca_raw")


def run_checks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the 73 data checks on the nine stored models, building them if missing or stale, and return the outcomes."""
    workspace = Workspace.open(spark, data_dir, target)
    if not workspace.has_current(*models.MODELS):
        build_layers(workspace)
    return check_warehouse(workspace.warehouse).outcomes


def check_not_null(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the mart rows that fail a not-null check, so they can be traced to the provider's files."""
    return checks.find_null_rows(
        mart_from_folder(spark, data_dir, target),
        SUITE[models.MART.name],
        TRACE_COLUMNS,
    )


def check_accepted_values(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find market, medium and daypart values outside the accepted lists in any model, to detect new provider codes."""
    workspace = Workspace.open(spark, data_dir, target)
    if workspace.has_current(*models.MODELS):
        return checks.find_rejected_values(
            {model.name: model.read(workspace.warehouse) for model in models.MODELS},
            SUITE,
        )
    unified = materialize(
        unify(staging.stage(workspace.recent_raw()).values()).selectExpr(
            *SOURCE_COLUMNS
        )
    )
    # Downstream models change neither the rows nor the checked columns, so reuse one DataFrame for all of them.
    spots = materialize(
        assign_daypart(reconcile(unified)).select(
            "mercado", "medio", "segmento_horario"
        )
    )
    tables = {model.name: spots for model in models.MODELS} | {
        models.UNIFIED.name: unified
    }
    tables |= {
        model.name: unified.filter(unified["mercado"] == market)
        for market, model in models.STAGED.items()
    }
    return checks.find_rejected_values(tables, SUITE)


def check_max_distinct(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count each market's raw and staged audit files, and flag non-date ids, which can displace a real file."""
    return files.file_id_report(Workspace.open(spark, data_dir, target).raw())


def ingest_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count each delivery's lines by outcome: loaded, skipped, bad, or rejected for an invalid file name."""
    return files.delivery_report(
        read_inbox(spark, Workspace.open(spark, data_dir, target).data_dir)
    )


def unreadable_raw_values(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find the dates, times and flags in the raw files that staging cannot parse."""
    return files.find_unparseable_values(Workspace.open(spark, data_dir, target).raw())


def duplicate_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count exact duplicates and keys with conflicting rows per audit file."""
    return files.duplicate_report(Workspace.open(spark, data_dir, target).raw())


def audit_file_coverage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check that files are daily, cover consecutive days and overlap the previous file, as reconciliation assumes."""
    return files.file_coverage(Workspace.open(spark, data_dir, target).raw())


def raw_column_profile(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Profile every provider column in every audit file."""
    return files.column_profile(Workspace.open(spark, data_dir, target).raw())


def current_audit_cycle(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the two files and the edge date that each market's next build will use."""
    workspace = Workspace.open(spark, data_dir, target)
    return get_audit_cycle(
        cycles.extract_spot_keys(staging.filter_current_files(workspace.recent_raw()))
    )


def audit_cycle_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count confirmed, added, aged-out and retracted spots for each pair of consecutive files."""
    return provider.cycle_summary(
        get_current_flags(Workspace.open(spark, data_dir, target))
    )


def uncovered_retractions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find whole days flagged as false positives only because a file was skipped or had an early outlier date."""
    return provider.uncovered_retractions(
        get_current_flags(Workspace.open(spark, data_dir, target))
    )


def reinstated_spots(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find spots that the provider dropped from one file and reported again in a later one."""
    return provider.reinstated_spots(
        cycles.extract_spot_keys(Workspace.open(spark, data_dir, target).raw())
    )


def multi_city_spend(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report the airings and cost per channel that the mart omits by deduplicating spots across cities."""
    return provider.multi_city_airings(
        Workspace.open(spark, data_dir, target).recent_raw()
    )


def spot_corrections(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find confirmed spots whose cost, aired seconds or sector silently changed in the latest file."""
    return provider.silent_corrections(
        Workspace.open(spark, data_dir, target).recent_raw()
    )


def reporting_lag(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Measure the days from airing to first report, which shows when a day's metrics become reliable."""
    return provider.reporting_lag(Workspace.open(spark, data_dir, target).raw())


def spend_restatement(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report how the latest files restated each day's spots and spend."""
    workspace = Workspace.open(spark, data_dir, target)
    return provider.spend_restatement(
        workspace.recent_raw(files=staging.FILES_PER_CYCLE + 1)
    )


def false_positive_causes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Classify each current false positive as a withdrawal or a correction to one key field."""
    return corrections.classify_retractions(
        get_current_flags(Workspace.open(spark, data_dir, target), newest_only=True)
    )


def link_corrected_spots(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Trace each real airing through the corrections that changed its spot key."""
    return corrections.link_airings(
        corrections.spot_lifetimes(Workspace.open(spark, data_dir, target).raw())
    )


def lookup_key_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find duplicate, conflicting and unused dictionary keys, with the number of spots each one affects."""
    mart = mart_from_folder(spark, data_dir, target, _RAW_NAME_COLUMNS)
    return dictionaries.audit_dictionary_keys(
        mart, Workspace.open(spark, data_dir, target).dictionaries()
    )


def unmapped_names(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report valid spots and spend for each raw channel and brand name that has no dictionary entry."""
    spots = _spots(spark, data_dir, target, *_RAW_NAME_COLUMNS, "costo_usd_final")
    return dictionaries.unmapped_names(
        spots, Workspace.open(spark, data_dir, target).dictionaries()
    )


def doubtful_radio_bands(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find Brazilian stations that are probably FM but are classified and priced as AM because of their name."""
    spots = _spots(
        spark,
        data_dir,
        target,
        "mercado",
        "medio",
        "canal_raw",
        "costo_usd_real",
        "costo_usd_final",
    )
    return dictionaries.find_suspect_radio_bands(spots)


def suggest_brand_aliases(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Suggest dictionary entries for unmapped brand names that closely match a known name."""
    spots = materialize(_spots(spark, data_dir, target, "marca_raw"))
    return dictionaries.suggest_aliases(
        spots, Workspace.open(spark, data_dir, target).dictionary(BRAND_TABLE)
    )


def resolve_brand_renames(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Resolve each brand's current name through transitive renames, which a single lookup misses."""
    spots = _spots(spark, data_dir, target, "marca_raw", "costo_usd_final")
    return dictionaries.resolve_renames(
        spots, Workspace.open(spark, data_dir, target).dictionary(BRAND_TABLE)
    )


def channel_alias_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster channel names that probably refer to the same channel."""
    mart = mart_from_folder(
        spark, data_dir, target, ["mercado", "canal_raw", "canal_normalizado"]
    )
    return dictionaries.cluster_channel_aliases(materialize(mart))


def _spots(
    spark: SparkSession, data_dir: str, target: str | None, *columns: str
) -> DataFrame:
    return valid_spots(
        mart_from_folder(spark, data_dir, target, [*columns, "is_valid"])
    )
