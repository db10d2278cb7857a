"""Apply the business team's edits to the dictionaries and propagate the changes to the mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, struct, when

from airtally.operators.dedup import first_per_key, tie_break_order
from airtally.operators.joins import stack
from airtally.plans import names
from airtally.schemas import BRAND_TABLE, CHANNEL_TABLE, MART
from airtally.sources.inputs import Dictionaries

LABEL_COLUMNS = ("canal_normalizado", "grupo_canal", "marca_comercial")

_IGNORE_REASON_EXPR = f"""CASE
    WHEN tabla IS NULL OR tabla NOT IN ('{CHANNEL_TABLE}', '{BRAND_TABLE}') THEN 'unknown dictionary'
    WHEN accion IS NULL OR accion NOT IN ('upsert', 'delete') THEN 'unknown action'
    WHEN NOT ({names.HAS_COMPLETE_KEY}) THEN 'incomplete key'
END"""


def ignored_edits(edits: DataFrame) -> DataFrame:
    """Return the edits that can't be applied, each with a `reason`."""
    return edits.withColumn("reason", expr(_IGNORE_REASON_EXPR)).filter(
        "reason IS NOT NULL"
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest valid edit per key, including deletes. Market and group are set to null for brand edits."""
    channel_only_columns = {
        name: when(col("tabla") == CHANNEL_TABLE, col(name))
        for name in ("mercado", "grupo_nuevo")
    }
    valid_edits = edits.filter(f"{_IGNORE_REASON_EXPR} IS NULL").withColumns(
        channel_only_columns
    )
    order = [
        desc("edited_at"),
        desc("edit_id"),
        *tie_break_order(["nombre_nuevo", "grupo_nuevo"]),
    ]
    return first_per_key(valid_edits, names.ENTRY_KEY, order)


def overlay(entries: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Apply `get_latest_edits` output to `names.union_dictionaries` entries, setting `last_edit_id` on upserts."""
    edited_keys = latest_edits.select(struct(*names.ENTRY_KEY).alias("key"))
    unchanged = (
        entries.withColumn("key", struct(*names.ENTRY_KEY))
        .join(edited_keys, "key", "left_anti")
        .drop("key")
    )
    upserts = latest_edits.filter("accion = 'upsert'").selectExpr(
        *names.ENTRY_KEY,
        "nombre_nuevo AS nombre",
        "grupo_nuevo AS grupo",
        "edit_id AS last_edit_id",
    )
    return stack([unchanged, upserts])


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep one entry per key, dropping entries with an incomplete key."""
    return first_per_key(
        entries.filter(names.HAS_COMPLETE_KEY),
        names.ENTRY_KEY,
        tie_break_order(["nombre", "grupo"]),
    )


def split_into_dictionaries(entries: DataFrame) -> Dictionaries:
    """Split entries back into the channel and brand dictionaries, restoring their schemas."""
    return Dictionaries(
        channels=entries.filter(col("tabla") == CHANNEL_TABLE).selectExpr(
            "nombre_raw AS canal_raw",
            "mercado",
            "nombre AS canal_normalizado",
            "grupo AS grupo_canal",
        ),
        brands=entries.filter(col("tabla") == BRAND_TABLE).selectExpr(
            "nombre_raw AS marca_raw", "nombre AS marca_comercial"
        ),
    )


def relabel(mart: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Normalize the mart's names again and flag the rows where any label changed as `relabelled`."""
    unlabelled = mart.withColumn("earlier", struct(*LABEL_COLUMNS)).drop(*LABEL_COLUMNS)
    labels_changed = col("earlier") != struct(*LABEL_COLUMNS)
    return names.normalize_names(unlabelled, dictionaries).select(
        *MART.names, labels_changed.alias("relabelled")
    )
