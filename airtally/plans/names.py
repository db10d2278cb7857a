"""Normalize raw channel and brand names using the dictionaries.

The dictionaries are maintained manually and contain duplicate keys. Each is deduplicated before the join, so a
bad edit can change a name but can never fan out spots or inflate spend.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, struct

from airtally.operators.joins import lookup, stack
from airtally.schemas import BRAND_TABLE, CHANNEL_TABLE
from airtally.sources.inputs import Dictionaries

CHANNEL_KEY = ("canal_raw", "mercado")
BRAND_KEY = ("marca_raw",)

# The key of an entry returned by `union_dictionaries`; `mercado` is null for brands.
ENTRY_KEY = ("tabla", "mercado", "nombre_raw")
HAS_COMPLETE_KEY = (
    f"nombre_raw IS NOT NULL AND (mercado IS NOT NULL OR tabla = '{BRAND_TABLE}')"
)


def deduplicate_channels(channels: DataFrame) -> DataFrame:
    """Keep the first entry per channel key, ordered by name and then group, nulls last."""
    entry = struct(
        isnull("canal_normalizado"),
        "canal_normalizado",
        isnull("grupo_canal"),
        "grupo_canal",
    )
    deduplicated = channels.groupBy(*CHANNEL_KEY).agg(F.min(entry).alias("entry"))
    return deduplicated.select(
        *CHANNEL_KEY, "entry.canal_normalizado", "entry.grupo_canal"
    )


def deduplicate_brands(brands: DataFrame) -> DataFrame:
    """Keep one entry per brand key, choosing the commercial name that sorts first."""
    return brands.groupBy(*BRAND_KEY).agg(
        F.min("marca_comercial").alias("marca_comercial")
    )


def normalize_channels(spots: DataFrame, channels: DataFrame) -> DataFrame:
    """Add `canal_normalizado`, which falls back to the raw name, and `grupo_canal`, which has no fallback."""
    return lookup(spots, deduplicate_channels(channels), CHANNEL_KEY).selectExpr(
        *spots.columns,
        "coalesce(canal_normalizado, canal_raw) AS canal_normalizado",
        "grupo_canal",
    )


def normalize_brands(spots: DataFrame, brands: DataFrame) -> DataFrame:
    """Add `marca_comercial`, which falls back to the raw name. The lookup is non-recursive and ignores the market."""
    return lookup(spots, deduplicate_brands(brands), BRAND_KEY).selectExpr(
        *spots.columns, "coalesce(marca_comercial, marca_raw) AS marca_comercial"
    )


def normalize_names(spots: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Normalize both channel and brand names."""
    return normalize_brands(
        normalize_channels(spots, dictionaries.channels), dictionaries.brands
    )


def union_dictionaries(
    channels: DataFrame, brands: DataFrame | None = None
) -> DataFrame:
    """Union the dictionaries into one schema: `ENTRY_KEY`, the normalized `nombre` and, for channels, `grupo`."""
    channel_entries = channels.selectExpr(
        f"'{CHANNEL_TABLE}' AS tabla",
        "mercado",
        "canal_raw AS nombre_raw",
        "canal_normalizado AS nombre",
        "grupo_canal AS grupo",
    )
    if brands is None:
        return channel_entries
    brand_entries = brands.selectExpr(
        f"'{BRAND_TABLE}' AS tabla",
        "marca_raw AS nombre_raw",
        "marca_comercial AS nombre",
    )
    return stack([channel_entries, brand_entries])


def count_entries_per_key(entries: DataFrame) -> DataFrame:
    """Count the total (`n_entries`) and distinct (`n_variants`) rows per key in `union_dictionaries` output."""
    variants = entries.groupBy(*entries.columns).count()
    return variants.groupBy(*ENTRY_KEY).agg(
        F.sum("count").alias("n_entries"), count("*").alias("n_variants")
    )
