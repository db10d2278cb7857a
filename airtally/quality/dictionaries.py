"""Data quality reports for the maintainers of the channel and brand dictionaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    struct,
)

from airtally.functions.classify import UNMARKED_AM_STATIONS
from airtally.functions.measures import spend, spot_count
from airtally.functions.text import fold_name
from airtally.markets import BRASIL
from airtally.operators.fuzzy import find_fuzzy_matches
from airtally.operators.graphs import connected_components, resolve_chains
from airtally.operators.joins import join_null_safe, lookup, stack
from airtally.plans import names
from airtally.schemas import BRAND_TABLE, CHANNEL_TABLE, RADIO_AM
from airtally.sources.inputs import Dictionaries
from airtally.sources.scratch import materialize


def audit_dictionary_keys(mart: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Return each dictionary key with its entry counts, its number of matching mart rows and an audit `status`."""
    entry_counts = names.count_entries_per_key(
        names.union_dictionaries(dictionaries.channels, dictionaries.brands)
    )
    mart_keys = stack(
        [
            mart.selectExpr(
                f"'{CHANNEL_TABLE}' AS tabla", "mercado", "canal_raw AS nombre_raw"
            ),
            mart.selectExpr(f"'{BRAND_TABLE}' AS tabla", "marca_raw AS nombre_raw"),
        ]
    )
    spot_counts = (
        mart_keys.filter(names.HAS_COMPLETE_KEY)
        .groupBy(*names.ENTRY_KEY)
        .agg(spot_count())
    )
    return join_null_safe(
        entry_counts, spot_counts, names.ENTRY_KEY, "left"
    ).selectExpr(
        *entry_counts.columns,
        "coalesce(spots, 0) AS spots",
        f"""CASE WHEN NOT ({names.HAS_COMPLETE_KEY}) THEN 'null_key'
                 WHEN n_variants > 1 THEN 'conflicting'
                 WHEN n_entries > 1 THEN 'repeated'
                 WHEN spots IS NULL THEN 'unused'
                 ELSE 'ok' END AS status""",
    )


def unmapped_names(spots: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Return raw channel and brand names that have no dictionary entry, with spot count and spend per market."""

    def find_unmapped(
        kind: str, dictionary: DataFrame, join_key: tuple[str, ...]
    ) -> DataFrame:
        name_column = join_key[0]
        totals = (
            spots.filter(isnotnull(name_column))
            .groupBy("mercado", name_column)
            .agg(spot_count(), spend())
        )
        unmatched = totals.join(dictionary, list(join_key), "left_anti")
        return unmatched.selectExpr(
            f"'{kind}' AS kind",
            "mercado",
            f"{name_column} AS nombre_raw",
            "spots",
            "spend",
        )

    unmapped_channels = find_unmapped(
        "channel", dictionaries.channels, names.CHANNEL_KEY
    )
    return unmapped_channels.union(
        find_unmapped("brand", dictionaries.brands, names.BRAND_KEY)
    )


def find_suspect_radio_bands(spots: DataFrame) -> DataFrame:
    """Brazilian stations taken for AM only because a longer word of their name starts so, as `Radio America FM` is.

    The band decides which average prices a station's `imputed_spots`.
    """
    station = col("canal_raw")
    is_confirmed_am = station.isin(*UNMARKED_AM_STATIONS) | station.rlike(
        r"(?i) AM(?!\p{L})"
    )
    return (
        spots.filter(
            (col("mercado") == BRASIL.name)
            & (col("medio") == RADIO_AM)
            & ~is_confirmed_am
        )
        .groupBy("canal_raw")
        .agg(
            station.rlike(r"(?i) FM(?!\p{L})").alias("says_fm"),
            spot_count(),
            count_if(isnull("costo_usd_real")).alias("imputed_spots"),
            spend(),
        )
    )


def suggest_aliases(spots: DataFrame, brands: DataFrame) -> DataFrame:
    """For each raw brand not in the dictionary, suggest the closest commercial name within edit distance 2, if any.

    Names are normalized with `fold_name` before comparison. Ties go to the name that sorts first.
    """
    known_brands = brands.selectExpr(
        "explode(array(marca_raw, marca_comercial)) AS marca_raw"
    )
    unmapped_brands = materialize(
        spots.groupBy("marca_raw")
        .agg(spot_count())
        .join(known_brands, "marca_raw", "left_anti")
        .withColumn("text", fold_name(col("marca_raw")))
    ).filter("text <> ''")
    candidates = (
        brands.groupBy(fold_name(col("marca_comercial")).alias("candidate"))
        .agg(F.min("marca_comercial").alias("suggested_brand"))
        .filter("candidate <> ''")
    )
    matches = lookup(
        find_fuzzy_matches(unmapped_brands, candidates),
        candidates,
        ["candidate"],
        "inner",
    )
    best_matches = matches.groupBy("text").agg(
        F.min(struct("distance", "suggested_brand")).alias("nearest")
    )
    suggestions = lookup(unmapped_brands, best_matches, ["text"], "inner")
    return suggestions.select(
        "marca_raw", "nearest.suggested_brand", "nearest.distance", "spots"
    )


def resolve_renames(spots: DataFrame, brands: DataFrame) -> DataFrame:
    """Resolve each aired brand to the final name in its rename chain, setting `in_ring` if it reaches a cycle."""
    rename_edges = (
        names.deduplicate_brands(brands)
        .filter("marca_raw <> marca_comercial")
        .toDF("node", "successor")
    )
    resolved_chains = resolve_chains(rename_edges).selectExpr(
        "node AS marca_raw", "last", "hops", "last IS NULL AS in_ring"
    )
    brand_totals = (
        spots.filter("marca_raw IS NOT NULL")
        .groupBy("marca_raw")
        .agg(spot_count(), spend())
    )
    return brand_totals.join(resolved_chains, "marca_raw", "left").selectExpr(
        "marca_raw",
        "IF(in_ring IS NULL, marca_raw, last) AS final_brand",
        "IF(in_ring IS NULL, 0, int(hops)) AS hops",
        "in_ring IS TRUE AS in_ring",
        "spots",
        "spend",
    )


def cluster_channel_aliases(mart: DataFrame) -> DataFrame:
    """Cluster each market's raw channel names into alias families across markets.

    Two raw names are linked if they map to the same dictionary name or are equal after `fold_name`. Each `family`
    is a connected component of these links, labelled with the raw name that sorts first.
    """
    aliases = materialize(
        mart.filter("canal_raw IS NOT NULL")
        .groupBy("mercado", "canal_raw", "canal_normalizado")
        .agg(spot_count(), struct("canal_raw", "mercado").alias("node"))
    )
    folded_name = nullif(fold_name(col("canal_raw")), lit(""))
    match_keys = aliases.select(
        "node",
        posexplode(array("canal_normalizado", folded_name)).alias("kind", "trait"),
    )
    hubs = match_keys.groupBy("kind", "trait").agg(F.min("node").alias("hub"))
    edges = lookup(match_keys, hubs, ["kind", "trait"], "inner").selectExpr(
        "node AS a", "hub AS b"
    )

    clustered = aliases.join(connected_components(edges), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    cluster_sizes = clustered.groupBy("component").agg(count("*").alias("family_size"))
    return lookup(clustered, cluster_sizes, ["component"]).selectExpr(
        "mercado",
        "canal_raw",
        "canal_normalizado",
        "spots",
        "component.canal_raw AS family",
        "family_size",
    )
