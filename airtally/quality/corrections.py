"""Detect corrections that change a spot's key, making one airing look like a retracted spot plus a new one.

Two distinct spots differ in exactly one key column if their keys match once that column is masked.
Both jobs group by these masked keys to avoid pairwise comparisons.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
)

from airtally.functions import clock
from airtally.functions.nulls import all_not_null
from airtally.markets import RawTables
from airtally.operators.graphs import connected_components
from airtally.operators.joins import lookup
from airtally.operators.sieve import FINGERPRINT_COLUMNS, fingerprint_columns
from airtally.plans import cycles, history, mart
from airtally.plans.audit_files import count_rows_per_file
from airtally.plans.reconcile import SPOT_KEY, with_spot_key
from airtally.sources.scratch import materialize

# Start times that differ by more than this many seconds belong to different airings.
MAX_SHIFT_SECONDS = 2

# Maps each correctable key column to its cause label, in priority order.
CAUSES = {
    "key_duration": "duration_changed",
    "second": "time_shifted",
    "marca_raw": "brand_changed",
    "canal_raw": "channel_changed",
    "creative": "version_changed",
}
WITHDRAWN = "withdrawn"

# Each spot has several masked keys, so only their fingerprints are shuffled; see `_with_masked_keys`.
_MASKED_KEY_COLUMNS = list(FINGERPRINT_COLUMNS)


def classify_retractions(cycle_flags: DataFrame) -> DataFrame:
    """Label each retracted spot with the first of `CAUSES` that matches an added spot. Expects one cycle per market."""
    changed = materialize(
        cycle_flags.filter(col("status").isin(cycles.RETRACTED, cycles.ADDED)).select(
            *SPOT_KEY, "status"
        )
    )
    blocking_key = ["mercado", "fecha_emision"]
    offsets = [
        offset for offset in range(-MAX_SHIFT_SECONDS, MAX_SHIFT_SECONDS + 1) if offset
    ]
    retracted = _with_masked_keys(
        changed.filter(col("status") == cycles.RETRACTED), blocking_key, offsets
    )
    added = _with_masked_keys(
        changed.filter(col("status") == cycles.ADDED), blocking_key, [0]
    )

    added_keys = materialize(
        added.groupBy(*_MASKED_KEY_COLUMNS).agg(F.min("blanked.cause").alias("cause"))
    )
    first_cause = get(lit(list(CAUSES.values())), F.min("cause"))
    matches_by_spot = lookup(retracted, added_keys, _MASKED_KEY_COLUMNS).groupBy(
        *SPOT_KEY
    )
    return matches_by_spot.agg(coalesce(first_cause, lit(WITHDRAWN)).alias("cause"))


def link_airings(spots: DataFrame) -> DataFrame:
    """Group spots that are successive corrections of the same airing. Unlinked spots are excluded.

    `spots` must have the spot key, `localidad`, `first_file`, `last_file` and `is_valid`. Two spots with the same date
    and city are linked if they differ in one key column and one's `last_file` precedes the other's `first_file`.

    All linked spots that share a masked key are connected through the spots with the earliest `last_file` and the
    latest `first_file`. A single edge to the former can therefore replace all of a spot's links.
    """
    blocking_key = ["mercado", "fecha_emision", "localidad"]
    # Materialize so that the generated node ids are stable across reads.
    linkable_spots = spots.filter(all_not_null(*blocking_key, "hora_emision"))
    spots = materialize(
        linkable_spots.withColumn("node", monotonically_increasing_id())
    )
    has_link = "last_file < last_appeared OR first_file > first_vanished"
    file_bounds = [
        F.min("last_file").alias("first_vanished"),
        F.max("first_file").alias("last_appeared"),
    ]

    # Filter early: most spots appear in every file that covers their date, so they can't have a link.
    candidates = lookup(
        spots, materialize(spots.groupBy(*blocking_key).agg(*file_bounds)), blocking_key
    ).filter(has_link)
    # Two times are at most two seconds apart exactly when they share a three-second window.
    masked_keys = _with_masked_keys(
        candidates, blocking_key, range(MAX_SHIFT_SECONDS + 1)
    ).select(*_MASKED_KEY_COLUMNS, "node", "first_file", "last_file")
    hubs = masked_keys.groupBy(*_MASKED_KEY_COLUMNS).agg(
        *file_bounds, min_by("node", "last_file").alias("hub")
    )
    edges = lookup(
        masked_keys,
        materialize(hubs.filter("first_vanished < last_appeared")),
        _MASKED_KEY_COLUMNS,
    ).filter(has_link)

    linked = materialize(
        spots.join(
            connected_components(edges.selectExpr("node AS a", "hub AS b")), "node"
        )
    )
    airings = linked.groupBy("component").agg(
        F.min(sha2(to_json(struct(*SPOT_KEY)), 256)).alias("airing_id"),
        count("*").alias("airing_size"),
        bool_or("is_valid").alias("still_valid"),
    )
    return lookup(linked, airings, ["component"]).select(
        *SPOT_KEY, "airing_id", "airing_size", "still_valid"
    )


def spot_lifetimes(raw: RawTables) -> DataFrame:
    """Return every spot ever reported, with the columns that `link_airings` requires."""
    return with_spot_key(
        history.build_history(raw, columns=mart.SOURCE_COLUMNS)
    ).select(
        *SPOT_KEY,
        "localidad",
        col("files")[0].alias("first_file"),
        col("archivo_fuente").alias("last_file"),
        history.still_valid(count_rows_per_file(cycles.extract_spot_keys(raw))).alias(
            "is_valid"
        ),
    )


def _with_masked_keys(
    spots: DataFrame, blocking_key: list[str], offsets: Iterable[int]
) -> DataFrame:
    """Explode each spot into one row per masked key. The time is shifted by each of `offsets` instead of masked."""
    variants = []
    for cause_index, column in enumerate(CAUSES):
        for replacement in (
            [f"second + {offset}" for offset in offsets]
            if column == "second"
            else ["NULL"]
        ):
            fields = [
                *blocking_key,
                *(
                    f"{replacement} AS {name}" if name == column else name
                    for name in CAUSES
                ),
            ]
            variants.append(f"struct({cause_index} AS cause, {', '.join(fields)})")
    return (
        spots.withColumn("second", clock.second_of_day(col("hora_emision")))
        # Replace a long transcript with the SHA-256 of its full text to avoid copying it into every variant.
        .withColumn(
            "creative",
            expr("IF(octet_length(version) < 64, version, sha2(version, 256))"),
        )
        .selectExpr("*", f"explode(array({', '.join(variants)})) AS blanked")
        .select(
            "*",
            *fingerprint_columns(
                [f"blanked.{name}" for name in ("cause", *blocking_key, *CAUSES)]
            ),
        )
    )
