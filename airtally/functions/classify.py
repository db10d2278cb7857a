"""Business rules for classifying spots by medium, daypart and duration range."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

from airtally.schemas import (
    BROADCAST_TV,
    CABLE_TV,
    DAY,
    GREYTIME,
    PRIMETIME,
    RADIO_AM,
    RADIO_FM,
)

# The provider's medium codes, by market.
MEDIUM_CODES = {
    "BRASIL": {
        "TC": CABLE_TV,
        "TV": BROADCAST_TV,
    },
    "MEXICO": {
        "Televisión de Paga": CABLE_TV,
        "Televisión Abierta Nacional": BROADCAST_TV,
        "Televisión Abierta Local": BROADCAST_TV,
        "Radio - FM": RADIO_FM,
        "Radio - AM": RADIO_AM,
    },
}

# Brazil uses one code for both radio bands, and not every AM station has "AM" in its name.
BRAZILIAN_RADIO_CODE = "RD"
UNMARKED_AM_STATIONS = ("RADIO ITATIAIA BH",)

# Inclusive upper bound of each duration range in seconds, in ascending order.
_DURATION_UPPER_BOUNDS = {"0-15": 15, "16-30": 30, "31-45": 45, "46-60": 60}
DURATION_RANGES = (*_DURATION_UPPER_BOUNDS, "61+")


def radio_band(station: Column) -> Column:
    """Infer the radio band from a station name, defaulting to FM.

    A station is AM if it is in `UNMARKED_AM_STATIONS` or a word after the first starts with `AM` (case-insensitive).
    """
    is_am = station.isin(*UNMARKED_AM_STATIONS) | station.rlike("(?i) AM")
    return when(is_am, RADIO_AM).otherwise(RADIO_FM)


def map_medium_code(market: Column, code: Column, channel: Column) -> Column:
    """Map a market's code to the canonical medium. Unknown codes are flagged as `UNMAPPED_<market>_<code>`."""
    medium = when(
        (market == "BRASIL") & (code == BRAZILIAN_RADIO_CODE), radio_band(channel)
    )
    for market_name, code_mapping in MEDIUM_CODES.items():
        in_market = market == market_name
        for source_code, canonical_medium in code_mapping.items():
            medium = medium.when(in_market & (code == source_code), canonical_medium)
    return medium.otherwise(concat(lit("UNMAPPED_"), market, lit("_"), code))


def daypart(hour: Column) -> Column:
    """Map a local hour to its daypart. Prime time spans midnight, from 18:00 to 01:59."""
    return (
        when(hour.between(2, 7), GREYTIME)
        .when(hour.between(8, 17), DAY)
        .when(hour.isNotNull(), PRIMETIME)
    )


def duration_range(seconds: Column) -> Column:
    """Bucket a duration into 15-second ranges. Negative durations fall into the first bucket."""
    bucket_exprs = [
        when(seconds <= upper_bound, label)
        for label, upper_bound in _DURATION_UPPER_BOUNDS.items()
    ]
    return coalesce(*bucket_exprs, when(seconds.isNotNull(), DURATION_RANGES[-1]))
