"""Random low-cardinality test inputs with frequent ties, nulls, duplicates and near-duplicates.

All data is synthetic, including the malformed dates and lines.
"""

import random
from datetime import timedelta

from airtally.markets import BRASIL, MEXICO, Market
from tests.builders import LOADED_AT, make_brasil_row, to_csv_line, make_inbox_rows

CHANNELS = [
    "SPORT2",
    "Sport 2",
    "SPÓRT-2",
    "RADIO SOL AM",
    "Radio America FM",
    "RADIO ITATIAIA BH",
    "+",
    "",
    None,
]
BRANDS = [
    "ACME",
    "Acme",
    "ACMÉ S.A.",
    "AKME",
    "Zeta",
    "ZETAS",
    "Yo",
    "Ómega",
    "Omega Mais",
    "😀",
    "￮",
    "",
    None,
]
VERSIONS = ["v1", "v1", 'dijo "ya", \\ fin', "", None]
TIMES = [
    "00:00:05",
    "01:59:59",
    "02:00:00",
    "02:00:02",
    "02:00:04",
    "02:00:30",
    "08:00:00",
    "17:59:59",
    "23:59:50",
]
DURATIONS = [10, 15, 16, 30, 30, 61, 0, -5, 90_000, None]

# Candidate values for market-specific columns. The default is "a", "b" or null.
_COLUMN_VALUES_BY_MARKET = {
    BRASIL: {
        "medio": ["TC", "TC", "TV", "RD", "RD", "tc", None],
        "emisora": CHANNELS,
        "duracion": DURATIONS,
        "valor_dolar": [0.0, None, 10.0, 25.5, 30.0, 40.25, -8.0, 4000.0],
        "es_primera": ["TRUE", "false", " true", "yes", None],
    },
    MEXICO: {
        "medio": [
            "Televisión de Paga",
            "Televisión Abierta Local",
            "Radio - AM",
            "Radio - FM",
            "TC",
            None,
        ],
        "canal": CHANNELS,
        "duracion_programada": DURATIONS,
        "seg_truncados": [None, 0, 3, 40, -2],
    },
}

# Per market, maps each file ID to the first day of March 2025 it covers. Every file covers four days.
_FILES_BY_MARKET = {
    BRASIL: {"20250307": 3, "20250308": 4, "20250309": 5, "20250310": 6},
    MEXICO: {"2025030": 2, "20250307": 3, "20250309": 5, "20250310": 6},
}


def generate_input_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all seven input tables, keyed by table name."""
    rng = random.Random(seed)
    names = ["Sport 2", "Sol", "SPORT2", "", None]
    markets = ["BRASIL", "MEXICO", "Brasil", None]
    return {
        "raw_brasil": _generate_raw_table(rng, BRASIL)
        + [make_brasil_row("20250307", f"{day}/02/2025", "08:00:00") for day in (1, 2)],
        "raw_mexico": _generate_raw_table(rng, MEXICO),
        "inbox_lines": _generate_inbox_rows(rng),
        "ref_canales": _generate_random_rows(
            rng,
            20,
            canal_raw=CHANNELS,
            mercado=markets,
            canal_normalizado=names,
            grupo_canal=names,
        ),
        "ref_marcas": _generate_random_rows(
            rng, 9, marca_raw=BRANDS[::2], marca_comercial=BRANDS[::2] + ["Acme"]
        ),
        "ref_edits": [
            {"edit_id": edit_id, **edit}
            for edit_id, edit in enumerate(
                _generate_random_rows(
                    rng,
                    80,
                    edited_at=[LOADED_AT, LOADED_AT + timedelta(hours=1)],
                    tabla=["ref_canales", "ref_canales", "ref_marcas", "otra", None],
                    accion=["upsert", "upsert", "delete", "UPSERT", None],
                    mercado=markets,
                    nombre_raw=CHANNELS + BRANDS[::2],
                    nombre_nuevo=names,
                    grupo_nuevo=names,
                )
            )
        ],
        "billed_spots": [
            {"bill_id": bill_id, **bill}
            for bill_id, bill in enumerate(
                _generate_random_rows(
                    rng,
                    400,
                    billed_at=[LOADED_AT, LOADED_AT + timedelta(hours=1)],
                    mercado=markets + ["MEXICO", "BRASIL"],
                    fecha=[
                        *(f"2025-03-0{day}" for day in range(5, 10)),
                        "2025-3-7",
                        None,
                    ],
                    hora=TIMES,
                    canal=CHANNELS[:1] * 4 + CHANNELS[-2:],
                    marca=BRANDS[:1] * 4 + BRANDS[-2:],
                    importe_usd=[
                        12.0,
                        70.5,
                        900.0,
                        0.0,
                        -3.0,
                        float("nan"),
                        float("inf"),
                        None,
                    ],
                )
            )
        ],
    }


def _generate_random_rows(
    rng: random.Random, n_rows: int, **column_values: list
) -> list[dict]:
    return [
        {column: rng.choice(choices) for column, choices in column_values.items()}
        for _ in range(n_rows)
    ]


def _generate_raw_row(rng: random.Random, market: Market, day: int) -> dict:
    column_values = {
        "marca": BRANDS,
        "version": VERSIONS,
        **_COLUMN_VALUES_BY_MARKET[market],
    }
    # Use the column's first value half of the time to force key collisions.
    row = {
        column: choices[0] if rng.random() < 0.5 else rng.choice(choices)
        for column in market.record_schema.names
        for choices in [column_values.get(column, ["a", "b", None])]
    }
    time = rng.choice(TIMES)
    if market is BRASIL:
        row["fecha"] = rng.choice(
            [f"{day:02d}/03/2025"] * 12
            + [f"{day}/3/2025"] * 4
            + ["31/02/2025", "", None]
        )
        row["hora"] = rng.choice(
            [time] * 12 + [time.removeprefix("0")] * 4 + ["24:00:00", " 08:00:00", None]
        )
    else:
        valid_timestamps = [
            f"2025-03-{day:02d} {time}{offset}" for offset in (" -06:00", " -07:00", "")
        ]
        row["hora_gmt"] = rng.choice(
            valid_timestamps * 6
            + [f"2025-02-30 {time}", f"2025-03-{day:02d}T{time}", None]
        )
    return row


def _generate_raw_table(rng: random.Random, market: Market) -> list[dict]:
    """Generate overlapping files: each mostly repeats the last, with rows dropped, added, duplicated or changed in one column."""
    rows, rows_by_day = [], {}
    for file_id, first_day in _FILES_BY_MARKET[market].items():
        for day in range(first_day, first_day + 4):
            retained_rows = [
                dict(row) for row in rows_by_day.get(day, []) if rng.random() < 0.85
            ]
            for row in rng.sample(retained_rows, len(retained_rows) // 3):
                column = rng.choice([*market.repeat_key, "sector"])
                row[column] = _generate_raw_row(rng, market, day)[column]
            rows_by_day[day] = retained_rows + [
                _generate_raw_row(rng, market, day)
                for _ in range(8 if retained_rows else 60)
            ]
            for row in rows_by_day[day] + rng.sample(rows_by_day[day], 5):
                rows.append(
                    {
                        **row,
                        "archivo_fuente": file_id,
                        "updated_at": LOADED_AT + timedelta(rng.randrange(2)),
                    }
                )
    rng.shuffle(rows)
    return rows


def _generate_inbox_rows(rng: random.Random) -> list[dict]:
    files = [
        (BRASIL, "mercado_brasil_20250311.csv"),
        (BRASIL, "mercado_brasil_20250311.csv"),
        (MEXICO, "mercado_mexico_20250308.csv"),
        (MEXICO, "mercado_mexico_20250311.csv"),
        (MEXICO, "mercado_mexico_20250230.csv"),
        (BRASIL, "MERCADO_BRASIL_20250311.csv"),
    ]
    inbox_rows = []
    for index, (market, file_name) in enumerate(files):
        valid_lines = [
            to_csv_line(market, _generate_raw_row(rng, market, rng.randrange(7, 11)))
            for _ in range(60)
        ]
        malformed_lines = [
            valid_lines[0][:25],
            valid_lines[1] + ",extra",
            valid_lines[2].replace(",10,", ",10s,"),
            " ",
            "",
            None,
        ]
        lines = [",".join(market.record_schema.names), *valid_lines, *malformed_lines]
        inbox_rows += make_inbox_rows(
            file_name,
            lines,
            LOADED_AT + timedelta(days=5, hours=index),
            first_id=1000 * index,
        )
    return inbox_rows
