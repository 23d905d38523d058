"""Small synthetic source tables that cover the edge cases allowed in production data.

Nulls, ties, duplicates, orphan foreign keys, boundary timestamps and hot keys that hold a third of a table are all
frequent. The only guarantees are that a load has one version per key, and that ids are not null.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
DATE = pa.date32()
TIME = pa.timestamp("us", "UTC")
LOADS = (1, 2, 10)


def _add_skew(values: Sequence) -> list:
    """Return the values with the first one repeated to make up about a third of the result."""
    return [*values, *[values[0]] * (len(values) // 2)]


_ANCHORS = [
    datetime(2025, month, day, tzinfo=UTC)
    for month, day in ((1, 6), (2, 1), (2, 10), (3, 1), (3, 17))
]
_OFFSETS = [
    timedelta(minutes=minutes, microseconds=micros)
    for minutes in (0, 10, 30, 60, 4320)
    for micros in (-1, 0, 1, 999)
]
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
TIMES = [
    _EPOCH - timedelta(hours=30),
    _EPOCH,
    *(anchor + offset for anchor in _ANCHORS for offset in _OFFSETS),
]
DAYS = [date(1969, 12, 31), date(1970, 1, 1), *sorted({ts.date() for ts in TIMES[2:]})]
NAMES = [
    "",
    " ",
    "Straße",
    " a-b--c–d ",
    "tab\there",
    "no break",
    'it\'s "so"',
    "é",
    "Жук 🎧",
    "x" * 300,
]
USER_IDS = _add_skew([7, -3, 0, 2**62, *range(100, 125)])
TRACK_IDS = _add_skew([5, -1, *range(200, 230)])
ARTIST_IDS = _add_skew(range(12))
DATE_KEYS = list(range(30))
DEVICES = ["phone", " Phone", "TV", "télé", "", "  "]
TIERS = ["free", "FREE ", "plus", "family", ""]
COUNTRIES = ["de", "DE", " fr", "Großland", ""]
SESSION_START_STRINGS = [
    *(
        "",
        "junk",
        "2025-02-30 10:00:00",
        "2025-02-01 24:00:00",
        "2025-2-1 10:00:00",
        "2025-02-01T10:00:00",
    ),
    *(
        "2026-02-01 10:00:00 ",
        "2026-02-01 10:00:00.5",
        "0000-01-01 00:00:00",
        "+12025-02-01 10:00:00",
    ),
    *("+999999-01-01 00:00:00", "+02025-02-01 10:00:00"),
    *(f"{ts:%Y-%m-%d %H:%M:%S}" for ts in TIMES[::2]),
]
SESSION_END_MILLIS = [
    2**63 - 1,
    -(2**63),
    1_738_000_000,
    *(int(ts.timestamp() * 1000) for ts in TIMES),
]

# Table name -> (rows to generate per load, key columns, each column's type and candidate values).
TABLES: Mapping[
    str, tuple[int, Sequence[str], Mapping[str, tuple[pa.DataType, Sequence]]]
] = {
    "fact_stream": (
        400,
        ["stream_id"],
        {
            "stream_id": (
                LONG,
                _add_skew([50, -(2**63), 2**63 - 1, *range(1000, 1400)]),
            ),
            "user_id": (LONG, [*USER_IDS, 999]),
            "track_id": (LONG, [*TRACK_IDS, 999]),
            "date_key": (LONG, [*DATE_KEYS, 999]),
            "listen_duration": (INT, [-5, 0, 29, 30, 150, 299, 7200, 7201, 2**31 - 1]),
            "device_type": (TEXT, DEVICES),
            "stream_timestamp": (TIME, TIMES),
        },
    ),
    "dim_user": (
        90,
        ["change_id"],
        {
            "user_id": (LONG, USER_IDS),
            "user_name": (TEXT, ["Ann"] * 30 + NAMES),
            "country": (TEXT, ["de"] * 15 + COUNTRIES),
            "tier": (TEXT, ["free"] * 5 + TIERS),
            "signup_date": (DATE, [DAYS[3]] * 60 + DAYS),
            "last_device": (TEXT, DEVICES),
            "updated_at": (TIME, TIMES),
            "change_id": (LONG, range(10**12)),
        },
    ),
    "dim_track": (
        50,
        ["track_id"],
        {
            "track_id": (LONG, TRACK_IDS),
            "track_name": (TEXT, NAMES),
            "artist_id": (LONG, [*ARTIST_IDS, 999]),
            "album_name": (TEXT, NAMES),
            "duration_sec": (INT, [-1, 0, 20, 149, 150, 299, 300]),
            "release_date": (DATE, DAYS),
            "is_explicit": (pa.bool_(), [True, False]),
            "royalty_rate": (
                pa.decimal128(9, 6),
                [Decimal(rate) for rate in ("0", "0.000001", "-1.5", "999.999999")],
            ),
            "parent_track_id": (LONG, [*TRACK_IDS, 999]),
            "updated_at": (TIME, TIMES),
        },
    ),
    "dim_artist": (
        20,
        ["artist_id"],
        {
            "artist_id": (LONG, ARTIST_IDS),
            "artist_name": (TEXT, NAMES),
            "genre": (TEXT, ["pop", " POP", "jazz", ""]),
            "country": (TEXT, COUNTRIES),
            "bio": (TEXT, ["line\nbreak", "long " * 8_000]),
            "updated_at": (TIME, TIMES),
        },
    ),
    "dim_date": (
        30,
        ["date_key"],
        {
            "date_key": (LONG, DATE_KEYS),
            "date": (DATE, DAYS),
            "day": (TEXT, ["Mon", " monday", ""]),
            "is_holiday": (pa.bool_(), [True, False]),
        },
    ),
    "app_sessions": (
        90,
        ["session_id"],
        {
            "session_id": (LONG, _add_skew(range(100))),
            "user_id": (LONG, _add_skew(range(80))),
            "device_id": (LONG, range(250)),
            "started_at": (TEXT, SESSION_START_STRINGS),
            "ended_ms": (LONG, SESSION_END_MILLIS),
            "distance_miles": (pa.float64(), [0.0, -1.5, 0.1, 1e30]),
            "app_version": (TEXT, ["1.0", ""]),
            "network": (TEXT, ["wifi", "5G"]),
        },
    ),
    "playlist_tracks": (
        120,
        ["playlist_id", "track_id"],
        {
            "playlist_id": (LONG, _add_skew(range(4))),
            "track_id": (LONG, TRACK_IDS),
            "user_id": (LONG, USER_IDS),
            "slot": (
                TEXT,
                [
                    "1",
                    " +07 ",
                    "-2147483648",
                    "2147483648",
                    "1.0",
                    '"3"',
                    "",
                    "\t4",
                    "٣",
                    "zwölf",
                ],
            ),
            "added_on": (
                TEXT,
                [
                    "2025-01-31",
                    " 2024-02-29 ",
                    "2025-02-29",
                    "2025-1-5",
                    "2025",
                    "1000-01-01",
                    "",
                ],
            ),
            "remark": (TEXT, NAMES),
            "updated_at": (TIME, TIMES),
        },
    ),
    "play_feed": (
        150,
        ["play_id"],
        {
            "play_id": (LONG, _add_skew(range(60))),
            "user_id": (LONG, USER_IDS),
            "track_id": (LONG, TRACK_IDS),
            "listen_duration": (INT, [-5, 0, 30]),
            "device_type": (TEXT, DEVICES),
            "operation": (TEXT, ["insert", "update", "delete", "delete", "DELETE"]),
            "changed_at": (TIME, TIMES),
        },
    ),
}


def write_tables(output_dir: Path, seed: int = 0, loads: Sequence[int] = LOADS) -> str:
    """Write each table as `<name>.parquet` and return the directory. An empty `loads` produces empty tables."""
    rng = random.Random(seed)
    for name, (rows_per_load, key_columns, columns) in TABLES.items():
        rows, previous_by_key = [], {}
        for load_index, load_no in enumerate(loads):
            current_by_key = {}
            for _ in range(rows_per_load):
                row = _generate_row(
                    rng, columns, key_columns, progress=(load_index + 1) / len(loads)
                )
                key = tuple(row[column] for column in key_columns)
                if key in previous_by_key and rng.random() < 0.6:
                    changed_columns = rng.sample(list(columns), 1) + list(columns)[
                        -1:
                    ] * rng.randint(0, 1)
                    row = {
                        **previous_by_key[key],
                        **{column: row[column] for column in changed_columns},
                    }
                rows.append(current_by_key.setdefault(key, {**row, "load_no": load_no}))
            previous_by_key |= current_by_key
        rng.shuffle(rows)
        schema = pa.schema(
            [
                *((column, dtype) for column, (dtype, _) in columns.items()),
                ("load_no", INT),
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_row(
    rng: random.Random, columns: Mapping, key_columns: Sequence[str], progress: float
) -> dict:
    """Generate a random row. A higher `progress` (a later load) allows later dates and timestamps."""
    row = {}
    for column, (_, values) in columns.items():
        if any(
            values is time_values
            for time_values in (TIMES, DAYS, SESSION_START_STRINGS, SESSION_END_MILLIS)
        ):
            values = values[: round(len(values) * progress)]
        row[column] = (
            None
            if column not in key_columns and rng.random() < 0.08
            else rng.choice(values)
        )
    return row
