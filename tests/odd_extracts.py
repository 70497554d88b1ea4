"""Small synthetic extracts covering every kind of data quality issue that the jobs must handle."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests import builders
from tests.builders import (
    to_epoch_ms,
    make_event,
    make_log_line,
    make_record,
    make_song_json,
)

SKEWED_USER_ID = 2**40
ARTISTS = [
    "Ava",
    "Bo",
    "Cy",
    "Zoë",
    "Émile",
    "\U0001f3b5 Band",
    "ｚ wide",
    "Unknown Artist",
    "",
]
TITLES = ["Dawn", "Dusk", "Noon", "Café", "1999"]
DURATIONS = [199.5, 200, 200.4, 200.5, 201.49999, 90, 0.4, 40_000]
# Timestamps near the year boundary, the cutover between deliveries and the start of daylight saving time.
BASE_TIMESTAMPS = [
    "2024-12-29 23:40",
    "2024-12-31 23:50",
    "2025-02-03 12:00",
    "2025-02-28 23:45",
    "2025-03-09 01:55",
]
REPORT_WINDOWS = [
    ("2024-12-01", "2025-04-01"),
    ("2024-12-31 23:50", "2025-01-01"),
    ("2025-03-09 02:00", "2025-03-09 03:00"),
    ("2025-03-09 02:00", "2025-03-09 03:00"),
    ("2025-02-03 12:00", "2025-02-03 12:00"),
    ("2025-03-01", "2025-02-01"),
    ("2030-01-01", "2030-02-01"),
    (None, "2025-04-01"),
    ("2024-12-01", None),
]
BAD_LINES = [
    "",
    " \t",
    "not json",
    "[1, 2]",
    make_log_line()[:-20],
    make_log_line() + make_log_line(),
    make_log_line(level="premium"),
    make_log_line(user_id="abc", auth="far too long for it"),
    make_log_line(status=40_000),
    make_log_line(session_id=1.5),
    json.dumps(
        {"Artist": "Ava", "device": {"os": "x"}, "tags": [1], "ok": True, "ts": None}
    ),
]
BAD_FILES = [
    "",
    make_song_json()[:-5],
    make_song_json(year="soon"),
    make_song_json(artist_id="A" * 21),
    make_song_json() * 2,
]


def write_edge_case_extracts(output_dir):
    rng = random.Random(7)
    records = [_make_edge_case_record(rng) for _ in range(80)]
    records += rng.choices(records, k=8)
    late_records = [_make_edge_case_record(rng) for _ in range(40)]
    events = [_make_edge_case_event(rng, records + late_records) for _ in range(600)]
    events += [
        event | {"log_date": date(2025, 3, 12)} for event in rng.choices(events, k=40)
    ]
    lines = [
        make_log_line(**_make_edge_case_event(rng, late_records)) for _ in range(200)
    ]
    bodies = [json.dumps(row, indent=rng.choice([None, 1])) for row in late_records]
    write_extracts(
        output_dir,
        events,
        records,
        lines + BAD_LINES,
        bodies + BAD_FILES,
        REPORT_WINDOWS,
    )


def write_extracts(output_dir, events=(), records=(), lines=(), bodies=(), windows=()):
    """Write the six extracts as Parquet, with small row groups so that reads can be split across tasks."""
    numbered_lines = [
        {
            "file_path": f"logs/{index // 50}.json",
            "line_no": index % 50 + 1,
            "line": line,
        }
        for index, line in enumerate(lines)
    ]
    files = [
        {"file_path": f"songs/{index}.json", "body": body}
        for index, body in enumerate(bodies)
    ]
    start_times, end_times = (
        pa.array(
            [
                window[bound] and datetime.fromisoformat(window[bound])
                for window in windows
            ],
            pa.timestamp("us"),
        )
        for bound in (0, 1)
    )
    tables = {
        "listen_events": builders.make_arrow_table(events, builders.EVENT_SCHEMA),
        "song_records": builders.make_arrow_table(records, builders.RECORD_SCHEMA),
        "log_lines": builders.make_arrow_table(numbered_lines, builders.LINE_SCHEMA),
        "song_files": builders.make_arrow_table(files, builders.FILE_SCHEMA),
        "log_paths": pa.table(
            {
                "ordinal": range(1, len(builders.LOG_PATHS) + 1),
                "column_name": list(builders.LOG_PATHS),
                "json_path": list(builders.LOG_PATHS.values()),
            }
        ),
        "report_windows": pa.table(
            {
                "window_id": pa.array(range(len(windows)), pa.int64()),
                "label": pa.nulls(len(windows), pa.string()),
                "start_time": start_times,
                "end_time": end_times,
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=100)


def _make_edge_case_record(rng):
    return _inject_nulls(
        rng,
        make_record(
            artist_id=f"AR{rng.randrange(14)}",
            artist_name=rng.choice(ARTISTS),
            artist_location=rng.choice(["Oslo", "", "x" * 300]),
            artist_latitude=rng.choice([59.5, -59.5, 59.51, 90.2]),
            artist_longitude=rng.choice([10.75, -0.5, 180.0]),
            song_id=f"S{rng.randrange(50)}",
            title=rng.choice(TITLES),
            duration=rng.choice(DURATIONS),
            year=rng.choice([0, 1989, 1990, 2024]),
        ),
    )


def _make_edge_case_event(rng, records):
    song = records[0] if rng.random() < 1 / 3 else rng.choice(records)
    base_timestamp = rng.choice(BASE_TIMESTAMPS)
    log_date = date.fromisoformat(base_timestamp[:10]) + timedelta(
        rng.choice([0, 0, 0, 1, 70])
    )
    transform_title = rng.choice(
        [str] * 8 + [str.upper, lambda text: f" {text}  ".replace("é", "é")]
    )
    row = make_event(
        artist=song["artist_name"],
        song=song["title"] and transform_title(song["title"]),
        length=rng.choice([song["duration"]] * 6 + [202.4, 250]),
        user_id=SKEWED_USER_ID if rng.random() < 1 / 3 else rng.randrange(1, 12),
        first_name=rng.choice(["Ann", "Max", ""]),
        last_name=rng.choice(["Lee", "Roe"]),
        level=rng.choice(["free", "free", "paid", "paid", "Paid"]),
        location=rng.choice(["Oslo", "Bergen", ""]),
        page=rng.choice(["Play", "Home"]),
        session_id=rng.choice([1, 2, 40_000]),
        item_in_session=rng.randrange(3),
        ts=to_epoch_ms(base_timestamp)
        + rng.randrange(8) * 600_000
        + rng.choice([0, 0, 1, 999]),
    )
    return _inject_nulls(rng, row) | {"log_date": log_date}


def _inject_nulls(rng, row):
    return {name: None if rng.random() < 0.03 else value for name, value in row.items()}
