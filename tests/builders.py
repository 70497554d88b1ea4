"""Builders for small test inputs. All names, songs and log lines are synthetic."""

import json
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from playmart.schemas import STAGING_EVENTS
from playmart.sources import mapping

LENGTH_TYPE = pa.decimal128(18, 5)
EVENT_SCHEMA = pa.schema(
    {
        "log_date": pa.date32(),
        "artist": pa.string(),
        "auth": pa.string(),
        "first_name": pa.string(),
        "gender": pa.string(),
        "item_in_session": pa.int16(),
        "last_name": pa.string(),
        "length": LENGTH_TYPE,
        "level": pa.string(),
        "location": pa.string(),
        "method": pa.string(),
        "page": pa.string(),
        "registration": pa.int64(),
        "session_id": pa.int64(),
        "song": pa.string(),
        "status": pa.int16(),
        "ts": pa.int64(),
        "user_agent": pa.string(),
        "user_id": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "num_songs": pa.int16(),
        "artist_id": pa.string(),
        "artist_latitude": pa.float64(),
        "artist_longitude": pa.float64(),
        "artist_location": pa.string(),
        "artist_name": pa.string(),
        "song_id": pa.string(),
        "title": pa.string(),
        "duration": LENGTH_TYPE,
        "year": pa.int16(),
    }
)
LINE_SCHEMA = pa.schema(
    {"file_path": pa.string(), "line_no": pa.int64(), "line": pa.string()}
)
FILE_SCHEMA = pa.schema({"file_path": pa.string(), "body": pa.string()})


def to_log_key(column):
    """Convert a snake_case column name to the camelCase key used in the logs."""
    first, *rest = column.split("_")
    return first + "".join(word.title() for word in rest)


LOG_PATHS = mapping.map_by_position(
    [f"$['{to_log_key(name)}']" for name in STAGING_EVENTS.columns]
)


def to_epoch_ms(timestamp):
    """A UTC time such as ``2025-01-06 10:00:00.5`` in epoch milliseconds."""
    return round(
        datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp() * 1000
    )


def make_event(**overrides):
    """Build an event of user 1 playing the default :func:`make_record` song, with ``overrides`` applied."""
    return {
        "log_date": date(2025, 1, 6),
        "artist": "Ava",
        "auth": "Logged In",
        "first_name": "Ann",
        "gender": "F",
        "item_in_session": 0,
        "last_name": "Lee",
        "length": 200,
        "level": "free",
        "location": "Oslo",
        "method": "PUT",
        "page": "Play",
        "registration": to_epoch_ms("2024-06-01"),
        "session_id": 10,
        "song": "Dawn",
        "status": 200,
        "ts": to_epoch_ms("2025-01-06 10:00"),
        "user_agent": "phone",
        "user_id": 1,
    } | overrides


def make_record(**overrides):
    return {
        "num_songs": 1,
        "artist_id": "AR1",
        "artist_latitude": 59.91,
        "artist_longitude": 10.75,
        "artist_location": "Oslo",
        "artist_name": "Ava",
        "song_id": "S1",
        "title": "Dawn",
        "duration": 200,
        "year": 2001,
    } | overrides


def make_log_line(**overrides):
    """Serialize an event from :func:`make_event` as a JSON log line."""
    return json.dumps(
        {
            to_log_key(name): value
            for name, value in make_event(**overrides).items()
            if name != "log_date"
        }
    )


def make_song_json(**overrides):
    """Serialize a song record from :func:`make_record` as the body of a JSON file."""
    return json.dumps(make_record(**overrides))


def make_arrow_table(rows, schema):
    decimal_columns = [field.name for field in schema if field.type == LENGTH_TYPE]
    converted_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_columns
            if row[name] is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, schema)


def make_events_df(spark, rows):
    return spark.createDataFrame(make_arrow_table(rows, EVENT_SCHEMA))


def make_records_df(spark, rows):
    return spark.createDataFrame(make_arrow_table(rows, RECORD_SCHEMA))


def make_lines_df(spark, lines, file_path="day.json"):
    rows = [
        {"file_path": file_path, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]
    return spark.createDataFrame(make_arrow_table(rows, LINE_SCHEMA))


def make_files_df(spark, bodies):
    rows = [
        {"file_path": f"{file_no:03}.json", "body": body}
        for file_no, body in enumerate(bodies, 1)
    ]
    return spark.createDataFrame(make_arrow_table(rows, FILE_SCHEMA))


def frame(spark, columns, rows):
    """Create a DataFrame from tuples and space-separated ``columns``, inferring types from the values."""
    return spark.createDataFrame(
        pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
    )


def with_failing_column(df, column):
    """Replace ``column`` with an expression that raises, to simulate a mid-write failure."""
    error_expr = F.raise_error("made to fail").cast(df.schema[column].dataType)
    # Without the shuffle, Spark would evaluate the expression on in-memory rows during query planning.
    return df.repartition(2).withColumn(column, error_expr)


def to_multiset(df, *columns):
    """Collect ``df``, or only ``columns``, into a Counter of tuples for order-insensitive comparison."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
