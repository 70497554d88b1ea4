"""Compare a plan's result with a DuckDB query over the same extracts."""

from collections import Counter
from pathlib import Path

import duckdb

EXTRACT_NAMES = [
    "listen_events",
    "song_records",
    "log_lines",
    "song_files",
    "log_paths",
    "report_windows",
]


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in EXTRACT_NAMES:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert _to_rounded_multiset(actual) == _to_rounded_multiset(expected)


def _to_rounded_multiset(table):
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )
