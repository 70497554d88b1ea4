"""Mappings from a staging table's columns to JSON paths."""

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import STAGING_EVENTS, Table

# Column name to JSON path. If a record has several invalid columns, the first in mapping order is reported.
PathMapping = dict[str, str]

_JSON_PATH_PATTERN = re.compile(
    r"""\$(?:\['(?P<single>.*?)'\]|\["(?P<double>.*?)"\]|\.(?P<bare>[^.\[]+))(?P<rest>[.\[].*)?"""
)


def map_by_name(table: Table) -> PathMapping:
    """Map each column to the top-level JSON key of the same name."""
    return {name: f"$['{name}']" for name in table.columns}


def map_by_position(paths: Sequence[str], table: Table = STAGING_EVENTS) -> PathMapping:
    """Map the nth column to the nth path."""
    if len(paths) != len(table.columns):
        raise ValueError(
            f"{table.name} has {len(table.columns)} columns but {len(paths)} paths were given"
        )
    return dict(zip(table.columns, paths))


def from_file(
    spark: SparkSession, path: str, table: Table = STAGING_EVENTS
) -> PathMapping:
    """Read a file of the form ``{"jsonpaths": ["$['artist']", ...]}``, one path per column in order."""
    row = spark.read.text(path, wholetext=True).first()
    if row is None:
        raise ValueError(f"{path} is empty")
    return map_by_position(json.loads(row.value)["jsonpaths"], table)


def from_rows(mapping_df: DataFrame, table: Table = STAGING_EVENTS) -> PathMapping:
    """Read a configuration table with one (ordinal, column_name, json_path) row per column."""
    entries = mapping_df.orderBy("ordinal").limit(len(table.columns) + 1).collect()
    if sorted(entry.column_name for entry in entries) != sorted(table.columns):
        raise ValueError(
            f"The mapping must name each column of {table.name} exactly once"
        )
    return {entry.column_name: entry.json_path for entry in entries}


def split_path(path: str) -> tuple[str, str]:
    """Split a JSON path into its top-level key and subpath: ``$.user['id']`` gives ``user`` and ``['id']``."""
    match = _JSON_PATH_PATTERN.fullmatch(path)
    if match is None:
        raise ValueError(f"Not a JSON path to a key: {path!r}")
    key = next(
        key for key in match.group("single", "double", "bare") if key is not None
    )
    return key, match["rest"] or ""
