"""Column-level data quality checks, each computed in a single pass over a table."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import integer_range
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, Table
from playmart.star import dimensions, fact

# Maps each staging text column to the star schema fields it is loaded into.
_TARGET_FIELDS = {
    "first_name": [USERS.field("u_first_name")],
    "last_name": [USERS.field("u_last_name")],
    "gender": [USERS.field("u_gender")],
    "level": [USERS.field("u_level"), SONGPLAYS.field("sp_level")],
    "location": [SONGPLAYS.field("sp_location")],
    "user_agent": [SONGPLAYS.field("sp_user_agent")],
    "artist_id": [
        ARTISTS.field("a_id"),
        SONGS.field("s_artist_id"),
        SONGPLAYS.field("sp_artist_id"),
    ],
    "artist_name": [ARTISTS.field("a_name")],
    "artist_location": [ARTISTS.field("a_location")],
    "song_id": [SONGS.field("s_id"), SONGPLAYS.field("sp_song_id")],
    "title": [SONGS.field("s_title")],
}


def count_missing_values(events: DataFrame, records: DataFrame) -> DataFrame:
    """Count the candidate rows and null values for each required star schema column."""
    matched_events = fact.join_events_to_records(events, records)
    candidates = [
        (
            SONGPLAYS,
            matched_events.withColumns(
                {"sp_id": F.lit(0), "sp_start_time": F.col("ts")}
            ),
        ),
        (USERS, dimensions.extract_user_observations(events)),
        (SONGS, dimensions.select_song_columns(records)),
        (ARTISTS, dimensions.select_artist_columns(records)),
        (TIME, events.select(*[F.col("ts").alias(name) for name in TIME.columns])),
    ]
    return reduce(
        DataFrame.unionByName, [count_nulls(df, table) for table, df in candidates]
    )


def count_nulls(df: DataFrame, table: Table) -> DataFrame:
    """Count the rows and null values in ``df`` for each required column of ``table``."""
    return _run_audits(
        df,
        (
            {
                "table_name": F.lit(table.name),
                "column_name": F.lit(name),
                "candidates": F.count("*"),
                "null_rows": F.count_if(F.col(name).isNull()),
            }
            for name in table.required
        ),
    )


def get_strictest_byte_limits(staging_table: Table) -> dict[str, int]:
    """Return the smallest byte limit for each staging text column, across the column and its star schema targets."""
    return {
        field.name: min(
            target.max_bytes for target in [field, *_TARGET_FIELDS.get(field.name, [])]
        )
        for field in staging_table.fields
        if field.max_bytes is not None
    }


def count_length_violations(
    df: DataFrame, table_name: str, byte_limits: dict[str, int]
) -> DataFrame:
    """Count the values that exceed each column's UTF-8 byte limit, and report the maximum byte length."""
    return _run_audits(
        df,
        (
            {
                "table_name": F.lit(table_name),
                "column_name": F.lit(column),
                "byte_limit": F.lit(limit),
                "too_long": F.count_if(F.octet_length(column) > limit),
                "max_bytes": F.max(F.octet_length(column)),
            }
            for column, limit in byte_limits.items()
        ),
    )


def count_integer_overflows(
    df: DataFrame, columns: Iterable[str], target_types: Iterable[str]
) -> DataFrame:
    """Count the rows and distinct values in each column that would overflow each narrower integer type."""
    columns, target_types = list(columns), list(target_types)
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        F.count("*").alias("copies")
    )

    def build_audit(name: str, sql_type: str) -> dict[str, Column]:
        overflows = ~F.col(name).between(*integer_range(sql_type))
        return {
            "column_name": F.lit(name),
            "target_type": F.lit(sql_type),
            "bad_rows": F.coalesce(F.sum(F.when(overflows, F.col("copies"))), F.lit(0)),
            "bad_values": F.count_if(overflows),
            "min_value": F.min(name),
            "max_value": F.max(name),
        }

    return _run_audits(
        value_counts,
        (build_audit(name, sql_type) for name in columns for sql_type in target_types),
    )


def _run_audits(df: DataFrame, audits: Iterable[dict[str, Column]]) -> DataFrame:
    """Run all audits in a single aggregation, which returns one row per audit even for empty input."""
    audit_structs = [
        F.struct(*[value.alias(name) for name, value in audit.items()])
        for audit in audits
    ]
    return df.agg(F.array(*audit_structs).alias("audits")).select(F.inline("audits"))
