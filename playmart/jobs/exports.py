"""Derived tables and file exports for use outside the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.constraints import is_accepted
from playmart.operators.ordering import sort_into_partitions, with_row_number_per_key
from playmart.schemas import (
    EVENT_FIELDS,
    REJECT_COLUMN,
    REJECT_REASON,
    REJECT_SOURCE,
    Table,
    make_unconstrained_fields,
)
from playmart.scratch import discarding_scratch
from playmart.sources.json_records import parse_log_lines
from playmart.sources.mapping import PathMapping
from playmart.star.history import build_level_history
from playmart.star.wide import build_wide_plays
from playmart.warehouse import Warehouse

SONGPLAYS_WIDE = Table(
    "songplays_wide",
    make_unconstrained_fields(
        start_time="timestamp_ntz",
        user_id="bigint",
        full_name="string",
        level="string",
        current_level="string",
        song_id="string",
        title="string",
        artist_id="string",
        artist_name="string",
        year="smallint",
        month="smallint",
        hour="smallint",
        weekday="smallint",
    ),
    folders=("year", "month"),
    by_load=False,
)
USER_LEVEL_HISTORY = Table(
    "user_level_history",
    make_unconstrained_fields(
        user_id="bigint",
        version="int",
        level="string",
        valid_from="timestamp_ntz",
        valid_to="timestamp_ntz",
        events="bigint",
    ),
    by_load=False,
)
CLEAN_EVENTS = Table(
    "clean_events",
    EVENT_FIELDS + make_unconstrained_fields(first_log_date="date", copies="bigint"),
    folders=("first_log_date",),
    by_load=False,
)
LOG_LOAD_ERRORS = Table(
    "log_load_errors",
    make_unconstrained_fields(
        file_path="string",
        line_no="bigint",
        column_name="string",
        reason="string",
        line="string",
    ),
    by_load=False,
)

_EVENT_SORT_COLUMNS = ["user_id", "ts", "session_id", "item_in_session", "page"]


@discarding_scratch()
def publish_wide_plays(
    warehouse: Warehouse, plays: DataFrame, users: DataFrame, records: DataFrame
) -> None:
    """Write the denormalized plays table, partitioned by year and month."""
    warehouse.replace(SONGPLAYS_WIDE, build_wide_plays(plays, users, records))


@discarding_scratch()
def publish_level_history(warehouse: Warehouse, events: DataFrame) -> None:
    """Write each user's subscription level history as SCD Type 2 validity intervals."""
    warehouse.replace(USER_LEVEL_HISTORY, build_level_history(events))


def publish_clean_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Write the deduplicated log records, partitioned by their first delivery date."""
    deduped_df = events.groupBy(*[field.name for field in EVENT_FIELDS]).agg(
        F.min("log_date").alias("first_log_date"), F.count("*").alias("copies")
    )
    warehouse.replace(CLEAN_EVENTS, deduped_df)


def publish_load_errors(
    warehouse: Warehouse, lines: DataFrame, paths: PathMapping
) -> None:
    """Write the log lines that a load would reject, with the failing column, without loading the valid lines."""
    rejected_df = parse_log_lines(lines, paths).filter(~is_accepted())
    column_renames = {
        REJECT_COLUMN: "column_name",
        REJECT_REASON: "reason",
        REJECT_SOURCE: "line",
    }
    warehouse.replace(LOG_LOAD_ERRORS, rejected_df.withColumnsRenamed(column_renames))


@discarding_scratch()
def export_user_events(events: DataFrame, folder: str) -> None:
    """Write each user's events, numbered from 1 in time order, as Parquet files in a new ``folder``.

    Read in file name order, the output is globally sorted by user_id and event_no. Spark pads the part number
    in file names to five digits, so this holds for up to 100,000 shuffle partitions.
    """
    sorted_df = sort_into_partitions(
        events.filter(F.col("user_id").isNotNull()).select(*_EVENT_SORT_COLUMNS),
        _EVENT_SORT_COLUMNS,
    )
    numbered_df = with_row_number_per_key(sorted_df, ["user_id"], "event_no").select(
        "user_id", "event_no", *_EVENT_SORT_COLUMNS[1:]
    )
    numbered_df.sortWithinPartitions("user_id", "event_no").write.parquet(folder)
