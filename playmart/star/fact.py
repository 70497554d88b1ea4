"""The songplays fact table. Logs have no song id, so events are joined to songs on artist, title and length."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import (
    to_epoch_seconds,
    epoch_ms_to_truncated_timestamp,
)
from playmart.functions.numbers import round_to_decimal
from playmart.operators.bloom import apply_bloom_filter
from playmart.operators.constraints import (
    OUT_OF_RANGE,
    flag_missing,
    is_accepted,
    is_complete,
)
from playmart.operators.joins import join_summary
from playmart.operators.numbering import with_position_by_histogram
from playmart.schemas import REJECT_COLUMN, REJECT_REASON, SONGPLAYS

JOIN_KEY = ["artist", "song", "seconds"]
# The event columns required to build the fact table.
EVENT_COLUMNS = [
    "artist",
    "song",
    "length",
    "ts",
    "user_id",
    "level",
    "session_id",
    "location",
    "user_agent",
]
PLAY_COLUMNS = [name for name in SONGPLAYS.columns if name != "sp_id"]
PLAY_SORT_COLUMNS = [
    "sp_start_time",
    "sp_user_id",
    "sp_session_id",
    "sp_song_id",
    "sp_level",
    "sp_artist_id",
    "sp_location",
    "sp_user_agent",
]


def is_song_event() -> Column:
    """Return whether an event has a non-null artist, song and length, regardless of its page."""
    return (
        F.col("artist").isNotNull()
        & F.col("song").isNotNull()
        & F.col("length").isNotNull()
    )


def add_event_join_keys(events: DataFrame, scale: int = 0) -> DataFrame:
    """Return the song events with the ``JOIN_KEY`` columns, rounding lengths to ``scale`` decimal places."""
    return events.filter(is_song_event()).withColumn(
        "seconds", round_to_decimal(F.col("length"), scale)
    )


def add_record_join_keys(records: DataFrame, scale: int = 0) -> DataFrame:
    """Add the ``JOIN_KEY`` columns to the catalogue records."""
    return records.withColumns(
        {
            "artist": F.col("artist_name"),
            "song": F.col("title"),
            "seconds": round_to_decimal(F.col("duration"), scale),
        }
    )


def bloom_filter_records(events: DataFrame, records: DataFrame) -> DataFrame:
    """Prefilter the catalogue with a Bloom filter of the events' join keys; a few false positives may remain.

    Joining a delivery to the result gives the same plays as the full catalogue, which then only needs a scan.
    """
    return apply_bloom_filter(
        add_record_join_keys(records), add_event_join_keys(events), JOIN_KEY
    ).select(*records.columns)


def join_events_to_records(
    events: DataFrame, records: DataFrame, scale: int = 0
) -> DataFrame:
    """Inner join events to catalogue records, returning the fact columns (except the id) and record details.

    Strings must match exactly. Unmatched events are dropped, and an event with several matches yields
    one row per match. Both sides feed the join directly from their scans, so Spark can broadcast a
    small catalogue or otherwise split the skewed partition of a popular song.
    """
    return (
        add_event_join_keys(events, scale)
        .join(add_record_join_keys(records, scale), JOIN_KEY)
        .select(
            epoch_ms_to_truncated_timestamp(F.col("ts")).alias("sp_start_time"),
            F.col("user_id").alias("sp_user_id"),
            F.col("level").alias("sp_level"),
            F.col("song_id").alias("sp_song_id"),
            F.col("artist_id").alias("sp_artist_id"),
            F.col("session_id").alias("sp_session_id"),
            F.col("location").alias("sp_location"),
            F.col("user_agent").alias("sp_user_agent"),
            "ts",
            "title",
            "seconds",
            "artist_latitude",
            "artist_longitude",
            *get_delivery_columns(events),
        )
    )


def plays(events: DataFrame, records: DataFrame, scale: int = 0) -> DataFrame:
    """Return the joined rows that have no nulls in required columns.

    Reports that read only fact columns accept either this result or the stored fact table.
    """
    joined = join_events_to_records(events, records, scale)
    return joined.filter(is_complete(joined, SONGPLAYS))


def build_play_candidates(
    events: DataFrame, records: DataFrame, scale: int = 0
) -> DataFrame:
    """Return all joined rows in the fact table's columns, with rejects flagged and no ids assigned yet."""
    joined = join_events_to_records(events, records, scale)
    flagged = flag_missing(joined, SONGPLAYS)
    ts_out_of_range = (F.col(REJECT_COLUMN) == "sp_start_time") & F.col(
        "ts"
    ).isNotNull()
    reason = (
        F.when(ts_out_of_range, OUT_OF_RANGE)
        .otherwise(F.col(REJECT_REASON))
        .alias(REJECT_REASON)
    )
    return flagged.select(
        *PLAY_COLUMNS, *get_delivery_columns(events), reason, REJECT_COLUMN
    )


def build_weighted_plays(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per matched event, with its play count in ``copies``, for count-only reports.

    Pre-aggregating the catalogue avoids join fan-out for songs that have thousands of duplicate records.
    """
    catalogue = add_record_join_keys(records).dropna(
        subset=["song_id", "artist_id", *JOIN_KEY]
    )
    record_counts = catalogue.groupBy(*JOIN_KEY).agg(F.count("*").alias("copies"))
    complete_events = add_event_join_keys(events).dropna(
        subset=["ts", "user_id", "level", "session_id"]
    )
    return join_summary(complete_events, record_counts, JOIN_KEY).select(
        epoch_ms_to_truncated_timestamp(F.col("ts")).alias("sp_start_time"),
        F.col("user_id").alias("sp_user_id"),
        F.col("level").alias("sp_level"),
        "copies",
    )


def unmatched_events(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return the song events that have no matching catalogue record."""
    catalogue_keys = add_record_join_keys(records).select(*JOIN_KEY).dropna().distinct()
    return join_summary(
        add_event_join_keys(events), catalogue_keys, JOIN_KEY, "left_anti"
    ).select(*events.columns)


def with_unique_ids(candidates: DataFrame, first_id: int = 0) -> DataFrame:
    """Assign unique ids from ``first_id`` upward to accepted plays. This avoids a shuffle but leaves gaps."""
    return candidates.withColumn(
        "sp_id", F.when(is_accepted(), F.monotonically_increasing_id() + first_id)
    )


def with_dense_ids(rows: DataFrame, first_id: int = 0) -> DataFrame:
    """Assign consecutive ids from ``first_id`` by ``PLAY_SORT_COLUMNS``, regardless of input order or partitioning.

    Rejected candidates get a null id. ``rows`` may contain just a prefix of the sort columns, which is
    enough for a report that reads no others. Plays are first counted per second, then sorted once.
    """
    sort_columns = [name for name in PLAY_SORT_COLUMNS if name in rows.columns]
    if sort_columns != PLAY_SORT_COLUMNS[: len(sort_columns)]:
        raise ValueError(
            f"Plays are numbered by leading columns of {PLAY_SORT_COLUMNS}, not by {sort_columns}"
        )
    epoch_seconds = to_epoch_seconds(F.col(sort_columns[0]))
    leading_key = (
        F.when(is_accepted(), epoch_seconds)
        if REJECT_REASON in rows.columns
        else epoch_seconds
    )
    numbered = with_position_by_histogram(
        rows, leading_key, sort_columns[1:], "position"
    )
    return numbered.select((F.col("position") + first_id).alias("sp_id"), *rows.columns)


def sum_dense_ids_by_date(rows: DataFrame) -> DataFrame:
    """Return one row per date, where ``sp_id`` is the sum of the ids :func:`with_dense_ids` assigns to its plays.

    Ids are consecutive within a date, so the sum follows from daily counts without sorting the plays.
    A report that sums ids over whole days can use these rows instead of the numbered plays.
    """
    daily_counts = rows.groupBy(
        F.col("sp_start_time").cast("date").cast("timestamp_ntz").alias("sp_start_time")
    ).count()
    count = F.col("count")
    last_id = F.sum(count).over(Window.orderBy("sp_start_time")) - 1
    first_id = last_id - count + 1
    id_sum = (
        (first_id + last_id).cast("decimal(19,0)") * count.cast("decimal(18,0)") / 2
    )
    return daily_counts.select(
        id_sum.cast("decimal(28,0)").alias("sp_id"), "sp_start_time"
    )


def get_delivery_columns(events: DataFrame) -> list[str]:
    """Return the lineage column ``log_date``, if present. Derived rows keep it so a delivery can be retracted."""
    return [name for name in ("log_date",) if name in events.columns]
