"""The user, song, artist and time dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import (
    extract_date_parts,
    truncating_divide,
    from_epoch_seconds,
    year_fits_smallint,
)
from playmart.functions.numbers import round_to_decimal
from playmart.operators.constraints import (
    MISSING,
    OUT_OF_RANGE,
    flag_missing,
    is_complete,
)
from playmart.operators.ranking import get_max_per_key
from playmart.schemas import (
    ARTISTS,
    REJECT_COLUMN,
    REJECT_REASON,
    REJECT_SOURCE,
    SONGS,
    NUM_USER_BUCKETS,
    USERS,
)

# Maps each user dimension column to its source event column.
_USER_COLUMN_MAPPING = {
    "u_id": "user_id",
    "u_first_name": "first_name",
    "u_last_name": "last_name",
    "u_gender": "gender",
    "u_level": "level",
    "last_ts": "ts",
    "last_session_id": "session_id",
    "last_item_in_session": "item_in_session",
}
USER_EVENT_COLUMNS = list(_USER_COLUMN_MAPPING.values())
USER_ATTRIBUTES = ["u_first_name", "u_last_name", "u_gender", "u_level"]
# Sort order for finding a user's latest observation; the attributes break any remaining ties.
USER_RECENCY_ORDER = [
    "last_ts",
    "last_session_id",
    "last_item_in_session",
    *USER_ATTRIBUTES,
]


def user_bucket() -> Column:
    """Return the hash bucket of ``u_id``, which partitions the user dimension."""
    return (
        F.pmod(F.xxhash64(F.col("u_id").cast("bigint")), F.lit(NUM_USER_BUCKETS))
        .cast("int")
        .alias("bucket")
    )


def to_user_candidates(df: DataFrame) -> DataFrame:
    """Prepare user rows for writing: add the bucket column and flag incomplete rows as rejects."""
    return flag_missing(df.select("*", user_bucket()), USERS)


def extract_user_observations(events: DataFrame) -> DataFrame:
    """Project each logged-in event onto the user dimension's columns."""
    logged_in = events.filter(F.col("user_id").isNotNull())
    return logged_in.select(
        *[F.col(source).alias(name) for name, source in _USER_COLUMN_MAPPING.items()]
    )


def users(events: DataFrame) -> DataFrame:
    """Return the latest complete observation for each user."""
    observations = extract_user_observations(events)
    return get_max_per_key(
        observations.filter(is_complete(observations, USERS)),
        ["u_id"],
        USER_RECENCY_ORDER,
    )


def build_user_candidates(events: DataFrame) -> DataFrame:
    """Return the rows of :func:`users`, plus a reject for each user with no complete observation."""
    observations = extract_user_observations(events)
    sort_columns = [
        is_complete(observations, USERS).alias("complete"),
        *USER_RECENCY_ORDER,
    ]
    return to_user_candidates(
        get_max_per_key(observations, ["u_id"], sort_columns).drop("complete")
    )


def get_latest_observations(events: DataFrame) -> DataFrame:
    """Return the latest observation for each user, flagged as a reject if it is incomplete."""
    return to_user_candidates(
        get_max_per_key(extract_user_observations(events), ["u_id"], USER_RECENCY_ORDER)
    )


def select_song_columns(records: DataFrame) -> DataFrame:
    """Project catalogue records onto the song dimension's columns. Year 0 (unknown) is preserved."""
    return records.select(
        F.col("song_id").alias("s_id"),
        F.col("title").alias("s_title"),
        F.col("artist_id").alias("s_artist_id"),
        F.col("year").cast("int").alias("s_year"),
        round_to_decimal(F.col("duration")).alias("s_duration"),
    )


def songs(records: DataFrame) -> DataFrame:
    """Return the complete song rows. They are not deduplicated, so a song id can repeat."""
    song_rows = select_song_columns(records)
    return song_rows.filter(is_complete(song_rows, SONGS))


def build_song_candidates(records: DataFrame) -> DataFrame:
    """Return the rows of :func:`songs`, plus the incomplete records flagged as rejects."""
    return flag_missing(select_song_columns(records), SONGS)


def select_artist_columns(records: DataFrame) -> DataFrame:
    """Project catalogue records onto the artist dimension's columns, leaving coordinates unrounded."""
    return records.select(
        F.col("artist_id").alias("a_id"),
        F.col("artist_name").alias("a_name"),
        F.col("artist_location").alias("a_location"),
        F.col("artist_latitude").alias("a_latitude"),
        F.col("artist_longitude").alias("a_longitude"),
    )


def build_artist_candidates(records: DataFrame) -> DataFrame:
    """Return one row per distinct combination of artist attributes, so an artist id can repeat.

    Coordinates are rounded to whole degrees after deduplication, so the result can contain exact duplicates.
    """
    rounded_coordinates = {
        name: round_to_decimal(F.col(name), digits=10)
        for name in ("a_latitude", "a_longitude")
    }
    return flag_missing(
        select_artist_columns(records).distinct().withColumns(rounded_coordinates),
        ARTISTS,
    )


def deduplicate_artists_by_id(records: DataFrame) -> DataFrame:
    """Return the most frequent attribute variant for each artist id, with the artist's variant and record counts.

    Ties are broken by name, location, latitude and longitude, ascending with nulls last.
    """
    artist_rows = select_artist_columns(records)
    attributes = [name for name in artist_rows.columns if name != "a_id"]
    variants = (
        artist_rows.filter(is_complete(artist_rows, ARTISTS))
        .groupBy(*artist_rows.columns)
        .agg(F.count("*").alias("records"))
    )
    sort_keys = [-F.col("records")] + [
        key for name in attributes for key in (F.isnull(name), F.col(name))
    ]
    return (
        variants.groupBy("a_id")
        .agg(
            F.min(F.struct(*sort_keys)).alias("best"),
            F.count("*").alias("variants"),
            F.sum("records").alias("records"),
        )
        .select("a_id", *[f"best.{name}" for name in attributes], "variants", "records")
    )


def build_artist_name_lookup(records: DataFrame) -> DataFrame:
    """Return one display name per artist id, choosing the lexicographically smallest."""
    return records.groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"))


def build_song_title_lookup(records: DataFrame) -> DataFrame:
    """Return one display title per song id, choosing the lexicographically smallest."""
    return records.groupBy("song_id").agg(F.min("title").alias("title"))


def build_time_rows(events: DataFrame) -> DataFrame:
    """Return one row per distinct event timestamp, truncated to the second, with its date parts."""
    valid_events = events.filter(year_fits_smallint(F.col("ts")))
    seconds = valid_events.select(
        truncating_divide(F.col("ts"), 1000).alias("second")
    ).distinct()
    start_times = seconds.select(
        from_epoch_seconds(F.col("second")).alias("t_start_time")
    )
    return start_times.withColumns(
        {
            f"t_{name}": part
            for name, part in extract_date_parts(F.col("t_start_time")).items()
        }
    )


def build_time_rejects(events: DataFrame) -> DataFrame:
    """Return a reject for each event with a null timestamp or out-of-range year, including the full event as JSON."""
    return events.filter(
        F.col("ts").isNull() | ~year_fits_smallint(F.col("ts"))
    ).select(
        F.when(F.col("ts").isNull(), MISSING)
        .otherwise(OUT_OF_RANGE)
        .alias(REJECT_REASON),
        F.lit("t_start_time").alias(REJECT_COLUMN),
        F.to_json(F.struct("*")).alias(REJECT_SOURCE),
    )


def build_time_candidates(events: DataFrame) -> DataFrame:
    """Return the rows of :func:`build_time_rows`, plus rejects for events without a valid timestamp."""
    return build_time_rows(events).unionByName(
        build_time_rejects(events), allowMissingColumns=True
    )
