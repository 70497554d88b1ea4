"""The star schema denormalized into one wide table, for tools that do not support joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import extract_date_parts
from playmart.functions.text import full_name
from playmart.scratch import materialize
from playmart.star.dimensions import build_artist_name_lookup, build_song_title_lookup


def build_wide_plays(
    plays: DataFrame, users: DataFrame, records: DataFrame
) -> DataFrame:
    """Return exactly one row per play, with the user's name and current level, song title, artist and date parts.

    Song and artist ids repeat in the catalogue, so both lookups are deduplicated first. All three lookups are
    materialized before the joins, so Spark can broadcast them or split partitions skewed by a user or song.
    """
    user_lookup = users.select(
        F.col("u_id").alias("user_id"),
        full_name(F.col("u_first_name"), F.col("u_last_name")).alias("full_name"),
        F.col("u_level").alias("current_level"),
    )
    date_parts = extract_date_parts(F.col("start_time"))
    play_columns = ["start_time", "user_id", "level", "song_id", "artist_id"]
    return (
        plays.select(*[F.col(f"sp_{name}").alias(name) for name in play_columns])
        .join(materialize(user_lookup), "user_id", "left")
        .join(materialize(build_song_title_lookup(records)), "song_id", "left")
        .join(materialize(build_artist_name_lookup(records)), "artist_id", "left")
        .withColumns(
            {name: date_parts[name] for name in ("year", "month", "hour", "weekday")}
        )
    )
