"""Reports over time windows, given as rows of window_id, start_time (inclusive) and end_time (exclusive).

Windows may overlap. A window with a null bound or with end_time <= start_time matches no plays.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import floor_divide
from playmart.operators.ranking import get_top_per_group
from playmart.star.dimensions import build_artist_name_lookup

_BUCKET_DAYS = 7


def unique_artists_in_window(plays: DataFrame, windows: DataFrame) -> DataFrame:
    """Count distinct artists and plays in each window, returning 0 for windows with no plays."""
    counts = (
        _count_artist_plays_per_window(plays, windows)
        .groupBy("window_id")
        .agg(F.count("*").alias("unique_artists"), F.sum("plays").alias("plays"))
    )
    return (
        windows.select("window_id")
        .join(counts, "window_id", "left")
        .fillna(0, ["unique_artists", "plays"])
    )


def top_artist_in_window(
    plays: DataFrame, windows: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the most-played artist in each window that has plays, breaking ties by the lowest artist_id."""
    top_artists = get_top_per_group(
        _count_artist_plays_per_window(plays, windows),
        ["window_id"],
        [F.desc("plays"), "artist_id"],
        1,
    )
    return top_artists.join(
        build_artist_name_lookup(records), "artist_id", "left"
    ).select("window_id", "artist_id", "artist_name", "plays")


def _count_artist_plays_per_window(plays: DataFrame, windows: DataFrame) -> DataFrame:
    """Count plays per window and artist, equi-joining on weekly buckets to compare plays only with nearby windows."""
    start = F.col("start_time")
    end = F.col("end_time")
    play_time = F.col("sp_start_time")
    window_buckets = windows.filter(start < end).withColumn(
        "bucket", F.explode(F.sequence(_get_time_bucket(start), _get_time_bucket(end)))
    )
    return (
        plays.withColumn("bucket", _get_time_bucket(play_time))
        .join(window_buckets, "bucket")
        .filter((play_time >= start) & (play_time < end))
        .groupBy("window_id", F.col("sp_artist_id").alias("artist_id"))
        .agg(F.count("*").alias("plays"))
    )


def _get_time_bucket(timestamp: Column) -> Column:
    return floor_divide(F.unix_date(timestamp.cast("date")), _BUCKET_DAYS)
