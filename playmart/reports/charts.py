"""Song and artist popularity reports. All rankings break ties by the smaller id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import week_start
from playmart.functions.numbers import round_to_decimal
from playmart.operators.ranking import get_top_per_group
from playmart.scratch import materialize
from playmart.star.dimensions import build_artist_name_lookup


def weekly_song_chart(plays: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's ``k`` most-played songs, with their position among all songs in the previous week.

    Ranking a whole week would sort its songs in a single task. Instead, a charted song's previous position
    is computed by counting the songs ranked at or above it, which takes ``k`` comparisons per song.
    """
    weekly_counts = materialize(
        plays.groupBy(
            week_start(F.col("sp_start_time")).alias("week_start"),
            F.col("sp_song_id").alias("song_id"),
        ).agg(
            F.count("*").alias("plays"),
            F.count_distinct("sp_user_id").alias("listeners"),
        )
    )
    chart = get_top_per_group(
        weekly_counts, ["week_start"], [F.desc("plays"), "song_id"], k
    )
    previous_week = weekly_counts.select(
        F.date_add("week_start", 7).alias("week_start"),
        "song_id",
        F.struct((-F.col("plays")).alias("fewer"), "song_id").alias("standing"),
    )
    # The chart is safe to broadcast: it has at most k rows per week, regardless of the number of songs.
    charted_songs = previous_week.join(
        F.broadcast(chart.select("week_start", "song_id")), ["week_start", "song_id"]
    )
    all_sort_keys = previous_week.select("week_start", F.col("standing").alias("rival"))
    previous_positions = (
        all_sort_keys.join(F.broadcast(charted_songs), "week_start")
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy("week_start", "song_id")
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    return chart.join(previous_positions, ["week_start", "song_id"], "left").select(
        "week_start", "position", "song_id", "plays", "listeners", "previous_position"
    )


def top_artists_by_location(
    plays: DataFrame, records: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` most-played artists in each listener location, with their share of its plays."""
    counts = (
        plays.filter(F.col("sp_location").isNotNull())
        .groupBy(
            F.col("sp_location").alias("location"),
            F.col("sp_artist_id").alias("artist_id"),
        )
        .agg(F.count("*").alias("plays"))
    )
    totals = counts.groupBy("location").agg(F.sum("plays").alias("total"))
    return (
        get_top_per_group(counts, ["location"], [F.desc("plays"), "artist_id"], k)
        .join(totals, "location")
        .join(build_artist_name_lookup(records), "artist_id", "left")
        .withColumn("share", F.col("plays") / F.col("total"))
        .select("location", "position", "artist_id", "artist_name", "plays", "share")
    )


def plays_by_artist_origin(plays: DataFrame) -> DataFrame:
    """Count plays, artists and listeners by artist location, on a one-degree latitude/longitude grid.

    Requires the matched record's coordinates. Missing or out-of-range coordinates are grouped into one null cell.
    """
    latitude = F.col("artist_latitude")
    longitude = F.col("artist_longitude")
    has_valid_coordinates = latitude.between(-90, 90) & longitude.between(-180, 180)
    return plays.groupBy(
        F.when(has_valid_coordinates, round_to_decimal(latitude))
        .cast("int")
        .alias("latitude"),
        F.when(has_valid_coordinates, round_to_decimal(longitude))
        .cast("int")
        .alias("longitude"),
    ).agg(
        F.count("*").alias("plays"),
        F.count_distinct("sp_artist_id").alias("artists"),
        F.count_distinct("sp_user_id").alias("listeners"),
    )


def catalogue_reach(plays: DataFrame, records: DataFrame) -> DataFrame:
    """Count played and unplayed songs per decade, using each song's latest year. Decade 0 means unknown."""
    year = F.greatest(F.max("year").cast("int"), F.lit(0))
    songs = (
        records.filter(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg((year - year % 10).alias("decade"))
    )
    play_counts = plays.groupBy(F.col("sp_song_id").alias("song_id")).agg(
        F.count("*").alias("plays")
    )
    return (
        songs.join(play_counts, "song_id", "left")
        .groupBy("decade")
        .agg(
            F.count("*").alias("songs"),
            F.count("plays").alias("played_songs"),
            F.count_if(F.col("plays").isNull()).alias("unplayed_songs"),
            F.coalesce(F.sum("plays"), F.lit(0)).alias("plays"),
        )
    )
