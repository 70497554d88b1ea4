"""Reports on listening activity over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import (
    SECONDS_PER_DAY,
    extract_date_parts,
    floor_divide,
    truncating_divide,
    to_epoch_seconds,
    from_epoch_seconds,
    hour_start,
)

HOURS_PER_WEEK = 7 * 24


def unique_songs_per_hour(plays: DataFrame) -> DataFrame:
    """Count distinct songs and plays for each clock hour with at least one play."""
    return plays.groupBy(hour_start(F.col("sp_start_time")).alias("hour_start")).agg(
        F.count_distinct("sp_song_id").alias("unique_songs"),
        F.count("*").alias("plays"),
    )


def song_peak_time(plays: DataFrame, title: str | None = None) -> DataFrame:
    """Return the hour of day and the weekday with the most plays for each title, or only for ``title`` if given.

    Songs that share a title are aggregated together, and ties go to the earlier hour or weekday.
    ``plays`` must have a ``title`` column.
    """
    if title is not None:
        plays = plays.filter(F.col("title") == title)
    date_parts = extract_date_parts(F.col("sp_start_time"))
    play_times = plays.select(
        "title",
        date_parts["hour"].alias("hour"),
        date_parts["weekday"].alias("weekday"),
    )
    counts = play_times.groupingSets(
        [["title", "hour"], ["title", "weekday"]], "title", "hour", "weekday"
    ).agg(F.count("*").alias("plays"))
    agg_exprs = [
        F.sum(F.when(F.col("hour").isNotNull(), F.col("plays"))).alias("plays")
    ]
    for part in ("hour", "weekday"):
        peak = F.min(
            F.when(
                F.col(part).isNotNull(),
                F.struct((-F.col("plays")).alias("fewer"), part),
            )
        )
        agg_exprs += [
            peak[part].alias(f"peak_{part}"),
            (-peak["fewer"]).alias(f"peak_{part}_plays"),
        ]
    return counts.groupBy("title").agg(*agg_exprs)


def plays_by_weekday_hour(plays: DataFrame) -> DataFrame:
    """Return total, paid and free play counts and the share of all plays for each of the week's 168 hours."""
    date_parts = extract_date_parts(F.col("sp_start_time"))
    counts = plays.groupBy(
        date_parts["weekday"].alias("weekday"), date_parts["hour"].alias("hour")
    ).agg(
        F.count("*").alias("plays"),
        F.count_if(F.col("sp_level") == "paid").alias("paid_plays"),
        F.count_if(F.col("sp_level") == "free").alias("free_plays"),
    )
    hour_grid = plays.sparkSession.range(0, HOURS_PER_WEEK, numPartitions=1).select(
        truncating_divide(F.col("id"), 24).cast("smallint").alias("weekday"),
        (F.col("id") % 24).cast("smallint").alias("hour"),
    )
    filled_counts = hour_grid.join(counts, ["weekday", "hour"], "left").fillna(0)
    return filled_counts.withColumn(
        "share", F.try_divide("plays", F.sum("plays").over(Window.partitionBy()))
    )


def plays_calendar_rollup(plays: DataFrame) -> DataFrame:
    """Roll up plays, distinct listeners and distinct songs by level and by day, month, year and overall.

    A null level is the total across all levels. Distinct counts are not additive across periods, so the rollup
    uses daily counts per listener and per song, co-partitioned by a single shuffle, instead of expanding
    every play into eight rows.
    """
    id_columns = ["sp_user_id", "sp_song_id"]
    dated_plays = plays.select(
        *id_columns, F.col("sp_start_time").cast("date").alias("day"), "sp_level"
    )
    daily_counts = dated_plays.groupingSets(
        [[id_column, "day", "sp_level"] for id_column in id_columns],
        *dated_plays.columns,
    ).agg(F.count("*").alias("plays"))
    day = F.col("day").cast("string")
    periods = F.array(day, F.substring(day, 1, 7), F.substring(day, 1, 4), F.lit("all"))
    counts_per_id = (
        daily_counts.repartition(*id_columns)
        .withColumn("period", F.explode(periods))
        .withColumn("level", F.explode(F.array("sp_level", F.lit(None))))
        .groupBy(*id_columns, "period", "level")
        .agg(F.sum("plays").alias("plays"))
    )
    return counts_per_id.groupBy("period", "level").agg(
        F.sum(F.when(F.col("sp_user_id").isNotNull(), F.col("plays"))).alias("plays"),
        F.count("sp_user_id").alias("listeners"),
        F.count("sp_song_id").alias("songs"),
    )


def peak_concurrent_streams(plays: DataFrame) -> DataFrame:
    """Return the peak number of concurrent plays and when it was first reached, for each date on which a play starts.

    Each play is assumed to last the song's full length, so ``plays`` must have a ``seconds`` column. Plays are
    aggregated to a net change per second, cumulatively summed within each day, and offset by the number
    of plays carried over from earlier days.
    """
    start_second = to_epoch_seconds(F.col("sp_start_time"))
    boundary_events = F.array(
        F.struct(start_second.alias("second"), F.lit(1).alias("change")),
        F.struct(
            (start_second + F.col("seconds").cast("bigint")).alias("second"),
            F.lit(-1).alias("change"),
        ),
    )
    deltas_per_second = (
        plays.filter(F.col("seconds") > 0)
        .select(F.inline(boundary_events))
        .groupBy("second")
        .agg(
            F.sum("change").alias("change"),
            F.bool_or(F.col("change") > 0).alias("has_start"),
        )
        .withColumn("day", floor_divide(F.col("second"), SECONDS_PER_DAY))
    )
    delta_since_midnight = F.sum("change").over(
        Window.partitionBy("day").orderBy("second")
    )
    daily_stats = (
        deltas_per_second.withColumn("gain", delta_since_midnight)
        .groupBy("day")
        .agg(
            F.min(F.struct((-F.col("gain")).alias("loss"), "second")).alias("best"),
            F.min("second").alias("first_change"),
            F.sum("change").alias("change"),
            F.bool_or("has_start").alias("has_start"),
        )
    )
    midnight = F.col("day") * SECONDS_PER_DAY
    midnight_baseline = F.struct(
        F.lit(0).cast("bigint").alias("loss"), midnight.alias("second")
    )
    peak = F.least("best", F.when(F.col("first_change") > midnight, midnight_baseline))
    carryover_streams = F.sum("change").over(Window.orderBy("day")) - F.col("change")
    return (
        daily_stats.withColumn("peak_streams", carryover_streams - peak["loss"])
        .filter("has_start")
        .select(
            F.date_from_unix_date(F.col("day").cast("int")).alias("play_date"),
            "peak_streams",
            from_epoch_seconds(peak["second"]).alias("peak_time"),
        )
    )
