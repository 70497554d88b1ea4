"""Audience reports: listener profiles, active users and cohort retention."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import (
    truncating_divide,
    epoch_ms_to_date,
    is_valid_epoch_ms,
    week_start,
)
from playmart.scratch import materialize

ACTIVE_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 28}


def user_listening_profile(plays: DataFrame) -> DataFrame:
    """Return each user's play totals, distinct counts, active days and top artist. Requires the ``seconds`` column.

    The required columns are materialized once. Artists, songs, sessions and days are then counted in separate
    aggregations, so each task holds narrow keys of a single type and a high-volume user is spread across many tasks.
    """
    columns = (
        "sp_song_id",
        "sp_artist_id",
        "sp_session_id",
        "sp_start_time",
        "sp_level",
        "seconds",
    )
    user_plays = materialize(
        plays.select(F.col("sp_user_id").alias("user_id"), *columns)
    )
    by_artist = user_plays.groupBy("user_id", "sp_artist_id").agg(
        F.count("*").alias("plays"),
        F.count_if(F.col("sp_level") == "paid").alias("paid_plays"),
        F.sum(F.col("seconds").cast("bigint")).alias("song_seconds"),
        F.min("sp_start_time").alias("first_play"),
        F.max("sp_start_time").alias("last_play"),
    )
    totals = by_artist.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in ("plays", "paid_plays", "song_seconds")],
        F.count("sp_artist_id").alias("artists"),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        F.min(F.struct(-F.col("plays"), "sp_artist_id"))["sp_artist_id"].alias(
            "top_artist_id"
        ),
    )
    distinct_columns = {
        "songs": "sp_song_id",
        "sessions": "sp_session_id",
        "active_days": F.col("sp_start_time").cast("date"),
    }
    distinct_counts = [
        user_plays.groupBy("user_id").agg(F.count_distinct(column).alias(name))
        for name, column in distinct_columns.items()
    ]
    metric_columns = (
        "plays",
        "paid_plays",
        "songs",
        "artists",
        "sessions",
        "active_days",
        "song_seconds",
    )
    profiles = reduce(
        lambda left, right: left.join(right, "user_id"), distinct_counts, totals
    )
    return profiles.select(
        "user_id", *metric_columns, "first_play", "last_play", "top_artist_id"
    )


def active_users_rolling(events: DataFrame) -> DataFrame:
    """Return exact daily, weekly and monthly active users and new users for every date in the events' range.

    Each user is counted by their latest visit as of each date, so a visit is valid until the user's next one.
    Visits are pre-aggregated by date and validity length, and only those counts are exploded across dates.
    """
    visits = (
        events.filter(F.col("user_id").isNotNull() & is_valid_epoch_ms(F.col("ts")))
        .select("user_id", epoch_ms_to_date(F.col("ts")).alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    valid_days = F.least(
        F.datediff(F.lead("day").over(user_window), "day"),
        F.lit(max(ACTIVE_WINDOW_DAYS.values())),
    )
    visit_counts = materialize(
        visits.select(
            "day",
            valid_days.alias("lasts"),
            F.lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "lasts")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("new_users"))
    )
    age = F.col("age")
    active_counts = (
        visit_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1))
        )
        .groupBy(F.date_add("day", age).alias("activity_date"))
        .agg(
            *[
                F.sum(F.when(age < window_days, F.col("users"))).alias(name)
                for name, window_days in ACTIVE_WINDOW_DAYS.items()
            ],
            F.sum(F.when(age == 0, F.col("new_users"))).alias("new_users"),
        )
    )
    epoch_days = F.sequence(F.unix_date(F.min("day")), F.unix_date(F.max("day")))
    days = visit_counts.agg(epoch_days.alias("days")).select(
        F.explode("days").alias("day")
    )
    date_spine = days.select(F.date_from_unix_date("day").alias("activity_date"))
    return date_spine.join(active_counts, "activity_date", "left").fillna(0)


def cohort_retention(plays: DataFrame) -> DataFrame:
    """Return weekly retention for cohorts defined by the week of first play, including weeks with no active users."""
    user_weeks = plays.select(
        "sp_user_id", week_start(F.col("sp_start_time")).alias("week")
    ).distinct()
    active_counts = materialize(
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("sp_user_id"))
        )
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("active_users"))
    )
    last_week_no = truncating_divide(
        F.datediff(active_counts.agg(F.max("week")).scalar(), "cohort_week"), 7
    ).cast("int")
    cohorts = (
        active_counts.filter(F.col("week") == F.col("cohort_week"))
        .select(
            "cohort_week",
            F.col("active_users").alias("cohort_users"),
            last_week_no.alias("last_week_no"),
        )
        .withColumn("week_no", F.explode(F.sequence(F.lit(0), "last_week_no")))
        .withColumn("week", F.date_add("cohort_week", F.col("week_no") * 7))
    )
    return (
        cohorts.join(active_counts, ["cohort_week", "week"], "left")
        .fillna(0, ["active_users"])
        .select(
            "cohort_week",
            "week_no",
            "cohort_users",
            "active_users",
            (F.col("active_users") / F.col("cohort_users")).alias("retention"),
        )
    )
