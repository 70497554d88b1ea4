"""Reports computed directly from the extracts."""

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs import star_load, summaries
from playmart.plans import inputs
from playmart.reports import (
    approximate,
    audience,
    charts,
    funnel,
    headline,
    royalties,
    sessions,
    stored,
    timeline,
    windows,
)
from playmart.sources import extracts
from playmart.star import dimensions, fact, history
from playmart.warehouse import Warehouse, generate_load_id


def id_sum_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of all play ids."""
    return headline.id_sum_total(
        fact.sum_dense_ids_by_date(inputs.plays(spark, data_dir))
    )


def id_sum_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of play ids per subscription level."""
    sort_key_prefix = fact.PLAY_SORT_COLUMNS[
        : fact.PLAY_SORT_COLUMNS.index("sp_level") + 1
    ]
    return headline.id_sum_by_level(
        fact.with_dense_ids(inputs.plays(spark, data_dir).select(*sort_key_prefix))
    )


def id_sum_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five full names by the sum of user ids over their plays."""
    events, records = inputs.read_events_and_records(spark, data_dir)
    return headline.id_sum_top_users(
        fact.build_weighted_plays(events, records), dimensions.users(events)
    )


def id_sum_top_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five days of the month by the sum of play ids."""
    return headline.id_sum_top_days(
        fact.sum_dense_ids_by_date(inputs.plays(spark, data_dir))
    )


def plays_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total play count."""
    return headline.plays_total(inputs.load_weighted_plays(spark, data_dir))


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by the user's subscription level at the time of the play."""
    return headline.plays_by_level(inputs.load_weighted_plays(spark, data_dir))


def plays_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users by play count."""
    events, records = inputs.read_events_and_records(spark, data_dir)
    return headline.plays_top_users(
        fact.build_weighted_plays(events, records), dimensions.users(events)
    )


def plays_top_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five days of the month by play count."""
    return headline.plays_top_days(
        inputs.load_weighted_plays(spark, data_dir).dropna(subset=["sp_start_time"])
    )


def unique_songs_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct songs played in each clock hour."""
    return timeline.unique_songs_per_hour(inputs.plays(spark, data_dir))


def unique_artists_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct artists played in each requested time window."""
    return windows.unique_artists_in_window(
        inputs.plays(spark, data_dir), extracts.report_windows(spark, data_dir)
    )


def top_artist_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most-played artist in each requested time window."""
    events, records = inputs.read_events_and_records(spark, data_dir)
    return windows.top_artist_in_window(
        fact.plays(events, records), extracts.report_windows(spark, data_dir), records
    )


def song_peak_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hour of day and peak weekday for each title."""
    return timeline.song_peak_time(inputs.plays(spark, data_dir))


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up plays, listeners and songs by day, month, year and overall, per level and across all levels."""
    return timeline.plays_calendar_rollup(inputs.plays(spark, data_dir))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by weekday and hour, split into paid and free."""
    return timeline.plays_by_weekday_hour(inputs.plays(spark, data_dir))


def peak_concurrent_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent streams for each day."""
    return timeline.peak_concurrent_streams(inputs.plays(spark, data_dir))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's ten most-played songs with their rank in the previous week."""
    return charts.weekly_song_chart(inputs.plays(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-played artists in each listener location."""
    events, records = inputs.read_events_and_records(spark, data_dir)
    return charts.top_artists_by_location(fact.plays(events, records), records)


def plays_by_artist_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by artist location on a one-degree latitude/longitude grid."""
    return charts.plays_by_artist_origin(inputs.plays(spark, data_dir))


def catalogue_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each decade's catalogue that has been played at least once."""
    events, records = inputs.read_events_and_records(spark, data_dir)
    return charts.catalogue_reach(fact.plays(events, records), records)


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listener's play volume, variety, active days and most-played artist."""
    return audience.user_listening_profile(inputs.plays(spark, data_dir))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users for every date."""
    return audience.active_users_rolling(extracts.listen_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each weekly cohort of new listeners."""
    return audience.cohort_retention(inputs.plays(spark, data_dir))


def level_changes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily upgrades and downgrades between the free and paid levels."""
    return history.count_daily_level_changes(extracts.listen_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged-in session's time span, activity, and first and last subscription level."""
    return sessions.session_summary(extracts.listen_events(spark, data_dir))


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three songs most often played immediately after each song."""
    return sessions.song_transitions(extracts.listen_events(spark, data_dir))


def approx_unique_songs_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct songs and artists per clock hour."""
    return approximate.unique_songs_per_hour(inputs.plays(spark, data_dir))


def approx_listeners_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per day, week, month and overall from stored daily sketches."""
    warehouse = Warehouse.temporary(spark)
    summaries.add_listener_sketches(
        warehouse, inputs.plays(spark, data_dir).drop("log_date"), generate_load_id()
    )
    return approximate.listeners_by_period(
        warehouse.read(summaries.DAILY_LISTENER_SKETCHES)
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of session length for each week."""
    return approximate.session_quantiles(extracts.listen_events(spark, data_dir))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, the songs with more than 1/500 of all plays, and estimate their play counts."""
    return approximate.find_heavy_hitter_songs(inputs.plays(spark, data_dir))


def report_stored_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, then build the four standard analyst reports from the stored tables alone."""
    warehouse = Warehouse.temporary(spark)
    star_load.load_star_schema(
        warehouse, *inputs.read_events_and_records(spark, data_dir)
    )
    return stored.build_standard_reports(
        warehouse, extracts.report_windows(spark, data_dir)
    )


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual listening time and skip rate of each logged song."""
    return sessions.song_skip_rates(extracts.listen_events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listeners per week at each funnel step: play, advert, upgrade page and paid subscription."""
    return funnel.weekly_funnel(extracts.listen_events(spark, data_dir))


def artist_royalty_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly share of listening under the pro-rata and user-centric models."""
    return royalties.royalty_shares(*inputs.read_events_and_records(spark, data_dir))
