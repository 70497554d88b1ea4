"""Streaming jobs that replay the stored logs as two deliveries, with a stop and restart between them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.jobs.distinct_events import DISTINCT_EVENTS
from playmart.jobs.listening_sessions import LISTENING_SESSIONS, SESSION_EVENT_COLUMNS
from playmart.jobs.summaries import HOURLY_PLAYS, TRENDING_ARTISTS
from playmart.plans import inputs
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, USERS
from playmart.sources import extracts
from playmart.star import dimensions, fact
from playmart.streaming import jobs
from playmart.streaming.runner import replay_deliveries
from playmart.warehouse import Warehouse


def stream_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all log files into the staging table and return its contents."""
    warehouse = Warehouse.temporary(spark)
    log_lines = extracts.log_lines(spark, data_dir)
    is_first_delivery = F.xxhash64("file_path") < 0
    job = partial(
        jobs.stage_events, warehouse, paths=extracts.log_paths(spark, data_dir)
    )
    replay_deliveries(
        [log_lines.filter(is_first_delivery), log_lines.filter(~is_first_delivery)], job
    )
    return warehouse.read(STAGING_EVENTS).select(
        "file_path", "line_no", *STAGING_EVENTS.columns
    )


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the play fact table by appending each micro-batch."""
    warehouse = Warehouse.temporary(spark)
    job = partial(
        jobs.songplays, warehouse, records=extracts.song_records(spark, data_dir)
    )
    replay_deliveries(_read_deliveries(spark, data_dir, fact.EVENT_COLUMNS), job)
    return warehouse.read(SONGPLAYS).select(*SONGPLAYS.columns)


def stream_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension by upserting each micro-batch."""
    warehouse = Warehouse.temporary(spark)
    replay_deliveries(
        _read_deliveries(spark, data_dir, dimensions.USER_EVENT_COLUMNS),
        partial(jobs.users, warehouse),
    )
    return warehouse.read(USERS).select(*USERS.columns, "last_ts")


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and distinct songs per hour and level, updating the counts as late events arrive."""
    warehouse = Warehouse.temporary(spark)
    job = partial(
        jobs.hourly_plays, warehouse, records=extracts.song_records(spark, data_dir)
    )
    replay_deliveries(_read_deliveries(spark, data_dir, fact.EVENT_COLUMNS), job)
    return warehouse.read(HOURLY_PLAYS).select(*HOURLY_PLAYS.columns)


def stream_trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-played artists in each sliding 24-hour window."""
    warehouse = Warehouse.temporary(spark)
    job = partial(
        jobs.trending_artists, warehouse, records=extracts.song_records(spark, data_dir)
    )
    replay_deliveries(_read_deliveries(spark, data_dir, fact.EVENT_COLUMNS), job)
    return warehouse.read(TRENDING_ARTISTS).select(*TRENDING_ARTISTS.columns)


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the streamed log records."""
    warehouse = Warehouse.temporary(spark)
    replay_deliveries(
        _read_deliveries(spark, data_dir, DISTINCT_EVENTS.columns),
        partial(jobs.distinct_events, warehouse),
    )
    return warehouse.read(DISTINCT_EVENTS).select(*DISTINCT_EVENTS.columns)


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's listening with a 30-minute inactivity gap."""
    warehouse = Warehouse.temporary(spark)
    replay_deliveries(
        _read_deliveries(spark, data_dir, SESSION_EVENT_COLUMNS),
        partial(jobs.sessions, warehouse),
    )
    return warehouse.read(LISTENING_SESSIONS).select(*LISTENING_SESSIONS.columns)


def _read_deliveries(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> list[DataFrame]:
    return [
        events.select(*columns, "log_date")
        for events in inputs.read_event_deliveries(spark, data_dir)
    ]
