"""Incremental loads: load an initial delivery, then apply a second one."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.jobs import incremental, staging, star_load, summaries
from playmart.plans import inputs
from playmart.schemas import SONGPLAYS, SONGS, TIME, USERS
from playmart.scratch import materialize
from playmart.sources import extracts
from playmart.star import fact
from playmart.warehouse import Warehouse

FIRST_LOAD_ID = "delivery-1"
SECOND_LOAD_ID = "delivery-2"


def merge_json_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parsed history, merge the later JSON delivery into all five tables, and count their rows and keys."""
    warehouse = Warehouse.temporary(spark)
    events, records = inputs.read_events_and_records(spark, data_dir)
    staging.stage_parsed(warehouse, events, records)
    star_load.load_star_schema(warehouse, events, records)
    log_lines = extracts.log_lines(spark, data_dir)
    song_files = extracts.song_files(spark, data_dir)
    incremental.merge_delivery(
        warehouse,
        log_lines,
        extracts.log_paths(spark, data_dir),
        song_files,
        SECOND_LOAD_ID,
    )
    return star_load.count_rows_and_keys(warehouse)


def append_new_songplays(
    spark: SparkSession, data_dir: str, cutover: date = inputs.CUTOVER
) -> DataFrame:
    """Append two log deliveries to the fact table, submitting the second twice to exercise idempotency."""
    warehouse = Warehouse.temporary(spark)
    first_delivery, second_delivery = inputs.read_event_deliveries(
        spark, data_dir, cutover
    )
    records = extracts.song_records(spark, data_dir)
    for events, load_id in (
        (first_delivery, FIRST_LOAD_ID),
        (second_delivery, SECOND_LOAD_ID),
        (second_delivery, SECOND_LOAD_ID),
    ):
        incremental.append_plays(warehouse, events, records, load_id)
    return warehouse.read(SONGPLAYS).select(*SONGPLAYS.columns, "load_no")


def upsert_users(
    spark: SparkSession, data_dir: str, cutover: date = inputs.CUTOVER
) -> DataFrame:
    """Upsert the second log delivery into the user dimension and return each user with their change type."""
    warehouse = Warehouse.temporary(spark)
    first_delivery, second_delivery = inputs.read_event_deliveries(
        spark, data_dir, cutover
    )
    star_load.load_users(warehouse, first_delivery)
    incremental.upsert_users(warehouse, second_delivery, SECOND_LOAD_ID)
    return incremental.get_latest_user_changes(warehouse).select(
        *USERS.columns, "last_ts", "change"
    )


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the JSON catalogue delivery into the song dimension and return each song with its change type."""
    warehouse = Warehouse.temporary(spark)
    star_load.load_songs(warehouse, extracts.song_records(spark, data_dir))
    staged_songs = incremental.stage_song_delivery(
        warehouse, extracts.song_files(spark, data_dir), SECOND_LOAD_ID
    )
    incremental.upsert_songs(warehouse, staged_songs, SECOND_LOAD_ID)
    return incremental.get_latest_song_changes(warehouse).select(
        *SONGS.columns, "change"
    )


def merge_time_dimension(
    spark: SparkSession, data_dir: str, cutover: date = inputs.CUTOVER
) -> DataFrame:
    """Merge two log deliveries into the time dimension and return each row with the load that inserted it."""
    warehouse = Warehouse.temporary(spark)
    for events, load_id in zip(
        inputs.read_event_deliveries(spark, data_dir, cutover),
        (FIRST_LOAD_ID, SECOND_LOAD_ID),
    ):
        incremental.merge_time(warehouse, events, load_id)
    return warehouse.read(TIME).select(*TIME.columns, "load_no")


def refresh_daily_plays(
    spark: SparkSession, data_dir: str, cutover: date = inputs.CUTOVER
) -> DataFrame:
    """Return the daily summary after the second delivery, with each day's previous play count."""
    warehouse = Warehouse.temporary(spark)
    first_delivery, second_delivery = inputs.read_event_deliveries(
        spark, data_dir, cutover
    )
    records = extracts.song_records(spark, data_dir)
    summaries.refresh_daily_plays(
        warehouse, fact.plays(first_delivery, records), FIRST_LOAD_ID
    )
    previous_counts = materialize(
        warehouse.read(summaries.DAILY_PLAYS).selectExpr(
            "play_date", "plays AS plays_before"
        )
    )
    summaries.refresh_daily_plays(
        warehouse, fact.plays(second_delivery, records), SECOND_LOAD_ID
    )
    return (
        warehouse.read(summaries.DAILY_PLAYS)
        .join(previous_counts, "play_date", "left")
        .fillna(0, ["plays_before"])
        .withColumn("rewritten", F.col("refreshed_by") == SECOND_LOAD_ID)
        .select(*summaries.DAILY_PLAYS.columns, "plays_before", "rewritten")
    )


def rematch_late_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays recovered by joining unmatched events to late-arriving songs from the JSON catalogue."""
    warehouse = Warehouse.temporary(spark)
    events, records = inputs.read_events_and_records(spark, data_dir)
    incremental.append_plays(warehouse, events, records, FIRST_LOAD_ID)
    incremental.store_unmatched_events(warehouse, events, records, FIRST_LOAD_ID)
    staged_songs = incremental.stage_song_delivery(
        warehouse, extracts.song_files(spark, data_dir), SECOND_LOAD_ID
    )
    incremental.rematch_waiting(warehouse, staged_songs, SECOND_LOAD_ID)
    return warehouse.read_loads(SONGPLAYS, [SECOND_LOAD_ID]).select(*fact.PLAY_COLUMNS)
