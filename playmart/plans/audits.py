"""Data-quality audits of the extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs import exports, staging, star_load
from playmart.operators.constraints import filter_accepted
from playmart.plans import inputs
from playmart.quality import (
    columns,
    drift,
    keys,
    lateness,
    matching,
    profile,
    reconcile,
    rejects,
)
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, STAR_TABLES
from playmart.sources import extracts
from playmart.star import dimensions, fact
from playmart.warehouse import Warehouse


def log_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log line rejected by staging, with the invalid column and the reason."""
    warehouse = Warehouse.temporary(spark)
    exports.publish_load_errors(
        warehouse,
        extracts.log_lines(spark, data_dir),
        extracts.log_paths(spark, data_dir),
    )
    return warehouse.read(exports.LOG_LOAD_ERRORS)


def log_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing the keys and value types in the JSON logs and whether the load maps them."""
    return drift.detect_log_schema_drift(
        extracts.log_lines(spark, data_dir), extracts.log_paths(spark, data_dir)
    )


def star_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and count each table's rejected rows by reason and column."""
    warehouse = Warehouse.temporary(spark)
    star_load.load_star_schema(
        warehouse, *inputs.read_events_and_records(spark, data_dir)
    )
    return rejects.count_rejects(warehouse, STAR_TABLES)


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event lateness per delivery day, including the number of earlier dates affected."""
    return lateness.summarize_delivery_lateness(extracts.listen_events(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would violate each NOT NULL constraint in the star schema."""
    return columns.count_missing_values(
        *inputs.read_events_and_records(spark, data_dir)
    )


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each text column that exceed the warehouse's length limit."""
    events, records = inputs.read_events_and_records(spark, data_dir)
    return columns.count_length_violations(
        events, "listen_events", columns.get_strictest_byte_limits(STAGING_EVENTS)
    ).unionByName(
        columns.count_length_violations(
            records, "song_records", columns.get_strictest_byte_limits(STAGING_SONGS)
        )
    )


def check_integer_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user and session ids that would overflow 16-bit and 32-bit columns."""
    events = extracts.listen_events(spark, data_dir)
    return columns.count_integer_overflows(
        events, ["user_id", "session_id"], ["smallint", "int"]
    )


def check_song_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (id, title, duration) keys in the song dimension."""
    return keys.find_song_key_violations(
        dimensions.songs(extracts.song_records(spark, data_dir))
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dimension for plays whose foreign key matches no row or multiple rows."""
    events, records = inputs.read_events_and_records(spark, data_dir)
    dimension_tables = {
        "users": dimensions.users(events),
        "songs": dimensions.songs(records),
        "artists": filter_accepted(dimensions.build_artist_candidates(records)),
        "time": dimensions.build_time_rows(events),
    }
    return keys.check_referential_integrity(
        fact.plays(events, records), dimension_tables
    )


def match_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the song events dropped or duplicated by the catalogue join, per delivery day."""
    return matching.compute_daily_match_rate(
        *inputs.read_events_and_records(spark, data_dir)
    )


def unmatched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find played songs that are missing from the fact table, with the reason for each."""
    return matching.find_unmatched_songs(
        *inputs.read_events_and_records(spark, data_dir)
    )


def match_songs_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged song to one catalogue song, tolerating spelling and small duration differences."""
    return matching.match_songs_tolerant(
        *inputs.read_events_and_records(spark, data_dir)
    )


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every event and catalogue column: missing values, range, cardinality and most frequent value."""
    events, records = inputs.read_events_and_records(spark, data_dir)
    return profile.profile_columns(events, "listen_events").union(
        profile.profile_columns(records, "song_records")
    )


def reconcile_warehouses(
    spark: SparkSession, data_dir: str, cutover: date = inputs.CUTOVER
) -> DataFrame:
    """Compare the star schema before and after a reload that adds the later logs and prefers the JSON catalogue."""
    old_warehouse = Warehouse.temporary(spark)
    new_warehouse = Warehouse.temporary(spark)
    events, records = inputs.read_events_and_records(spark, data_dir)
    star_load.load_star_schema(
        old_warehouse, extracts.split_deliveries(events, cutover)[0], records
    )
    staging.stage_songs(new_warehouse, extracts.song_files(spark, data_dir))
    staged_songs = new_warehouse.read(STAGING_SONGS).select(*STAGING_SONGS.columns)
    star_load.load_star_schema(
        new_warehouse,
        events,
        staged_songs.unionByName(records.join(staged_songs, "song_id", "left_anti")),
    )
    return reconcile.reconcile_warehouses(old_warehouse, new_warehouse)
