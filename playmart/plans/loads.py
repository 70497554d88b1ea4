"""Staging loads, star schema builds and the nightly job."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.jobs import exports, nightly, staging, star_load
from playmart.jobs.loading import LoadOptions
from playmart.plans import inputs
from playmart.schemas import (
    ARTISTS,
    CORE_TABLES,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    Table,
)
from playmart.scratch import new_scratch_path
from playmart.sources import extracts
from playmart.star import dimensions, fact
from playmart.warehouse import Warehouse


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the JSON logs and catalogue, build the star schema and return the eight headline reports."""
    warehouse = Warehouse.temporary(spark)
    log_lines = extracts.log_lines(spark, data_dir)
    song_files = extracts.song_files(spark, data_dir)
    nightly.load_sources(
        warehouse, log_lines, extracts.log_paths(spark, data_dir), song_files
    )
    return nightly.build_headline_report(warehouse)


def stage_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both JSON sources and return a load audit covering every record."""
    warehouse = Warehouse.temporary(spark)
    log_lines = extracts.log_lines(spark, data_dir)
    song_files = extracts.song_files(spark, data_dir)
    return staging.stage_with_audit(
        warehouse, log_lines, extracts.log_paths(spark, data_dir), song_files
    )


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid log lines, parsed into typed columns using the configured JSON paths."""
    warehouse = Warehouse.temporary(spark)
    staging.stage_events(
        warehouse,
        extracts.log_lines(spark, data_dir),
        extracts.log_paths(spark, data_dir),
    )
    return warehouse.read(STAGING_EVENTS).select(
        "file_path", "line_no", *STAGING_EVENTS.columns
    )


def stage_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid catalogue files, parsed into typed columns by JSON key name."""
    warehouse = Warehouse.temporary(spark)
    staging.stage_songs(warehouse, extracts.song_files(spark, data_dir))
    return warehouse.read(STAGING_SONGS).select("file_path", *STAGING_SONGS.columns)


def load_logs_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only the log files with no invalid records, and return each file's load status."""
    log_lines = extracts.log_lines(spark, data_dir)
    json_paths = extracts.log_paths(spark, data_dir)
    return staging.stage_valid_files(Warehouse.temporary(spark), log_lines, json_paths)


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five star schema tables and count the rows and keys of each."""
    warehouse = Warehouse.temporary(spark)
    star_load.load_star_schema(
        warehouse, *inputs.read_events_and_records(spark, data_dir)
    )
    return star_load.count_rows_and_keys(warehouse)


def append_star_schema(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Load the same input ``num_runs`` times in append mode, and count each table's rows after each run."""
    warehouse = Warehouse.temporary(spark)
    for run_no in range(1, num_runs + 1):
        options = LoadOptions(append=True, load_id=f"run-{run_no}")
        staging.stage_parsed(
            warehouse, *inputs.read_events_and_records(spark, data_dir), options
        )
        star_load.load_star_schema(
            warehouse,
            warehouse.read(STAGING_EVENTS),
            warehouse.read(STAGING_SONGS),
            options,
        )
    return reduce(
        DataFrame.unionByName,
        [_count_rows_after_runs(warehouse, table, num_runs) for table in CORE_TABLES],
    )


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by joining events to the catalogue on artist, title and duration in whole seconds."""
    warehouse = Warehouse.temporary(spark)
    star_load.load_songplays(
        warehouse, *inputs.read_events_and_records(spark, data_dir)
    )
    return warehouse.read(SONGPLAYS).select(*SONGPLAYS.columns)


def build_songplays_exact(
    spark: SparkSession, data_dir: str, scale: int = 5
) -> DataFrame:
    """Build the plays with durations matched to ``scale`` decimal places, which distinguishes re-releases."""
    return fact.plays(*inputs.read_events_and_records(spark, data_dir), scale).select(
        *fact.PLAY_COLUMNS
    )


def number_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the plays deterministic, consecutive ids starting at 0."""
    return fact.with_dense_ids(inputs.plays(spark, data_dir).select(*fact.PLAY_COLUMNS))


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension from each user's latest complete log record."""
    warehouse = Warehouse.temporary(spark)
    star_load.load_users(warehouse, extracts.listen_events(spark, data_dir))
    return warehouse.read(USERS).select(*USERS.columns)


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the song dimension from all complete catalogue records."""
    warehouse = Warehouse.temporary(spark)
    star_load.load_songs(warehouse, extracts.song_records(spark, data_dir))
    return warehouse.read(SONGS).select(*SONGS.columns)


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension, with one row per distinct combination of artist attributes."""
    warehouse = Warehouse.temporary(spark)
    star_load.load_artists(warehouse, extracts.song_records(spark, data_dir))
    return warehouse.read(ARTISTS).select(*ARTISTS.columns)


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension, with calendar attributes for every logged second."""
    warehouse = Warehouse.temporary(spark)
    star_load.load_time(warehouse, extracts.listen_events(spark, data_dir))
    return warehouse.read(TIME).select(*TIME.columns)


def artists_one_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate artists by id, keeping the most frequent combination of attributes."""
    return dimensions.deduplicate_artists_by_id(extracts.song_records(spark, data_dir))


def songplays_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per play with its user, song, artist and calendar attributes."""
    warehouse = Warehouse.temporary(spark)
    events, records = inputs.read_events_and_records(spark, data_dir)
    exports.publish_wide_plays(
        warehouse, fact.plays(events, records), dimensions.users(events), records
    )
    return warehouse.read(exports.SONGPLAYS_WIDE)


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's subscription level history as validity periods (SCD Type 2)."""
    warehouse = Warehouse.temporary(spark)
    exports.publish_level_history(warehouse, extracts.listen_events(spark, data_dir))
    return warehouse.read(exports.USER_LEVEL_HISTORY)


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log records, returning each with its first delivery day and occurrence count."""
    warehouse = Warehouse.temporary(spark)
    exports.publish_clean_events(warehouse, extracts.listen_events(spark, data_dir))
    return warehouse.read(exports.CLEAN_EVENTS)


def number_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log sorted by user and time, with a per-user sequence number on each event."""
    output_path = new_scratch_path(spark)
    exports.export_user_events(extracts.listen_events(spark, data_dir), output_path)
    return spark.read.parquet(output_path)


def _count_rows_after_runs(
    warehouse: Warehouse, table: Table, num_runs: int
) -> DataFrame:
    """Count the rows in ``table`` after each run, plus the distinct play ids for the fact table.

    Ids are counted with bitmaps, 64 consecutive ids per bucket, so that no task holds an entry for each play.
    """
    run_filters = {
        run_no: F.col("load_no") <= run_no for run_no in range(1, num_runs + 1)
    }
    agg_exprs = [
        F.count_if(condition).alias(f"rows_{run_no}")
        for run_no, condition in run_filters.items()
    ]
    bucket_keys = []
    if table is SONGPLAYS:
        id_mask = F.expr("shiftleft(1L, CAST(sp_id & 63 AS INT))")
        agg_exprs += [
            F.bit_or(F.when(condition, id_mask)).alias(f"ids_{run_no}")
            for run_no, condition in run_filters.items()
        ]
        bucket_keys = [F.shiftright("sp_id", 6)]

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    run_counts = [
        F.struct(
            F.lit(run_no).alias("run_no"),
            F.lit(table.name).alias("table_name"),
            sum_or_zero(F.col(f"rows_{run_no}")).alias("row_count"),
            (
                sum_or_zero(F.bit_count(f"ids_{run_no}"))
                if bucket_keys
                else F.lit(None).cast("bigint")
            ).alias("distinct_ids"),
        )
        for run_no in run_filters
    ]
    partial_aggregates = warehouse.read(table).groupBy(*bucket_keys).agg(*agg_exprs)
    return partial_aggregates.agg(F.array(*run_counts).alias("counts")).select(
        F.inline("counts")
    )
