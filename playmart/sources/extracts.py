"""Readers for the Parquet extracts in a data directory, each with an explicit schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.schemas import EVENT_FIELDS, STAGING_SONGS, Field
from playmart.sources import mapping

_RECORD_FIELDS = STAGING_SONGS.with_types(duration="decimal(18,5)").fields


def listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read parsed, unvalidated activity events, with their delivery date in ``log_date``."""
    return _read_extract(
        spark, data_dir, "listen_events", f"log_date date, {_to_ddl(EVENT_FIELDS)}"
    )


def song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read parsed, unvalidated catalogue records."""
    return _read_extract(spark, data_dir, "song_records", _to_ddl(_RECORD_FIELDS))


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw JSON logs, one row per line."""
    lines = _read_extract(
        spark, data_dir, "log_lines", "file_path string, line_no bigint, line string"
    )
    return _ensure_min_parallelism(lines, "file_path", "line_no")


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw JSON catalogue files, one row per file."""
    return _ensure_min_parallelism(
        _read_extract(spark, data_dir, "song_files", "file_path string, body string"),
        "file_path",
    )


def log_paths(spark: SparkSession, data_dir: str) -> mapping.PathMapping:
    """Read the mapping from event log columns to JSON paths."""
    schema = "ordinal bigint, column_name string, json_path string"
    return mapping.from_rows(_read_extract(spark, data_dir, "log_paths", schema))


def report_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the time windows to report on."""
    schema = "window_id bigint, label string, start_time timestamp_ntz, end_time timestamp_ntz"
    return _read_extract(spark, data_dir, "report_windows", schema)


def split_deliveries(events: DataFrame, cutover: date) -> tuple[DataFrame, DataFrame]:
    """Split events by ``log_date`` into those before ``cutover`` and those on or after it."""
    return events.filter(F.col("log_date") < cutover), events.filter(
        F.col("log_date") >= cutover
    )


def _read_extract(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def _ensure_min_parallelism(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores, since JSON compresses well but is slow to parse."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def _to_ddl(fields: tuple[Field, ...]) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in fields)
