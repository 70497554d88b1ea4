"""Load the JSON sources into the staging tables."""

import json
from collections.abc import Callable
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from playmart.functions.text import is_blank
from playmart.jobs.loading import REPLACE_OPTIONS, LoadOptions, write_with_rejects
from playmart.operators.constraints import is_accepted
from playmart.schemas import (
    REJECT_REASON,
    REJECT_SOURCE,
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
)
from playmart.scratch import materialize
from playmart.sources.files import read_documents_from_files, read_lines_from_files
from playmart.sources.json_records import parse_log_lines, parse_song_files
from playmart.sources.listing import list_folder
from playmart.sources.mapping import PathMapping
from playmart.warehouse import Warehouse, generate_load_id

FILE_REFUSED = "file_refused"


def stage_events(
    warehouse: Warehouse,
    lines: DataFrame,
    paths: PathMapping,
    options: LoadOptions = REPLACE_OPTIONS,
) -> None:
    """Load log lines into staging_events, extracting each column by its JSON path."""
    write_with_rejects(
        warehouse, STAGING_EVENTS, with_log_date(parse_log_lines(lines, paths)), options
    )


def stage_songs(
    warehouse: Warehouse, files: DataFrame, options: LoadOptions = REPLACE_OPTIONS
) -> None:
    """Load catalogue files into staging_songs, mapping JSON keys to columns by name."""
    write_with_rejects(warehouse, STAGING_SONGS, parse_song_files(files), options)


def stage_sources(
    warehouse: Warehouse,
    lines: DataFrame,
    paths: PathMapping,
    files: DataFrame,
    options: LoadOptions = REPLACE_OPTIONS,
) -> None:
    """Load both staging tables, committing each independently."""
    stage_events(warehouse, lines, paths, options)
    stage_songs(warehouse, files, options)


def stage_parsed(
    warehouse: Warehouse,
    events: DataFrame,
    records: DataFrame,
    options: LoadOptions = REPLACE_OPTIONS,
) -> None:
    """Load already parsed rows into both staging tables. Lengths are rounded and no rows are rejected."""
    for table, df in ((STAGING_EVENTS, events), (STAGING_SONGS, records)):
        write_with_rejects(warehouse, table, df, replace(options, strict=False))


def stage_source_folders(
    warehouse: Warehouse,
    log_folder: str,
    paths: PathMapping,
    song_folder: str,
    options: LoadOptions = REPLACE_OPTIONS,
) -> DataFrame:
    """Run :func:`stage_with_audit` on all files found recursively under the two folders. Empty files are counted too."""
    log_files, song_files = (
        list_folder(warehouse.spark, folder) for folder in (log_folder, song_folder)
    )
    lines = read_lines_from_files(log_files).unionByName(
        log_files.empty_files().withColumn("line", F.lit("")), allowMissingColumns=True
    )
    return stage_with_audit(
        warehouse, lines, paths, read_documents_from_files(song_files), options
    )


def stage_song_folder(
    warehouse: Warehouse, folder: str, options: LoadOptions = REPLACE_OPTIONS
) -> DataFrame:
    """Recursively stage the catalogue files under ``folder`` and return an audit report read from the stored table.

    The report has one row per file: its path relative to the folder, its ``outcome`` (loaded, blank or rejected) and,
    if it was loaded, its column values.
    """
    options = replace(options, load_id=options.load_id or generate_load_id())
    files = list_folder(warehouse.spark, folder)
    stage_songs(warehouse, read_documents_from_files(files), options)
    relative_path = files.relative(F.col("file_path")).alias("file_path")
    loaded = warehouse.read_loads(STAGING_SONGS, [options.load_id])
    rejected = warehouse.rejects(STAGING_SONGS).filter(
        F.col("load_id") == options.load_id
    )
    outcome = (
        F.when(is_blank(F.col(REJECT_SOURCE)), "blank")
        .otherwise("rejected")
        .alias("outcome")
    )
    return loaded.select(
        relative_path, F.lit("loaded").alias("outcome"), *STAGING_SONGS.columns
    ).unionByName(rejected.select(relative_path, outcome), allowMissingColumns=True)


def stage_with_audit(
    warehouse: Warehouse,
    lines: DataFrame,
    paths: PathMapping,
    files: DataFrame,
    options: LoadOptions = REPLACE_OPTIONS,
) -> DataFrame:
    """Load both staging tables and return per-source counts of files, input records, loaded rows and rejected rows.

    Input records are counted during the write, and output rows are read back from storage. The two sides can
    therefore be reconciled independently without scanning either source twice.
    """
    options = replace(options, load_id=options.load_id or generate_load_id())
    sources = (
        (
            STAGING_EVENTS,
            lines,
            is_blank(F.col("line")),
            partial(stage_events, paths=paths),
        ),
        (STAGING_SONGS, files, F.lit(False), stage_songs),
    )
    events_audit, songs_audit = [
        _stage_and_audit_source(warehouse, *source, options) for source in sources
    ]
    return events_audit.union(songs_audit)


def stage_valid_files(
    warehouse: Warehouse,
    lines: DataFrame,
    paths: PathMapping,
    options: LoadOptions = REPLACE_OPTIONS,
) -> DataFrame:
    """Load only the log files that contain no invalid records, and return per-file load statistics.

    Every file is fully validated before anything is written. The valid lines of a rejected file
    are written to the rejects alongside its invalid ones, with the reason ``file_refused``.
    """
    options = replace(options, load_id=options.load_id or generate_load_id())
    parsed = materialize(parse_log_lines(lines, paths))
    file_stats = materialize(
        parsed.groupBy("file_path").agg(
            F.count("*").alias("records"),
            F.count(REJECT_REASON).alias("bad_records"),
            F.min(F.when(~is_accepted(), F.col("line_no"))).alias("first_bad_line"),
        )
    )
    rejected_files = file_stats.filter(F.col("bad_records") > 0).select(
        "file_path", F.lit(FILE_REFUSED).alias("verdict")
    )
    validated = parsed.join(rejected_files, "file_path", "left").withColumn(
        REJECT_REASON, F.coalesce(REJECT_REASON, "verdict")
    )
    write_with_rejects(warehouse, STAGING_EVENTS, with_log_date(validated), options)

    loaded = warehouse.read_loads(STAGING_EVENTS, [options.load_id])
    loaded_counts = loaded.groupBy("file_path").agg(F.count("*").alias("loaded_rows"))
    return (
        lines.select("file_path")
        .distinct()
        .join(file_stats, "file_path", "left")
        .join(loaded_counts, "file_path", "left")
        .fillna(0, ["records", "bad_records", "loaded_rows"])
    )


def with_log_date(events: DataFrame) -> DataFrame:
    """Add ``log_date``, the delivery date parsed from the log file name, or null if the name has no date."""
    return events.withColumn(
        "log_date",
        F.regexp_extract("file_path", r"(\d{4}-\d\d-\d\d)[^/]*\z", 1).try_cast("date"),
    )


def _stage_and_audit_source(
    warehouse: Warehouse,
    table: Table,
    source: DataFrame,
    is_skipped: Column,
    stage_fn: Callable,
    options: LoadOptions,
) -> DataFrame:
    """Stage one source and return its audit counts.

    A file with only skipped lines produces no rows, so the write also collects the paths of files with skipped lines.
    """
    if options.append and options.load_id in warehouse.loads(table):
        record_count = F.count("accepted")
        skipped_line_paths = []
    else:
        observation = Observation()
        skipped_line_paths = F.to_json(
            F.collect_set(F.when(is_skipped, F.col("file_path")))
        ).alias("skipping")
        stage_fn(
            warehouse,
            source.observe(
                observation,
                F.count_if(~is_skipped).alias("records"),
                skipped_line_paths,
            ),
            options=options,
        )
        record_count = F.lit(observation.get["records"])
        skipped_line_paths = json.loads(observation.get["skipping"])

    loaded = warehouse.read_loads(table, [options.load_id]).select(
        "file_path", F.lit(True).alias("accepted")
    )
    rejected = (
        warehouse.rejects(table)
        .filter(F.col("load_id") == options.load_id)
        .select("file_path", F.lit(False))
    )
    skipped = warehouse.spark.createDataFrame(
        pa.table({"file_path": pa.array(skipped_line_paths, pa.string())})
    )
    return (
        loaded.union(rejected)
        .unionByName(skipped, allowMissingColumns=True)
        .select(
            F.lit(table.name).alias("table_name"),
            F.count_distinct("file_path").alias("files"),
            record_count.cast("bigint").alias("records"),
            F.count_if("accepted").alias("loaded"),
            F.count_if(~F.col("accepted")).alias("rejected"),
        )
    )
