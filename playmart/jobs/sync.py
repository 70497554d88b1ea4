"""Incrementally sync staging_events with a log folder whose files are added, appended to or redelivered."""

from uuid import uuid4

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.commits import make_batch_load_id, parse_batch_load_id
from playmart.jobs import embargo
from playmart.jobs.loading import LoadOptions
from playmart.jobs.staging import stage_events, with_log_date
from playmart.schemas import STAGING_EVENTS, Table, make_unconstrained_fields
from playmart.scratch import discarding_scratch, materialize
from playmart.sources.files import read_lines_from_files
from playmart.sources.listing import Listing, list_folder
from playmart.sources.mapping import PathMapping
from playmart.warehouse import Warehouse

# Sync state: each file's metadata when it was last read, and the staging_events load number that holds its rows.
SYNCED_LOG_FILES = Table(
    "synced_log_files",
    make_unconstrained_fields(
        file_path="string", size="bigint", modified_ms="bigint", staged_by="int"
    ),
    by_load=False,
)


@discarding_scratch()
def sync_logs(warehouse: Warehouse, folder: str, paths: PathMapping) -> DataFrame:
    """Stage new and changed files under ``folder``, replacing their previously loaded and rejected rows.

    Returns each file's ``file_path`` relative to the folder and its ``change``: new, changed or unchanged. Changes
    are detected by size and modification time; unchanged files are not opened. Rows from files deleted from the
    folder are retained, and withdrawn deliveries are not staged again. A warehouse can sync only one folder.

    The sync state is committed last, so rerunning an interrupted sync picks up the same pending files.
    After a reset or an overwriting load, all files are treated as new.
    """
    listing = list_folder(warehouse.spark, folder)
    staging_loads = warehouse.loads(STAGING_EVENTS)
    last_sync_id = next(
        (
            load_id
            for load_id in warehouse.loads(SYNCED_LOG_FILES)
            if load_id in staging_loads
        ),
        None,
    )
    state_df = warehouse.read(SYNCED_LOG_FILES).filter(F.lit(last_sync_id is not None))
    changes_df = materialize(_detect_file_changes(listing, state_df), keep=True)
    pending_df = changes_df.filter("change != 'unchanged'")
    pending_files = pending_df.select("uri", "staged_by").toArrow()
    if len(pending_files) or not last_sync_id:
        series_id = (
            parse_batch_load_id(last_sync_id)[0]
            if last_sync_id
            else f"sync-{uuid4().hex}"
        )
        # Old rows are in the load the sync state records, or in an unrecorded sync. Other jobs may have loaded any file.
        first_untracked_load = (
            parse_batch_load_id(last_sync_id)[1] + 1
            if last_sync_id and len(staging_loads) == 1
            else 1
        )
        _delete_rows_from_files(
            warehouse,
            pending_df,
            min(
                [
                    first_untracked_load,
                    *pending_files["staged_by"].drop_null().to_pylist(),
                ]
            ),
        )

        load_no = staging_loads.last + 1
        options = LoadOptions(
            append=True, load_id=make_batch_load_id(series_id, load_no)
        )
        lines_df = read_lines_from_files(
            listing.filter(
                pc.field("file_path").isin(pending_files["uri"].combine_chunks())
            )
        )
        lines_df = with_log_date(
            lines_df.withColumn("file_path", listing.relative(F.col("file_path")))
        )
        stage_events(
            warehouse, embargo.exclude_retracted(warehouse, lines_df), paths, options
        )
        synced_df = pending_df.withColumn("staged_by", F.lit(load_no)).select(
            *state_df.columns
        )
        warehouse.replace(
            SYNCED_LOG_FILES,
            state_df.join(pending_df, "file_path", "left_anti").union(synced_df),
            options.load_id,
        )
    return changes_df.select("file_path", "change")


def count_rows_by_file(warehouse: Warehouse) -> DataFrame:
    """Return the ``loaded`` and ``rejected`` row counts for each ``file_path`` that has stored rows."""
    accepted_df = warehouse.read(STAGING_EVENTS).select(
        "file_path", F.lit(True).alias("accepted")
    )
    all_rows_df = accepted_df.union(
        warehouse.rejects(STAGING_EVENTS).select("file_path", F.lit(False))
    )
    return all_rows_df.groupBy("file_path").agg(
        F.count_if("accepted").alias("loaded"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )


def _detect_file_changes(listing: Listing, state_df: DataFrame) -> DataFrame:
    files_df = listing.frame().withColumns(
        {"uri": F.col("file_path"), "file_path": listing.relative(F.col("file_path"))}
    )
    metadata = F.struct("size", "modified_ms")
    joined_df = files_df.join(
        state_df.select("file_path", metadata.alias("synced"), "staged_by"),
        "file_path",
        "left",
    )
    change_type = (
        F.when(F.col("synced").isNull(), "new")
        .when(F.col("synced") == metadata, "unchanged")
        .otherwise("changed")
    )
    return joined_df.withColumn("change", change_type).drop("synced")


def _delete_rows_from_files(
    warehouse: Warehouse, files_df: DataFrame, since_load: int
) -> None:
    """Delete the files' staged rows, matching on both relative path (stored by syncs) and full URI (other loads)."""
    paths_df = files_df.select(
        F.explode(F.array("file_path", "uri")).alias("file_path")
    )
    warehouse.remove_rows(
        STAGING_EVENTS,
        lambda df: df.join(paths_df, "file_path", "left_anti"),
        since_load,
    )
