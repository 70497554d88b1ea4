"""Warehouse maintenance jobs: compact large tables, withdraw deliveries and erase users.

Each job commits one table at a time and is idempotent: a rerun completes an interrupted run and is otherwise a no-op.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import (
    truncating_divide,
    to_epoch_seconds,
    epoch_ms_to_truncated_timestamp,
)
from playmart.jobs import embargo, exports, summaries
from playmart.jobs.distinct_events import DISTINCT_EVENTS
from playmart.jobs.incremental import PENDING_EVENTS
from playmart.jobs.leftovers import removal_backlog, user_of
from playmart.jobs.listening_sessions import LISTENING_SESSIONS
from playmart.operators.constraints import is_accepted
from playmart.operators.filing import repartition_by_output_file
from playmart.schemas import (
    REJECT_SOURCE,
    SONGPLAYS,
    STAGING_EVENTS,
    TIME,
    USERS,
    Table,
)
from playmart.scratch import discarding_scratch, materialize
from playmart.star import dimensions
from playmart.warehouse import Warehouse

PLAY_DATE_COLUMN = "play_date"
# Tables that combine events from several deliveries, so their rows cannot be traced back to a single one.
_CROSS_DELIVERY_TABLES = (
    DISTINCT_EVENTS,
    LISTENING_SESSIONS,
    exports.CLEAN_EVENTS,
    exports.SONGPLAYS_WIDE,
    exports.USER_LEVEL_HISTORY,
)


def play_date() -> Column:
    return F.col("sp_start_time").cast("date").alias(PLAY_DATE_COLUMN)


def compact_songplays(warehouse: Warehouse, rows_per_file: int = 1_000_000) -> None:
    """Partition the fact table by UTC date, using the fewest files of at most ``rows_per_file`` plays per partition.

    Plays keep their ids and loads. Partitions that are already compacted are not rewritten. Reports on time
    windows can then prune partitions. A large partition is written by one task per file.
    """
    minute = truncating_divide(to_epoch_seconds(F.col("sp_start_time")), 60)
    _compact_table(
        warehouse, SONGPLAYS, play_date(), "sp_start_time", minute, rows_per_file
    )


def compact_staged_events(warehouse: Warehouse, rows_per_file: int = 1_000_000) -> None:
    """Partition the staged events by delivery day and compact them, like :func:`compact_songplays`.

    A load mixes several days, so deleting one means rewriting the load. After compaction, a withdrawal drops whole
    partitions and a sync rewrites only the days of its changed files. Events with no ``log_date`` share one partition.
    """
    delivery_day = F.coalesce(F.col("log_date").cast("string"), F.lit("undated")).alias(
        "delivery_day"
    )
    _compact_table(
        warehouse,
        STAGING_EVENTS,
        delivery_day,
        "ts",
        truncating_divide(F.col("ts"), 60_000),
        rows_per_file,
    )


@discarding_scratch()
def _compact_table(
    warehouse: Warehouse,
    table: Table,
    folder: Column,
    order: str,
    minute: Column,
    rows_per_file: int,
) -> None:
    """Compact ``table``. ``folder`` is the aliased partition expression; ``minute`` is the time column ``order`` in minutes."""
    warehouse.require(table)
    file_counts_df = warehouse.files(table).groupBy(folder, "folder", "file").count()
    partition_col = file_counts_df.columns[0]
    min_file_count = F.ceil(F.sum("count") / rows_per_file)
    is_compacted = (
        (F.count("folder") == F.count("*"))
        & (F.count("*") == min_file_count)
        & (F.max("count") <= rows_per_file)
    )
    uncompacted_df = (
        file_counts_df.groupBy(partition_col)
        .agg(is_compacted.alias("tidy"))
        .filter(~F.col("tidy"))
    )
    partitions_to_compact = [
        row[0]
        for row in uncompacted_df.select(F.col(partition_col).cast("string")).collect()
    ]

    def repartition_for_write(df: DataFrame) -> DataFrame:
        return repartition_by_output_file(
            df.select("*", folder), partition_col, order, minute, rows_per_file
        )

    if partitions_to_compact:
        warehouse.refile(
            table,
            partition_col,
            partitions_to_compact,
            repartition_for_write,
            rows_per_file,
        )
    warehouse.purge(table)


@discarding_scratch()
def withdraw_deliveries(
    warehouse: Warehouse, first_day: date, last_day: date
) -> list[str]:
    """Delete events with a ``log_date`` from ``first_day`` to ``last_day``, along with the data derived from them.

    Both batch-loaded and streamed plays are deleted, the rest keep their ids, and stored summaries are corrected.
    Each user reverts to their latest remaining staged event, and a time dimension row is kept while any remaining
    event references it. Streams skip these days from now on (see :mod:`playmart.jobs.embargo`); stop them while this
    job runs. Staging is updated last, so a rerun can still find the unfinished work. Returns the names of the stored
    tables that cannot be corrected and must be rebuilt.
    """
    if not warehouse.tables():
        warehouse.require(SONGPLAYS)
    is_withdrawn = embargo.is_delivered_between(first_day, last_day)

    def exclude_withdrawn(df: DataFrame) -> DataFrame:
        return df.filter(~is_withdrawn)

    def exclude_orphaned_time_rows(df: DataFrame) -> DataFrame:
        is_retained_reject = ~is_accepted() & ~embargo.is_delivered_between(
            first_day, last_day, _get_reject_source_field("log_date").try_cast("date")
        )
        return (
            df.filter(is_accepted())
            .join(start_times_df, "t_start_time", "left_semi")
            .unionByName(df.filter(is_retained_reject))
        )

    embargo.block_deliveries(warehouse, first_day, last_day)
    summaries.retract_from_summaries(warehouse, is_withdrawn)
    for table in filter(warehouse.exists, (SONGPLAYS, PENDING_EVENTS)):
        warehouse.remove_rows(table, exclude_withdrawn)
    if not warehouse.exists(STAGING_EVENTS):
        return [
            table.name
            for table in (USERS, TIME, *_CROSS_DELIVERY_TABLES)
            if warehouse.exists(table)
        ]

    staged_df = warehouse.read(STAGING_EVENTS)
    remaining_df = exclude_withdrawn(staged_df)
    if not staged_df.filter(is_withdrawn).isEmpty():
        if warehouse.exists(USERS):
            warehouse.replace(
                USERS, dimensions.build_user_candidates(remaining_df), merged=True
            )
        start_times_df = materialize(
            remaining_df.select(
                epoch_ms_to_truncated_timestamp(F.col("ts")).alias("t_start_time")
            ).distinct()
        )
        warehouse.remove_rows(TIME, exclude_orphaned_time_rows)
    warehouse.remove_rows(STAGING_EVENTS, exclude_withdrawn)
    # Rows that a stream upserted directly into the users table are not in staging.
    streamed_tables = [USERS] if warehouse.loads(USERS).has_series else []
    return [
        table.name
        for table in (*streamed_tables, *_CROSS_DELIVERY_TABLES)
        if warehouse.exists(table)
    ]


@discarding_scratch()
def erase_users(warehouse: Warehouse, user_ids: DataFrame) -> list[str]:
    """Delete all rows of the given users, including rejected rows, from every stored table that identifies users.

    ``user_ids`` has a single column. All other rows are unchanged. Superseded files written by this process are
    deleted. All other unreferenced files, including those of dropped tables, are then scanned. Returns the folders
    that contain an erased row, or an incomplete write that might: erasure is complete only when this list is empty.
    An unparseable log line cannot be attributed to a user, so it stays in the rejects.
    """
    warehouse.require(STAGING_EVENTS, SONGPLAYS, USERS)
    erased_ids_df = materialize(
        user_ids.toDF("erased")
        .select(F.col("erased").cast("bigint").alias("erased"))
        .distinct()
    )

    def exclude_erased_users(user_id: Column, df: DataFrame) -> DataFrame:
        return df.join(erased_ids_df, user_id == F.col("erased"), "left_anti")

    for table in warehouse.tables():
        if (user_id := user_of(table.name, table.columns)) is not None:
            warehouse.remove_rows(table, partial(exclude_erased_users, user_id))
    return [
        row.folder
        for row in removal_backlog(warehouse, erased_ids_df)
        .filter("listed_rows > 0 OR unfinished")
        .collect()
    ]


def _get_reject_source_field(name: str) -> Column:
    return F.get_json_object(REJECT_SOURCE, f"$.{name}")
