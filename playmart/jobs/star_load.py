"""Load the star schema from staged events and catalogue records."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.jobs.loading import REPLACE_OPTIONS, LoadOptions, write_with_rejects
from playmart.schemas import (
    ARTISTS,
    REJECT_SOURCE,
    SONGPLAYS,
    SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    USERS,
    Table,
)
from playmart.scratch import discarding_scratch
from playmart.star import dimensions, fact
from playmart.warehouse import Warehouse


@discarding_scratch()
def load_songplays(
    warehouse: Warehouse,
    events: DataFrame,
    records: DataFrame,
    options: LoadOptions = REPLACE_OPTIONS,
    dense_ids: bool = False,
    scale: int = 0,
) -> None:
    """Join events to records, comparing lengths at ``scale`` decimal places, and write the plays.

    Appended plays get ids above the current maximum. Ids have gaps unless ``dense_ids`` is set, which
    makes them consecutive and deterministic at the cost of a sort.
    """
    if options.append and options.load_id in warehouse.loads(SONGPLAYS):
        return
    assign_ids = fact.with_dense_ids if dense_ids else fact.with_unique_ids
    first_id = _get_next_play_id(warehouse) if options.append else 0
    write_with_rejects(
        warehouse,
        SONGPLAYS,
        assign_ids(fact.build_play_candidates(events, records, scale), first_id),
        options,
    )


def load_users(
    warehouse: Warehouse, events: DataFrame, options: LoadOptions = REPLACE_OPTIONS
) -> None:
    """Load the user dimension with the latest complete row for each user."""
    write_with_rejects(
        warehouse, USERS, dimensions.build_user_candidates(events), options
    )


def load_songs(
    warehouse: Warehouse, records: DataFrame, options: LoadOptions = REPLACE_OPTIONS
) -> None:
    """Load the song dimension with every complete catalogue record."""
    write_with_rejects(
        warehouse, SONGS, dimensions.build_song_candidates(records), options
    )


def load_artists(
    warehouse: Warehouse, records: DataFrame, options: LoadOptions = REPLACE_OPTIONS
) -> None:
    """Load the artist dimension with every distinct combination of artist attributes."""
    write_with_rejects(
        warehouse, ARTISTS, dimensions.build_artist_candidates(records), options
    )


def load_time(
    warehouse: Warehouse, events: DataFrame, options: LoadOptions = REPLACE_OPTIONS
) -> None:
    """Load the time dimension with one row for each second that has an event."""
    write_with_rejects(
        warehouse, TIME, dimensions.build_time_candidates(events), options
    )


def load_star_schema(
    warehouse: Warehouse,
    events: DataFrame,
    records: DataFrame,
    options: LoadOptions = REPLACE_OPTIONS,
    dense_ids: bool = False,
) -> None:
    """Load all five tables concurrently. They do not depend on each other, so each commits independently.

    If a load fails, its table is left unchanged and the error is raised after the other loads finish.
    """
    futures = []
    with ThreadPoolExecutor(len(STAR_TABLES)) as pool:
        for table in STAR_TABLES:
            # Wrap once per table: each wrapper holds one copy of Spark's local properties, which threads must not share.
            load_fn = inheritable_thread_target(warehouse.spark)(_load_table)
            futures.append(
                pool.submit(
                    load_fn, warehouse, table, events, records, options, dense_ids
                )
            )
    for future in futures:
        future.result()


def load_from_staging(
    warehouse: Warehouse,
    options: LoadOptions = REPLACE_OPTIONS,
    dense_ids: bool = False,
) -> None:
    """Load all five tables from the stored staging tables, which must exist."""
    warehouse.require(*STAGING_TABLES)
    load_star_schema(
        warehouse, *map(warehouse.read, STAGING_TABLES), options, dense_ids
    )


def build_unvalidated_tables(
    events: DataFrame, records: DataFrame
) -> dict[Table, DataFrame]:
    """Build each star schema table without removing invalid rows. Events with no valid timestamp share one time row."""
    invalid_time_rows = (
        dimensions.build_time_rejects(events.select("ts"))
        .drop(REJECT_SOURCE)
        .distinct()
    )
    return {
        SONGPLAYS: fact.build_play_candidates(events, records),
        USERS: dimensions.get_latest_observations(events),
        SONGS: dimensions.build_song_candidates(records),
        ARTISTS: dimensions.build_artist_candidates(records),
        TIME: dimensions.build_time_rows(events).unionByName(
            invalid_time_rows, allowMissingColumns=True
        ),
    }


def append_strict(
    warehouse: Warehouse, candidates: dict[Table, DataFrame], load_id: str
) -> None:
    """Append each table from :func:`build_unvalidated_tables`, failing on the first null or string length violation.

    The error names the table and an offending column. That table is left unchanged and earlier tables stay committed.
    """
    for table, df in candidates.items():
        output_df = (
            fact.with_unique_ids(df, _get_next_play_id(warehouse))
            if table is SONGPLAYS
            else df
        )
        write_with_rejects(
            warehouse,
            table,
            output_df,
            LoadOptions(append=True, load_id=load_id, strict=True),
        )


def resume_star_load(
    warehouse: Warehouse,
    events: DataFrame,
    records: DataFrame,
    run_id: str,
    dense_ids: bool = False,
) -> list[str]:
    """Sequentially load the tables that ``run_id`` has not committed yet, and return their names.

    Each table commit records the run and attempt that wrote it, so a restart needs no separate checkpoint.
    """
    committed_attempts = get_committed_tables(warehouse, run_id)
    options = LoadOptions(
        load_id=f"{run_id}:{max(committed_attempts.values(), default=0) + 1}"
    )
    remaining_tables = [
        table for table in STAR_TABLES if table.name not in committed_attempts
    ]
    for table in remaining_tables:
        _load_table(warehouse, table, events, records, options, dense_ids)
    return [table.name for table in remaining_tables]


def get_committed_tables(warehouse: Warehouse, run_id: str) -> dict[str, int]:
    """Map the name of each star schema table committed by the run to the attempt number that committed it."""
    return {
        table.name: int(match.group(1))
        for table in STAR_TABLES
        for load_id in warehouse.loads(table)
        if (match := re.fullmatch(rf"{re.escape(run_id)}:(\d+)", load_id))
    }


def count_rows_and_keys(warehouse: Warehouse) -> DataFrame:
    """Return the row count and distinct key count of each star schema table, using its first column as the key."""
    counts = [
        warehouse.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(table.columns[0]).alias("distinct_keys"),
        )
        for table in STAR_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def _load_table(
    warehouse: Warehouse,
    table: Table,
    events: DataFrame,
    records: DataFrame,
    options: LoadOptions,
    dense_ids: bool,
) -> None:
    if table is SONGPLAYS:
        load_songplays(warehouse, events, records, options, dense_ids)
    elif table is USERS:
        load_users(warehouse, events, options)
    elif table is SONGS:
        load_songs(warehouse, records, options)
    elif table is ARTISTS:
        load_artists(warehouse, records, options)
    else:
        load_time(warehouse, events, options)


def _get_next_play_id(warehouse: Warehouse) -> int:
    """Return the next play id. Ids increase across loads, so search back from the latest, doubling the lookback each time."""
    last_load_no = warehouse.loads(SONGPLAYS).last
    for step in range(1, last_load_no.bit_length() + 1):
        max_id = (
            warehouse.read_since(SONGPLAYS, last_load_no + 2 - 2**step)
            .agg(F.max("sp_id"))
            .first()[0]
        )
        if max_id is not None:
            return max_id + 1
    return 0
