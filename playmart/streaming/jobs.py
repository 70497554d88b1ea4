"""Streaming counterparts of the batch jobs. Each starts a query and returns it.

The ``log_date`` column is propagated when present so that a delivery can be retracted. Events from retracted
deliveries are skipped.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.jobs import embargo, incremental, listening_sessions, staging, summaries
from playmart.jobs.distinct_events import append_distinct_events
from playmart.jobs.loading import LoadOptions
from playmart.schemas import SONGPLAYS, STAGING_EVENTS
from playmart.scratch import discarding_scratch
from playmart.sources.files import number_lines
from playmart.sources.mapping import PathMapping
from playmart.star import dimensions, fact
from playmart.streaming.runner import StreamOptions, start_batch_loads
from playmart.warehouse import Warehouse

# Compact a stream's appended files once more than this many micro-batches have accumulated.
BATCHES_PER_MERGE = 32


def stage_events(
    warehouse: Warehouse, lines: DataFrame, options: StreamOptions, paths: PathMapping
) -> StreamingQuery:
    """Append incoming log lines to staging_events; malformed lines are quarantined without failing the query.

    ``lines`` must have file_path, line_no and line columns, or come from ``playmart.sources.files.stream_lines``.
    """

    @discarding_scratch()
    def load_batch(batch: DataFrame, load_id: str) -> None:
        numbered_lines = batch if "line_no" in batch.columns else number_lines(batch)
        filtered_lines = embargo.exclude_retracted(
            warehouse, staging.with_log_date(numbered_lines)
        )
        staging.stage_events(
            warehouse, filtered_lines, paths, LoadOptions(append=True, load_id=load_id)
        )
        warehouse.merge_pieces(STAGING_EVENTS, BATCHES_PER_MERGE)

    return start_batch_loads(lines, options, load_batch)


def songplays(
    warehouse: Warehouse,
    events: DataFrame,
    options: StreamOptions,
    records: DataFrame,
    summarised: bool = False,
) -> StreamingQuery:
    """Join incoming events to the catalogue and append to the fact table, updating its summaries if ``summarised``."""
    append_fn = (
        incremental.append_summarised_plays if summarised else incremental.append_plays
    )

    def load_batch(batch: DataFrame, load_id: str) -> None:
        append_fn(warehouse, batch, records, load_id)
        warehouse.merge_pieces(SONGPLAYS, BATCHES_PER_MERGE)

    return _start_stream(warehouse, events, fact.EVENT_COLUMNS, options, load_batch)


def users(
    warehouse: Warehouse, events: DataFrame, options: StreamOptions
) -> StreamingQuery:
    """Upsert each micro-batch into the user dimension."""
    load_batch = partial(incremental.upsert_users, warehouse)
    return _start_stream(
        warehouse, events, dimensions.USER_EVENT_COLUMNS, options, load_batch
    )


def hourly_plays(
    warehouse: Warehouse, events: DataFrame, options: StreamOptions, records: DataFrame
) -> StreamingQuery:
    """Maintain the play count and distinct song count per hour and level."""
    load_batch = partial(summaries.refresh_hourly_plays, warehouse)
    return _start_stream(
        warehouse,
        fact.plays(events, records),
        ["sp_start_time", "sp_level", "sp_song_id"],
        options,
        load_batch,
    )


def trending_artists(
    warehouse: Warehouse, events: DataFrame, options: StreamOptions, records: DataFrame
) -> StreamingQuery:
    """Maintain the most-played artists for each sliding 24-hour window."""
    load_batch = partial(summaries.refresh_trending_artists, warehouse)
    return _start_stream(
        warehouse,
        fact.plays(events, records),
        ["sp_start_time", "sp_artist_id"],
        options,
        load_batch,
    )


def distinct_events(
    warehouse: Warehouse, events: DataFrame, options: StreamOptions
) -> StreamingQuery:
    """Deduplicate and store log records, no matter how late a duplicate arrives."""
    return _start_stream(
        warehouse,
        events,
        STAGING_EVENTS.columns,
        options,
        partial(append_distinct_events, warehouse),
    )


def sessions(
    warehouse: Warehouse, events: DataFrame, options: StreamOptions
) -> StreamingQuery:
    """Maintain each user's listening sessions; a late event can extend a session or merge two."""
    load_batch = partial(listening_sessions.merge_sessions, warehouse)
    return _start_stream(
        warehouse, events, listening_sessions.SESSION_EVENT_COLUMNS, options, load_batch
    )


def _start_stream(
    warehouse: Warehouse,
    stream: DataFrame,
    columns: Sequence[str],
    options: StreamOptions,
    load_batch: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    projected = stream.select(*columns, *fact.get_delivery_columns(stream))
    return start_batch_loads(
        projected,
        options,
        lambda batch, load_id: load_batch(
            embargo.exclude_retracted(warehouse, batch), load_id
        ),
    )
