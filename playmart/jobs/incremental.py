"""Incrementally merge a new batch into an existing star schema without a full rebuild.

Each job takes the batch's ``load_id`` and is idempotent for that id: a retry skips work that is already committed.
:func:`merge_delivery` runs the full pipeline.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.jobs import summaries
from playmart.jobs.loading import LoadOptions
from playmart.jobs.staging import stage_songs, stage_sources
from playmart.jobs.star_load import load_songplays
from playmart.operators.bloom import apply_bloom_filter
from playmart.operators.constraints import is_accepted, is_complete
from playmart.operators.joins import join_summary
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
    make_unconstrained_fields,
)
from playmart.scratch import discarding_scratch, materialize
from playmart.sources.mapping import PathMapping
from playmart.star import dimensions, fact
from playmart.warehouse import Warehouse

# Song events that matched no catalogue record on arrival. The length type fits both staged and unrounded values.
# All three tables are append-only: an event is pending until its join key appears in RESOLVED_KEYS.
PENDING_EVENTS = Table(
    "waiting_events",
    tuple(
        map(STAGING_EVENTS.with_types(length="decimal(23,5)").field, fact.EVENT_COLUMNS)
    ),
    bookkeeping=make_unconstrained_fields(log_date="date"),
)
PENDING_KEYS = Table(
    "waiting_keys",
    make_unconstrained_fields(artist="string", song="string", seconds="decimal(18,0)"),
)
RESOLVED_KEYS = Table("resolved_keys", PENDING_KEYS.fields)

# Layout of the song dimension after an upsert: one row per id, partitioned by a hash of the id. Rejected rows, and
# any rows appended by a regular load since the last upsert, have a null bucket.
NUM_SONG_BUCKETS = 32
_BUCKETED_SONGS = replace(
    SONGS,
    bookkeeping=SONGS.bookkeeping + make_unconstrained_fields(bucket="int"),
    folders=("bucket",),
)
_SONG_TIEBREAK_COLUMNS = ["s_year", "s_duration", "s_title", "s_artist_id"]


@discarding_scratch()
def merge_delivery(
    warehouse: Warehouse,
    lines: DataFrame,
    paths: PathMapping,
    files: DataFrame,
    load_id: str,
) -> None:
    """Stage a batch of logs and catalogue files, and merge it into all five star schema tables.

    New events are matched against the full catalogue, which is scanned once and pruned with a Bloom filter
    before the join. New records are matched against pending events from earlier batches. Existing plays
    are never rewritten. A failed run must be retried with the same id before the next batch is merged;
    rerunning a completed load is a no-op.
    """
    warehouse.require(*CORE_TABLES)
    # The time dimension commits last, so its load history identifies the completed batches.
    completed_loads = warehouse.loads(TIME)
    if load_id in completed_loads:
        return
    stage_sources(
        warehouse, lines, paths, files, LoadOptions(append=True, load_id=load_id)
    )
    catalogue = warehouse.read(STAGING_SONGS)
    events, records = (
        warehouse.read_loads(table, [load_id])
        for table in (STAGING_EVENTS, STAGING_SONGS)
    )

    latest_load_id = max(completed_loads, key=completed_loads.get, default="start")
    tracked_load_ids = [
        tracked_id
        for tracked_id in warehouse.loads(PENDING_KEYS)
        if tracked_id != load_id
    ]
    if tracked_load_ids[-1:] != [latest_load_id]:
        # The previous run was a full load or a reset. Neither tracks pending events, so rebuild that state.
        for table in (PENDING_KEYS, RESOLVED_KEYS, PENDING_EVENTS):
            warehouse.drop(table)
        is_prior_load = F.col("load_id") != load_id
        store_unmatched_events(
            warehouse,
            warehouse.read(STAGING_EVENTS).filter(is_prior_load),
            catalogue.filter(is_prior_load),
            latest_load_id,
        )
    rematch_waiting(warehouse, records, f"{load_id}.rematch")
    candidate_records = materialize(fact.bloom_filter_records(events, catalogue))
    load_songplays(
        warehouse, events, candidate_records, LoadOptions(append=True, load_id=load_id)
    )
    store_unmatched_events(warehouse, events, candidate_records, load_id)
    upsert_users(warehouse, events, load_id)
    upsert_songs(warehouse, records, load_id)
    merge_artists(warehouse, records, load_id)
    merge_time(warehouse, events, load_id)


def append_plays(
    warehouse: Warehouse, events: DataFrame, records: DataFrame, load_id: str
) -> None:
    """Append the batch's plays to the fact table with ids above the current maximum. Records are Bloom-filtered first."""
    load_songplays(
        warehouse,
        events,
        fact.bloom_filter_records(events, records),
        LoadOptions(append=True, load_id=load_id),
    )


def append_summarised_plays(
    warehouse: Warehouse, events: DataFrame, records: DataFrame, load_id: str
) -> None:
    """Run :func:`append_plays`, then refresh the daily and hourly summaries with the appended plays."""
    append_plays(warehouse, events, records, load_id)
    plays = warehouse.read_loads(SONGPLAYS, [load_id])
    summaries.refresh_daily_plays(warehouse, plays, load_id)
    summaries.refresh_hourly_plays(warehouse, plays, load_id)


@discarding_scratch()
def upsert_users(warehouse: Warehouse, events: DataFrame, load_id: str) -> None:
    """Upsert the batch's users into the dimension. A late-arriving event never overwrites a newer one.

    Stored rows carry their event timestamp, so earlier batches are not reread, and only the partitions containing
    the batch's users are read and rewritten. Users without a complete row remain in the rejects.
    """
    if load_id in warehouse.loads(USERS):
        return
    columns = ["u_id", *dimensions.USER_RECENCY_ORDER]
    incoming = materialize(
        dimensions.build_user_candidates(events).select(*columns, "bucket")
    )
    existing = warehouse.read(USERS).unionByName(
        warehouse.rejects(USERS), allowMissingColumns=True
    )
    # An unpartitioned dimension is migrated to the partitioned layout with a one-time full rewrite.
    is_partitioned = "bucket" in existing.columns
    if is_partitioned:
        existing = existing.filter(
            F.col("bucket").isin(
                [row[0] for row in incoming.select("bucket").distinct().collect()]
            )
        )
    has_required_fields = is_complete(incoming, USERS)
    version = F.struct(
        has_required_fields.alias("complete"), *dimensions.USER_RECENCY_ORDER
    )
    merged = (
        _union_with_source_flag(existing.select(*columns), incoming.select(*columns))
        .groupBy("u_id")
        .agg(
            F.max(version).alias("new"),
            F.max(F.when(F.col("is_stored") & has_required_fields, version)).alias(
                "old"
            ),
        )
    )
    rows = dimensions.to_user_candidates(
        merged.select("u_id", "new.*", _classify_change(dimensions.USER_ATTRIBUTES))
    )
    if is_partitioned:
        warehouse.replace_folders(USERS, rows, load_id=load_id)
    else:
        warehouse.replace(USERS, rows, load_id, merged=True)


def get_latest_user_changes(warehouse: Warehouse) -> DataFrame:
    """Return the user dimension with ``change`` set by the latest merge: inserted, updated or unchanged."""
    return _get_latest_changes(warehouse, USERS)


@discarding_scratch()
def upsert_songs(warehouse: Warehouse, records: DataFrame, load_id: str) -> None:
    """Upsert catalogue records into the song dimension, keeping one row per song id.

    Each side is deduplicated to its greatest record by year, duration, title and artist, and an incoming
    record then replaces the entire existing row. Incomplete incoming records become the table's rejects.

    A regular load may contain duplicate ids, so the first upsert after one rewrites the dimension. Later upserts read
    only the partitions of the incoming ids and rewrite only those with a changed song: none for a resent catalogue.
    """
    if load_id in warehouse.loads(SONGS):
        return
    bucket = (
        F.pmod(F.xxhash64("s_id"), F.lit(NUM_SONG_BUCKETS)).cast("int").alias("bucket")
    )

    def build_partition_filter(songs: DataFrame) -> Column:
        return F.col("bucket").isin(
            [row.bucket for row in songs.select("bucket").distinct().collect()]
        )

    candidates = materialize(dimensions.build_song_candidates(records))
    existing = warehouse.read(SONGS)
    incoming = candidates.filter(is_accepted()).select(*SONGS.columns, bucket)
    is_partitioned = (
        "bucket" in existing.columns and existing.filter("bucket IS NULL").isEmpty()
    )
    if is_partitioned:
        possible_matches = apply_bloom_filter(
            existing.filter(build_partition_filter(incoming)), incoming, ["s_id"]
        )
        in_changed_partition = build_partition_filter(
            incoming.join(possible_matches, SONGS.columns, "left_anti")
        )
        existing = existing.filter(in_changed_partition)
        incoming = incoming.filter(in_changed_partition)
    version = F.struct(*_SONG_TIEBREAK_COLUMNS)
    old, new = (
        F.max(F.when(F.col("is_stored") == is_stored, version))
        for is_stored in (True, False)
    )
    versions = _union_with_source_flag(
        existing.select(*SONGS.columns), incoming.select(*SONGS.columns)
    )
    merged = versions.groupBy("s_id").agg(
        F.coalesce(new, old).alias("new"), old.alias("old")
    )
    rows = merged.select(
        "s_id", "new.*", _classify_change(_SONG_TIEBREAK_COLUMNS), bucket
    )
    rows = rows.unionByName(candidates.filter(~is_accepted()), allowMissingColumns=True)
    if is_partitioned:
        warehouse.replace_folders(
            _BUCKETED_SONGS, rows, emptied=[None], load_id=load_id
        )
    else:
        warehouse.replace(_BUCKETED_SONGS, rows, load_id, merged=True)


def get_latest_song_changes(warehouse: Warehouse) -> DataFrame:
    """Return the song dimension with ``change`` set by the latest merge: inserted, updated or unchanged."""
    return _get_latest_changes(warehouse, SONGS)


def merge_artists(warehouse: Warehouse, records: DataFrame, load_id: str) -> None:
    """Append the distinct artist rows that are not already in the dimension."""
    if load_id in warehouse.loads(ARTISTS):
        return
    existing = apply_bloom_filter(
        warehouse.read(ARTISTS).select(*ARTISTS.columns),
        dimensions.select_artist_columns(records),
        ["a_id"],
    )
    new_rows = join_summary(
        dimensions.build_artist_candidates(records).distinct(),
        existing,
        ARTISTS.columns,
        "left_anti",
    )
    warehouse.append(ARTISTS, new_rows, load_id)


def merge_time(warehouse: Warehouse, events: DataFrame, load_id: str) -> None:
    """Append the timestamps (one row per second) that are not already in the time dimension."""
    if load_id in warehouse.loads(TIME):
        return
    new_rows = dimensions.build_time_rows(events)
    if warehouse.loads(TIME):
        new_rows = new_rows.join(
            apply_bloom_filter(warehouse.read(TIME), new_rows, ["t_start_time"]),
            "t_start_time",
            "left_anti",
        )
    warehouse.append(
        TIME,
        new_rows.unionByName(
            dimensions.build_time_rejects(events), allowMissingColumns=True
        ),
        load_id,
    )


def stage_song_delivery(
    warehouse: Warehouse, files: DataFrame, load_id: str
) -> DataFrame:
    """Append a batch of catalogue files to staging_songs and return its accepted records."""
    stage_songs(warehouse, files, LoadOptions(append=True, load_id=load_id))
    return warehouse.read_loads(STAGING_SONGS, [load_id])


def store_unmatched_events(
    warehouse: Warehouse, events: DataFrame, records: DataFrame, load_id: str
) -> None:
    """Store the batch's song events with no match in the full catalogue as pending, in case their song arrives later."""
    warehouse.append(PENDING_EVENTS, fact.unmatched_events(events, records), load_id)
    pending_events = fact.add_event_join_keys(
        warehouse.read_loads(PENDING_EVENTS, [load_id])
    )
    warehouse.append(
        PENDING_KEYS, pending_events.select(*fact.JOIN_KEY).distinct(), load_id
    )


@discarding_scratch()
def rematch_waiting(warehouse: Warehouse, new_records: DataFrame, load_id: str) -> None:
    """Match pending events against newly arrived catalogue records and append the resulting plays.

    Records are joined to the small pending keys table, so only loads containing a matching key are read. Pending
    events are never rewritten. Plays are committed before the resolved keys, so a failure in between loses no plays.
    """
    if load_id in warehouse.loads(RESOLVED_KEYS):
        return
    incoming_keys = (
        fact.add_record_join_keys(new_records).select(*fact.JOIN_KEY).distinct()
    )
    unresolved_keys = warehouse.read(PENDING_KEYS).join(
        warehouse.read(RESOLVED_KEYS), fact.JOIN_KEY, "left_anti"
    )
    matched_keys = materialize(
        unresolved_keys.join(incoming_keys, fact.JOIN_KEY, "left_semi")
    )
    matched_load_ids = [
        row.load_id for row in matched_keys.select("load_id").distinct().collect()
    ]
    records = (
        fact.add_record_join_keys(new_records)
        .join(matched_keys, fact.JOIN_KEY, "left_semi")
        .select(*new_records.columns)
    )
    pending_events = warehouse.read_loads(PENDING_EVENTS, matched_load_ids)
    load_songplays(
        warehouse, pending_events, records, LoadOptions(append=True, load_id=load_id)
    )
    warehouse.append(
        RESOLVED_KEYS, matched_keys.select(*fact.JOIN_KEY).distinct(), load_id
    )


def get_pending_events(warehouse: Warehouse) -> DataFrame:
    """Return the song events that still have no matching catalogue record."""
    pending_events = warehouse.read(PENDING_EVENTS)
    resolved_keys = warehouse.read(RESOLVED_KEYS)
    return (
        fact.add_event_join_keys(pending_events)
        .join(resolved_keys, fact.JOIN_KEY, "left_anti")
        .select(*pending_events.columns)
    )


def _get_latest_changes(warehouse: Warehouse, table: Table) -> DataFrame:
    is_latest_load = F.col("load_no") == warehouse.loads(table).last
    return warehouse.read(table).withColumn(
        "change", F.when(is_latest_load, F.col("change")).otherwise("unchanged")
    )


def _union_with_source_flag(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    return existing.withColumn("is_stored", F.lit(True)).unionByName(
        incoming.withColumn("is_stored", F.lit(False))
    )


def _classify_change(attributes: list[str]) -> Column:
    new, old = (
        F.struct(*[f"{side}.{name}" for name in attributes]) for side in ("new", "old")
    )
    return (
        F.when(F.col("old").isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
        .alias("change")
    )
