"""Test that incremental batches are loaded exactly once despite late data, duplicates and retries."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from playmart.jobs import exports, incremental, nightly, star_load, summaries
from playmart.jobs.distinct_events import DISTINCT_EVENTS, append_distinct_events
from playmart.jobs.listening_sessions import LISTENING_SESSIONS, merge_sessions
from playmart.jobs.loading import LoadOptions
from playmart.schemas import SONGPLAYS, SONGS, TIME, NUM_USER_BUCKETS, USERS
from playmart.star import dimensions, fact
from playmart.warehouse import Warehouse
from tests.builders import (
    LOG_PATHS,
    to_epoch_ms,
    to_multiset,
    make_event,
    make_events_df,
    with_failing_column,
    make_files_df,
    make_lines_df,
    make_log_line,
    make_record,
    make_records_df,
    make_song_json,
)


def get_files_by_partition(df):
    """Return a stored table's data files, keyed by partition directory name."""
    paths = [Path(urlparse(uri).path) for uri in df.inputFiles()]
    return {
        path.parent.name: {other for other in paths if other.parent == path.parent}
        for path in paths
    }


class CrashingWarehouse(Warehouse):
    """Warehouse that simulates an application crash by raising right after the first commit per table and load ID."""

    def __init__(self, warehouse):
        super().__init__(warehouse.spark, warehouse.name, warehouse.location)
        self.crashed_after = set()

    def append(self, table, df, load_id):
        super().append(table, df, load_id)
        self.crash_once(table, load_id)

    def replace(self, table, df, load_id=None, merged=False):
        super().replace(table, df, load_id, merged)
        self.crash_once(table, load_id)

    def replace_folders(self, table, df, emptied=(), load_id=None):
        super().replace_folders(table, df, emptied, load_id)
        self.crash_once(table, load_id)

    def crash_once(self, table, load_id):
        if (table.name, load_id) not in self.crashed_after:
            self.crashed_after.add((table.name, load_id))
            raise InterruptedError


def test_batches_are_merged_exactly_once_despite_crash_after_every_commit(
    spark, warehouse
):
    def make_batch(log_lines, song_documents):
        return (
            make_lines_df(spark, log_lines),
            LOG_PATHS,
            make_files_df(spark, song_documents),
        )

    initial_batch = make_batch(
        [make_log_line(), make_log_line(song="Dusk")], [make_song_json()]
    )
    second_batch = make_batch(
        [
            make_log_line(user_id=2, ts=0),
            make_log_line(song="Noon"),
            make_log_line(song="Endless", length=10**17),
        ],
        [
            make_song_json(song_id="S2", title="Dusk"),
            make_song_json(song_id="S9", title="Other", artist_location=None),
        ],
    )
    third_batch = make_batch(
        [], [make_song_json(song_id="S3", title="Noon", artist_location=None)]
    )
    nightly.load_sources(warehouse, *initial_batch)

    crashing_warehouse = CrashingWarehouse(warehouse)
    while "second" not in warehouse.loads(TIME):
        with pytest.raises(InterruptedError):
            incremental.merge_delivery(crashing_warehouse, *second_batch, "second")
    assert len(crashing_warehouse.crashed_after) == 13
    incremental.merge_delivery(warehouse, *third_batch, "third")
    incremental.merge_delivery(warehouse, *second_batch, "second")

    plays = warehouse.read(SONGPLAYS).orderBy("sp_id").collect()
    assert [(play.sp_user_id, play.sp_song_id) for play in plays] == [
        (1, "S1"),
        (1, "S2"),
        (2, "S1"),
        (1, "S3"),
    ]
    assert to_multiset(incremental.get_pending_events(warehouse), "song") == {
        ("Endless",): 1
    }
    assert set(to_multiset(star_load.count_rows_and_keys(warehouse))) == {
        ("songplays", 4, 4),
        ("users", 2, 2),
        ("songs", 4, 4),
        ("artists", 2, 1),
        ("time", 2, 2),
    }


def test_append_plays_assigns_higher_ids_and_preserves_existing_rows(spark, warehouse):
    records_df = make_records_df(spark, [make_record()])
    incremental.append_plays(
        warehouse, make_events_df(spark, [make_event()] * 3), records_df, "first"
    )
    rows_before = to_multiset(warehouse.read(SONGPLAYS))
    incremental.append_plays(
        warehouse,
        make_events_df(spark, [make_event(song="Unknown")]),
        records_df,
        "no-plays",
    )
    for _ in range(2):
        incremental.append_plays(
            warehouse, make_events_df(spark, [make_event()] * 2), records_df, "last"
        )
    plays_df = warehouse.read(SONGPLAYS)
    assert to_multiset(plays_df.filter("load_id = 'first'")) == rows_before
    assert [row.load_no for row in plays_df.orderBy("sp_id").collect()] == [
        1,
        1,
        1,
        3,
        3,
    ]
    assert plays_df.select("sp_id").distinct().count() == 5


def test_late_event_does_not_overwrite_newer_user_row(spark, warehouse):
    first_batch = [make_event(user_id=user_id, ts=100) for user_id in (1, 2, 3)] + [
        make_event(user_id=4, gender=None)
    ]
    second_batch = [
        make_event(user_id=1, ts=99, level="paid"),
        make_event(user_id=2, ts=101, level="paid"),
        make_event(user_id=3, ts=102, level="paid", last_name=None),
        make_event(user_id=4, ts=1),
    ]
    star_load.load_users(warehouse, make_events_df(spark, first_batch))
    for _ in range(2):
        incremental.upsert_users(
            warehouse, make_events_df(spark, second_batch), "second"
        )
        assert sorted(
            to_multiset(
                warehouse.read(USERS), "u_id", "u_level", "last_ts", "change"
            ).elements()
        ) == [
            (1, "free", 100, "unchanged"),
            (2, "paid", 101, "updated"),
            (3, "free", 100, "unchanged"),
            (4, "free", 1, "inserted"),
        ]
    assert warehouse.rejects(USERS).count() == 0


def test_single_user_upsert_rewrites_one_partition(spark, warehouse):
    star_load.load_users(
        warehouse,
        make_events_df(
            spark, [make_event(user_id=user_id, ts=1) for user_id in range(300)]
        ),
    )
    files_before = get_files_by_partition(warehouse.read(USERS))
    incremental.upsert_users(
        warehouse,
        make_events_df(spark, [make_event(user_id=7, ts=2, level="paid")]),
        "second",
    )
    files_after = get_files_by_partition(warehouse.read(USERS))
    assert (
        len(files_after) == NUM_USER_BUCKETS
        and sum(
            files_after[partition] != files_before[partition]
            for partition in files_before
        )
        == 1
    )
    incremental.upsert_users(
        warehouse, make_events_df(spark, [make_event(user_id=300)]), "third"
    )
    assert to_multiset(
        incremental.get_latest_user_changes(warehouse), "change", "u_level"
    ) == {
        ("inserted", "free"): 1,
        ("unchanged", "paid"): 1,
        ("unchanged", "free"): 299,
    }


def test_upsert_migrates_unpartitioned_users_table_to_partitioned_layout(
    spark, warehouse
):
    unpartitioned_table = replace(USERS, bookkeeping=USERS.bookkeeping[:-1], folders=())
    warehouse.replace(
        unpartitioned_table,
        dimensions.build_user_candidates(
            make_events_df(spark, [make_event(), make_event(user_id=2)])
        ),
    )
    incremental.upsert_users(
        warehouse, make_events_df(spark, [make_event(user_id=3)]), "second"
    )
    assert warehouse.folders(USERS) and set(
        to_multiset(warehouse.read(USERS), "u_id")
    ) == {(1,), (2,), (3,)}


def test_upsert_songs_replaces_existing_song_unless_merge_fails(spark, warehouse):
    star_load.load_songs(
        warehouse,
        make_records_df(
            spark, [make_record(), make_record(year=1990), make_record(song_id="S2")]
        ),
    )
    batch_df = make_records_df(
        spark,
        [
            make_record(year=1980),
            make_record(song_id="S2", year=None),
            make_record(song_id="S3"),
        ],
    )
    with pytest.raises(SparkRuntimeException, match="made to fail"):
        incremental.upsert_songs(
            warehouse, with_failing_column(batch_df, "title"), "second"
        )
    assert warehouse.read(SONGS).count() == 3

    incremental.upsert_songs(warehouse, batch_df, "second")
    assert sorted(
        to_multiset(warehouse.read(SONGS), "s_id", "s_year", "change").elements()
    ) == [
        ("S1", 1980, "updated"),
        ("S2", 2001, "unchanged"),
        ("S3", 2001, "inserted"),
    ]
    assert to_multiset(warehouse.rejects(SONGS), "s_id") == {("S2",): 1}

    incremental.upsert_songs(
        warehouse, make_records_df(spark, [make_record(year=2020)]), "third"
    )
    incremental.upsert_songs(warehouse, batch_df, "second")
    assert to_multiset(warehouse.read(SONGS).filter("s_id = 'S1'"), "s_year") == {
        (2020,): 1
    }


def test_resent_catalog_rewrites_only_the_changed_song_partition(spark, warehouse):
    def upsert_catalog(load_id, *extra_records):
        incremental.upsert_songs(
            warehouse, make_records_df(spark, [*catalog, *extra_records]), load_id
        )
        return get_files_by_partition(
            warehouse.read_folders(SONGS, map(str, range(incremental.NUM_SONG_BUCKETS)))
        )

    catalog = [make_record(song_id=f"S{i}") for i in range(400)]
    files_before = upsert_catalog("first", make_record(song_id="old", year=None))
    assert (
        len(files_before) == incremental.NUM_SONG_BUCKETS
        and upsert_catalog("same") == files_before
    )
    assert to_multiset(incremental.get_latest_song_changes(warehouse), "change") == {
        ("unchanged",): 400
    }
    files_after = upsert_catalog(
        "third", make_record(song_id="S7", year=2020), make_record(song_id=None)
    )
    assert (
        sum(
            files_after[partition] != files_before[partition]
            for partition in files_before
        )
        == 1
    )
    assert to_multiset(
        incremental.get_latest_song_changes(warehouse), "change", "s_year"
    ) == {
        ("unchanged", 2001): 399,
        ("updated", 2020): 1,
    }
    assert to_multiset(warehouse.rejects(SONGS), "s_id") == {(None,): 1}


def test_upsert_deduplicates_songs_appended_since_previous_upsert(spark, warehouse):
    incremental.upsert_songs(
        warehouse,
        make_records_df(spark, [make_record(), make_record(song_id="S2")]),
        "first",
    )
    star_load.load_songs(
        warehouse,
        make_records_df(spark, [make_record(year=2010)] * 2),
        LoadOptions(append=True),
    )
    assert warehouse.read(SONGS).count() == 4
    incremental.upsert_songs(warehouse, make_records_df(spark, []), "second")
    assert to_multiset(warehouse.read(SONGS), "s_id", "s_year") == {
        ("S1", 2010): 1,
        ("S2", 2001): 1,
    }


def test_merge_time_inserts_only_missing_seconds(spark, warehouse):
    incremental.merge_time(
        warehouse,
        make_events_df(spark, [make_event(ts=1000), make_event(ts=2000)]),
        "first",
    )
    for load_id in ("second", "second", "same-again"):
        incremental.merge_time(
            warehouse,
            make_events_df(spark, [make_event(ts=2999), make_event(ts=3000)]),
            load_id,
        )
    seconds_df = warehouse.read(TIME).selectExpr("second(t_start_time)", "load_no")
    assert to_multiset(seconds_df) == {(1, 1): 1, (2, 1): 1, (3, 2): 1}


def test_unmatched_events_stay_pending_until_their_song_arrives(spark, warehouse):
    events_df = make_events_df(
        spark,
        [
            make_event(),
            make_event(song="Dusk"),
            make_event(song="Noon"),
            make_event(song=None),
        ],
    )
    records_df = make_records_df(spark, [make_record()])
    incremental.append_plays(warehouse, events_df, records_df, "logs")
    incremental.store_unmatched_events(warehouse, events_df, records_df, "logs")

    pending_files = warehouse.read(incremental.PENDING_EVENTS).inputFiles()
    dusk_records_df = make_records_df(
        spark, [make_record(), make_record(song_id="S2", title="Dusk")]
    )
    for _ in range(2):
        incremental.rematch_waiting(warehouse, dusk_records_df, "songs-1")
    assert to_multiset(incremental.get_pending_events(warehouse), "song") == {
        ("Noon",): 1
    }
    noon_records_df = make_records_df(spark, [make_record(song_id="S3", title="Noon")])
    incremental.rematch_waiting(
        warehouse, dusk_records_df.union(noon_records_df), "songs-2"
    )
    assert [
        row.sp_song_id for row in warehouse.read(SONGPLAYS).orderBy("sp_id").collect()
    ] == ["S1", "S2", "S3"]
    assert warehouse.read(incremental.PENDING_EVENTS).inputFiles() == pending_files


def test_late_play_rewrites_only_its_date_partition(spark, warehouse):
    def refresh(load_id, *events):
        plays_df = fact.plays(
            make_events_df(spark, events), make_records_df(spark, [make_record()])
        )
        summaries.refresh_daily_plays(warehouse, plays_df, load_id)
        return get_files_by_partition(warehouse.read(summaries.DAILY_PLAYS))

    monday = to_epoch_ms("2025-01-06")
    tuesday = to_epoch_ms("2025-01-07")
    files_before = refresh("first", make_event(ts=monday), make_event(ts=tuesday))
    for _ in range(2):
        files_after = refresh(
            "second", make_event(ts=monday), make_event(ts=monday, user_id=2)
        )
        assert to_multiset(
            warehouse.read(summaries.DAILY_PLAYS), "play_date", "plays", "listeners"
        ) == {
            (date(2025, 1, 6), 3, 2): 1,
            (date(2025, 1, 7), 1, 1): 1,
        }
    assert files_after["play_date=2025-01-07"] == files_before["play_date=2025-01-07"]
    assert files_after["play_date=2025-01-06"] != files_before["play_date=2025-01-06"]


def test_events_are_deduplicated_within_and_across_loads(spark, warehouse):
    similar_events = [
        make_event(),
        make_event(ts=None),
        make_event(location=None),
        make_event(location=""),
        make_event(length=200.00001),
    ]
    append_distinct_events(
        warehouse, make_events_df(spark, similar_events[:3] * 2), "first"
    )
    for _ in range(2):
        append_distinct_events(
            warehouse, make_events_df(spark, similar_events), "second"
        )
    assert to_multiset(warehouse.read(DISTINCT_EVENTS), "load_id") == {
        ("first",): 3,
        ("second",): 2,
    }


def test_file_count_per_day_stays_bounded_across_many_loads(spark, warehouse):
    records_df = make_records_df(spark, [make_record()])
    for batch_no in range(10):
        events_df = make_events_df(spark, [make_event(item_in_session=batch_no)])
        summaries.refresh_hourly_plays(
            warehouse, fact.plays(events_df, records_df), f"batch-{batch_no}"
        )
        append_distinct_events(warehouse, events_df, f"batch-{batch_no}")
    assert to_multiset(warehouse.read(summaries.HOURLY_PLAYS), "plays") == {(10,): 1}
    assert len(warehouse.read(summaries.HOURLY_SONG_PLAYS).inputFiles()) == 1
    assert (
        warehouse.read(DISTINCT_EVENTS).count() == 10
        and len(warehouse.read(DISTINCT_EVENTS).inputFiles()) <= 8
    )


def test_late_event_merges_two_sessions_across_week_boundary(spark, warehouse):
    def merge_batch(load_id, *timestamps):
        merge_sessions(
            warehouse,
            make_events_df(
                spark,
                [make_event(ts=to_epoch_ms(timestamp)) for timestamp in timestamps],
            ),
            load_id,
        )
        return sorted(
            to_multiset(
                warehouse.read(LISTENING_SESSIONS), "started", "ended", "events"
            ).elements()
        )

    sunday = datetime(2025, 1, 5, 23, 40)
    monday = datetime(2025, 1, 6, 0, 40)
    assert merge_batch("first", "2025-01-05 23:40", "2025-01-06 00:40") == [
        (sunday, sunday, 1),
        (monday, monday, 1),
    ]
    for _ in range(2):
        assert merge_batch("second", "2025-01-06 00:10") == [(sunday, monday, 3)]
    assert merge_batch("first", "2025-01-05 23:40", "2025-01-06 00:40") == [
        (sunday, monday, 3)
    ]
    assert len(merge_batch("third", "2025-01-06 01:10:00.001")) == 2
    assert merge_batch("nothing")[0] == (sunday, monday, 3)


def test_published_tables_are_partitioned(spark, warehouse):
    events_df = make_events_df(
        spark,
        [
            make_event(),
            make_event(ts=to_epoch_ms("2024-12-31"), log_date=date(2025, 1, 2)),
        ],
    )
    records_df = make_records_df(spark, [make_record()])
    exports.publish_wide_plays(
        warehouse,
        fact.plays(events_df, records_df),
        dimensions.users(events_df),
        records_df,
    )
    exports.publish_clean_events(warehouse, events_df)
    wide_partitions = [
        Path(uri).parts[-3:-1]
        for uri in warehouse.read(exports.SONGPLAYS_WIDE).inputFiles()
    ]
    assert sorted(wide_partitions) == [
        ("year=2024", "month=12"),
        ("year=2025", "month=1"),
    ]
    assert set(get_files_by_partition(warehouse.read(exports.CLEAN_EVENTS))) == {
        "first_log_date=2025-01-02",
        "first_log_date=2025-01-06",
    }


def test_exported_rows_are_globally_sorted_in_file_name_order(
    spark, tmp_path, many_slices
):
    user_ids = [7] * 300 + list(range(1, 21)) * 10
    events_df = make_events_df(
        spark,
        [
            make_event(user_id=user_id, ts=index * 37 % 101)
            for index, user_id in enumerate(user_ids)
        ],
    )
    exports.export_user_events(events_df, str(tmp_path / "export"))
    files = sorted((tmp_path / "export").glob("*.parquet"))
    rows = [
        (row["user_id"], row["event_no"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1
    assert rows == [
        (user_id, i + 1)
        for user_id in range(1, 21)
        for i in range(user_ids.count(user_id))
    ]
