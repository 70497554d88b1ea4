"""Test warehouse persistence across runs, compaction, delivery retraction and user erasure."""

import json
import shutil
import subprocess
import sys
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from playmart.__main__ import EXIT_NOT_CONVERGED, main
from playmart.jobs import incremental, staging, star_load, upkeep
from playmart.plans import audits, reports
from playmart.reports import stored
from playmart.schemas import SONGPLAYS, SONGS, STAGING_EVENTS, TIME, USERS
from playmart.warehouse import MissingTableError
from tests.builders import (
    LOG_PATHS,
    to_epoch_ms,
    to_multiset,
    make_event,
    make_events_df,
    frame,
    make_record,
    make_records_df,
    write_file,
)
from tests.odd_extracts import write_extracts


def load(spark, warehouse, events):
    staging.stage_parsed(
        warehouse,
        make_events_df(spark, events),
        make_records_df(spark, [make_record()]),
    )
    star_load.load_from_staging(warehouse)


def list_data_files(warehouse, table_name="."):
    return set(Path(urlparse(warehouse.location).path, table_name).rglob("*.parquet"))


@pytest.mark.parametrize("command", ["report", "star", "compact"])
def test_commands_raise_missing_table_error_on_empty_warehouse(warehouse, command):
    with pytest.raises(MissingTableError):
        main([warehouse.name, "--location", warehouse.location, command])


def test_strict_load_stops_at_first_table_that_fails_validation(spark, warehouse):
    records_df = make_records_df(spark, [make_record(), make_record(title="é" * 129)])
    unvalidated_tables = star_load.build_unvalidated_tables(
        make_events_df(spark, [make_event()]), records_df
    )
    with pytest.raises(
        SparkRuntimeException, match="songs refuses the load: too_long s_title"
    ):
        star_load.append_strict(warehouse, unvalidated_tables, "first")
    assert [
        warehouse.read(table).count() for table in (SONGPLAYS, USERS, SONGS, TIME)
    ] == [1, 1, 0, 0]


def test_compaction_minimizes_files_per_date_and_window_reads_prune_partitions(
    spark, warehouse
):
    records_df = make_records_df(spark, [make_record()])
    monday_ts = to_epoch_ms("2025-01-06 23:59")
    tuesday_ts = to_epoch_ms("2025-01-07")
    for load_index in range(3):
        events = [
            make_event(ts=monday_ts),
            make_event(ts=monday_ts),
            make_event(ts=tuesday_ts),
            make_event(level=None),
        ]
        incremental.append_plays(
            warehouse, make_events_df(spark, events), records_df, f"load-{load_index}"
        )
    state_before = (
        to_multiset(warehouse.read(SONGPLAYS)),
        to_multiset(warehouse.rejects(SONGPLAYS)),
        warehouse.loads(SONGPLAYS),
    )
    upkeep.compact_songplays(warehouse, rows_per_file=4)
    assert (
        to_multiset(warehouse.read(SONGPLAYS)),
        to_multiset(warehouse.rejects(SONGPLAYS)),
        warehouse.loads(SONGPLAYS),
    ) == state_before
    file_row_counts_df = warehouse.files(SONGPLAYS).groupBy("folder", "file").count()
    assert to_multiset(file_row_counts_df, "folder", "count") == {
        ("2025-01-06", 4): 1,
        ("2025-01-06", 2): 1,
        ("2025-01-07", 3): 1,
    }

    compacted_files = list_data_files(warehouse)
    upkeep.compact_songplays(warehouse, rows_per_file=4)
    assert (
        list_data_files(warehouse) == compacted_files
        and sum(pq.read_metadata(file).num_rows for file in compacted_files) == 12
    )
    window_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2025-01-07' AS start_time, TIMESTAMP_NTZ '2025-01-07 01:00' AS end_time"
    )
    pruned_plays_df = stored.read_plays_for_windows(warehouse, window_df)
    assert pruned_plays_df.count() == 3 and not any(
        "2025-01-06" in file for file in pruned_plays_df.inputFiles()
    )
    warehouse.remove_rows(SONGPLAYS, lambda df: df.filter("load_id != 'load-0'"))
    assert to_multiset(warehouse.files(SONGPLAYS), "folder") == {
        ("2025-01-06",): 4,
        ("2025-01-07",): 2,
    }


def test_retraction_preserves_other_deliveries_and_their_ids(spark, warehouse):
    faulty_date = date(2025, 1, 7)
    faulty_event_overrides = [
        {"ts": 1000},
        {"ts": 2000, "level": "paid"},
        {"ts": None, "user_id": 2},
    ]
    load(
        spark,
        warehouse,
        [
            make_event(ts=1000),
            *[
                make_event(log_date=faulty_date, **overrides)
                for overrides in faulty_event_overrides
            ],
        ],
    )
    expected_plays = to_multiset(
        warehouse.read(SONGPLAYS).filter("log_date != '2025-01-07'")
    )
    for _ in range(2):
        upkeep.withdraw_deliveries(warehouse, faulty_date, faulty_date)
        assert (
            to_multiset(warehouse.read(SONGPLAYS)) == expected_plays
            and expected_plays.total() == warehouse.read(STAGING_EVENTS).count() == 1
        )
        assert to_multiset(warehouse.read(USERS), "u_id", "u_level") == {(1, "free"): 1}
        assert to_multiset(warehouse.read(TIME), "t_start_time") == {
            (datetime(1970, 1, 1, 0, 0, 1),): 1
        }
        assert (
            warehouse.rejects(TIME).count() == warehouse.rejects(SONGPLAYS).count() == 0
        )


def test_retraction_from_compacted_staging_drops_partitions_without_rewriting_files(
    spark, warehouse
):
    valid_date = date(2025, 1, 6)
    faulty_date = date(2025, 1, 7)
    load(
        spark,
        warehouse,
        [
            make_event(log_date=log_date)
            for log_date in (valid_date, valid_date, valid_date, faulty_date, None)
        ],
    )
    rows_before = to_multiset(warehouse.read(STAGING_EVENTS))
    compact_args = [
        warehouse.name,
        "--location",
        warehouse.location,
        "compact",
        "--staging",
        "--rows-per-file",
        "2",
    ]
    main(compact_args)
    file_row_counts_df = (
        warehouse.files(STAGING_EVENTS).groupBy("folder", "file").count()
    )
    expected = {
        ("2025-01-06", 2): 1,
        ("2025-01-06", 1): 1,
        ("2025-01-07", 1): 1,
        ("undated", 1): 1,
    }
    assert (
        to_multiset(warehouse.read(STAGING_EVENTS)) == rows_before
        and to_multiset(file_row_counts_df, "folder", "count") == expected
    )

    unaffected_files = {
        file
        for file in list_data_files(warehouse, STAGING_EVENTS.name)
        if str(faulty_date) not in file.parent.name
    }
    main(compact_args)
    upkeep.withdraw_deliveries(warehouse, faulty_date, faulty_date)
    assert list_data_files(warehouse, STAGING_EVENTS.name) == unaffected_files
    assert to_multiset(warehouse.read(STAGING_EVENTS), "log_date") == {
        (valid_date,): 3,
        (None,): 1,
    }


def test_erasure_removes_user_from_all_data_files(spark, warehouse):
    erased_user = {"user_id": 2, "first_name": "Forgotten", "location": "Forgotten"}
    for _ in range(2):
        load(
            spark,
            warehouse,
            [
                make_event(),
                make_event(user_id=None),
                make_event(**erased_user),
                make_event(ts=None, **erased_user),
            ],
        )
    expected_plays = to_multiset(warehouse.read(SONGPLAYS).filter("sp_user_id = 1"))
    assert (
        upkeep.erase_users(warehouse, frame(spark, "id", [(2,), (2,), (None,), (9,)]))
        == []
    )
    assert to_multiset(warehouse.read(SONGPLAYS)) == expected_plays
    assert to_multiset(warehouse.read(STAGING_EVENTS), "user_id") == {
        (1,): 1,
        (None,): 1,
    }
    data_files = list_data_files(warehouse)
    assert not any(
        "Forgotten" in str(pq.ParquetFile(file).read().to_pylist())
        for file in data_files
    )
    upkeep.erase_users(warehouse, frame(spark, "id", [(2,)]))
    assert list_data_files(warehouse) == data_files


def test_erasure_fails_until_stale_files_from_previous_runs_are_deleted(
    spark, warehouse, tmp_path, capsys
):
    erased_user_event = make_event(
        user_id=2, first_name="Forgotten", location="Forgotten", song="Unknown"
    )
    previous_run_warehouse = warehouse.reopened()
    load(spark, previous_run_warehouse, [make_event(), erased_user_event])
    incremental.store_unmatched_events(
        previous_run_warehouse,
        make_events_df(spark, [erased_user_event]),
        make_records_df(spark, []),
        "first",
    )
    warehouse.reopened().drop(incremental.PENDING_EVENTS)
    write_file(tmp_path / "ids.txt", "2")
    erase_args = [
        warehouse.name,
        "--location",
        warehouse.location,
        "erase",
        "--users",
        str(tmp_path / "ids.txt"),
    ]
    with pytest.raises(SystemExit) as exc_info:
        main(erase_args)
    reported_dirs = [
        Path(urlparse(line).path) for line in capsys.readouterr().out.splitlines()
    ]
    files_with_pii = {
        file
        for file in list_data_files(warehouse)
        if "Forgotten" in str(pq.ParquetFile(file).read().to_pylist())
    }
    assert (
        exc_info.value.code == EXIT_NOT_CONVERGED
        and len(reported_dirs) == 3
        and {file.parent for file in files_with_pii} == set(reported_dirs)
    )

    for stale_dir in reported_dirs:
        shutil.rmtree(stale_dir)
    main(erase_args)
    assert (
        to_multiset(warehouse.read(USERS), "u_id")
        == to_multiset(warehouse.read(SONGPLAYS), "sp_user_id")
        == {(1,): 1}
    )


def test_far_future_timestamp_is_not_silently_dropped_or_nulled(
    spark, warehouse, tmp_path
):
    events = [make_event(), make_event(ts=to_epoch_ms("2025-01-06") * 1000)]
    write_extracts(tmp_path, events, [make_record()])
    assert reports.plays_total(spark, str(tmp_path)).first().plays == 2
    assert (
        reports.session_summary(spark, str(tmp_path)).select("events").first().events
        == 2
    )
    assert set(
        to_multiset(audits.check_not_null(spark, str(tmp_path)), "null_rows")
    ) == {(0,)}
    load(spark, warehouse, [*events, make_event(ts=2**62)])
    # The year 56985 fits in a timestamp but overflows the time dimension's smallint.
    for table, reject_count in ((SONGPLAYS, 1), (TIME, 2)):
        assert warehouse.read(table).count() == 3 - reject_count
        assert to_multiset(warehouse.rejects(table), "reject_reason") == {
            ("out_of_range",): reject_count
        }


def test_skip_rates_and_listening_time_match_hand_computed_values(spark, tmp_path):
    session_events = [
        make_event(ts=0),
        make_event(ts=0),
        make_event(ts=0, song="Dusk"),
        make_event(ts=99_999),
        make_event(ts=400_000),
    ]
    write_extracts(tmp_path, [*session_events, make_event(session_id=11)], [])
    assert set(to_multiset(reports.song_skip_rates(spark, str(tmp_path)))) == {
        ("Ava", "Dawn", 4, 2, 1, 0.5, 149.9995),
        ("Ava", "Dusk", 1, 1, 1, 1.0, 99.999),
    }
