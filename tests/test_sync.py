"""Test incremental sync of a log directory into staging. The malformed lines are synthetic test data."""

import os
from datetime import date

import pytest

from playmart.jobs import staging, sync, upkeep
from playmart.schemas import STAGING_EVENTS
from playmart.sources.files import read_lines
from playmart.warehouse import Warehouse
from tests.builders import LOG_PATHS, to_multiset, make_log_line, write_file


def write_log_file(path, *user_ids):
    """Write a log file with one line per user ID, using a malformed line for each None."""
    write_file(
        path,
        "".join(
            f"{make_log_line(user_id=user_id) if user_id else '{cut'}\n"
            for user_id in user_ids
        ),
    )


def run_sync(warehouse, log_dir):
    return dict(sync.sync_logs(warehouse, str(log_dir), LOG_PATHS).collect())


def read_staged_events(warehouse):
    return sorted(
        to_multiset(
            warehouse.read(STAGING_EVENTS), "file_path", "line_no", "user_id"
        ).elements()
    )


def test_sync_reloads_changed_files_and_skips_unchanged_files(
    warehouse, tmp_path, mount
):
    for file_name, user_ids in {
        "a/same.json": [1],
        "_again.json": [2, None, 2],
        "filled.json": [],
        "emptied": [3],
    }.items():
        write_log_file(tmp_path / file_name, *user_ids)
    log_dir = mount(tmp_path)
    assert set(run_sync(warehouse, log_dir).values()) == {"new"}

    for file_name, user_ids in {
        "_again.json": [4],
        "filled.json": [5],
        "emptied": [],
        ".b/new é+.json": [None, 6],
    }.items():
        write_log_file(tmp_path / file_name, *user_ids)
    # Change the contents but preserve the size and mtime, so any reread would show up in the staged rows.
    mtime_ns = (tmp_path / "a/same.json").stat().st_mtime_ns
    write_log_file(tmp_path / "a/same.json", 9)
    os.utime(tmp_path / "a/same.json", ns=(mtime_ns, mtime_ns))
    changed_statuses = dict.fromkeys(
        ["_again.json", "filled.json", "emptied"], "changed"
    )
    assert run_sync(warehouse, log_dir) == changed_statuses | {
        "a/same.json": "unchanged",
        ".b/new é+.json": "new",
    }
    expected_rows = [
        (".b/new é+.json", 2, 6),
        ("_again.json", 1, 4),
        ("a/same.json", 1, 1),
        ("filled.json", 1, 5),
    ]
    assert read_staged_events(warehouse) == expected_rows
    assert to_multiset(
        warehouse.rejects(STAGING_EVENTS), "file_path", "reject_reason"
    ) == {(".b/new é+.json", "malformed"): 1}

    files_before = set(warehouse.read(STAGING_EVENTS).inputFiles())
    assert set(run_sync(warehouse, log_dir).values()) == {"unchanged"}
    assert (
        set(warehouse.read(STAGING_EVENTS).inputFiles()) == files_before
        and len(warehouse.loads(STAGING_EVENTS)) == 1
    )


@pytest.mark.parametrize("last_step", ["remove_rows", "append"])
def test_interrupted_sync_recovers_without_data_loss_or_duplicates(
    warehouse, tmp_path, last_step
):
    def run_step_and_crash(*args):
        getattr(warehouse, last_step)(*args)
        raise InterruptedError

    crashing_warehouse = Warehouse(warehouse.spark, warehouse.name, warehouse.location)
    setattr(crashing_warehouse, last_step, run_step_and_crash)
    for file_name, user_ids in (("b.json", [1]), ("c.json", [2, 2])):
        write_log_file(tmp_path / "a.json", *user_ids)
        write_log_file(tmp_path / file_name, 3)
        with pytest.raises(InterruptedError):
            run_sync(crashing_warehouse, tmp_path)
        assert run_sync(warehouse, tmp_path)[file_name] == "new"
    assert read_staged_events(warehouse) == [
        ("a.json", 1, 2),
        ("a.json", 2, 2),
        ("b.json", 1, 3),
        ("c.json", 1, 3),
    ]


def test_empty_directory_creates_empty_table(warehouse, tmp_path):
    assert run_sync(warehouse, tmp_path) == {} and warehouse.exists(STAGING_EVENTS)


def test_sync_after_compaction_rewrites_only_affected_date_partition(
    warehouse, tmp_path
):
    for file_name, user_ids in {
        "2025-01-06-a.json": [1],
        "2025-01-07-a.json": [2, None],
        "2025-01-07-b.json": [3],
    }.items():
        write_log_file(tmp_path / file_name, *user_ids)
    run_sync(warehouse, tmp_path)
    upkeep.compact_staged_events(warehouse)
    unaffected_files = to_multiset(
        warehouse.files(STAGING_EVENTS).filter("user_id = 1"), "folder", "file"
    )

    write_log_file(tmp_path / "2025-01-07-a.json", 4)
    run_sync(warehouse, tmp_path)
    upkeep.compact_staged_events(warehouse)
    assert [user_id for _, _, user_id in read_staged_events(warehouse)] == [
        1,
        4,
        3,
    ] and warehouse.rejects(STAGING_EVENTS).isEmpty()
    files_after = to_multiset(warehouse.files(STAGING_EVENTS), "folder", "file")
    assert unaffected_files <= files_after and sorted(
        partition for partition, _ in files_after
    ) == ["2025-01-06", "2025-01-07"]
