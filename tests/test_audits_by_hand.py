"""Test royalty shares, column profiles and warehouse reconciliation against hand-computed results."""

from datetime import date, datetime

import pytest

from playmart.__main__ import EXIT_NOT_CONVERGED, main
from playmart.jobs import star_load
from playmart.quality.profile import profile_columns
from playmart.quality.reconcile import reconcile_warehouses
from playmart.reports.royalties import royalty_shares
from playmart.warehouse import MissingTableError, Warehouse
from tests.builders import (
    to_multiset,
    make_event,
    make_events_df,
    make_record,
    make_records_df,
)


def test_royalty_shares_count_duplicate_and_ambiguous_plays_once(spark):
    dawn_records = [
        make_record(),
        make_record(),
        make_record(song_id="S2"),
        make_record(artist_id="AR2"),
        make_record(artist_id="AR9", song_id=None),
    ]
    records_df = make_records_df(
        spark, [*dawn_records, make_record(title="Dusk", artist_id="AR2")]
    )
    repeat_listener_events = [
        make_event(user_id=2, song="Dusk", ts=ts) for ts in (1, 2, 3)
    ]
    ineligible_events = [
        make_event(ts=5, song="Unknown"),
        make_event(ts=6, level=None),
        make_event(ts=7, user_id=None),
    ]
    events_df = make_events_df(
        spark,
        [
            make_event(ts=0),
            make_event(ts=0, level="paid"),
            *repeat_listener_events,
            *ineligible_events,
            make_event(ts=-1, song="Dusk"),
        ],
    )
    assert set(to_multiset(royalty_shares(events_df, records_df))) == {
        (date(1970, 1, 1), "AR1", 0.5, 1, 0.125, 0.25),
        (date(1970, 1, 1), "AR2", 3.5, 2, 0.875, 0.75),
        (date(1969, 12, 1), "AR2", 1.0, 1, 1.0, 1.0),
    }


def test_profile_columns_compares_values_exactly(spark):
    nan, large_id = float("nan"), 2**60
    rows = [
        (large_id, -0.0, "", None),
        (large_id + 1, 0.0, "é", None),
        (large_id + 1, nan, "é", None),
        (None, nan, "", None),
    ]
    profile_df = profile_columns(
        spark.createDataFrame(rows, "id long, copies double, `a.b` string, gaps date"),
        "t",
    )
    assert {row.column_name: str(tuple(row)[2:]) for row in profile_df.collect()} == {
        "id": str((4, 1, 2, 2, *[float(large_id)] * 3, None, None, None, None)),
        "copies": str((4, 0, 2, 2, 0.0, nan, 0.0, None, None, None, None)),
        "a.b": str((4, 0, 2, 2, None, None, None, "", "é", "", 2)),
        "gaps": str((4, 4, 0, 0, *[None] * 7)),
    }


def test_reconcile_detects_duplicates_and_changed_values_but_ignores_play_ids(
    spark, warehouse, tmp_path
):
    newer_warehouse = Warehouse.temporary(spark)
    null_location_record = make_record(artist_location=None)
    with pytest.raises(MissingTableError):
        reconcile_warehouses(warehouse, newer_warehouse)
    records_df = make_records_df(
        spark,
        [
            null_location_record,
            null_location_record | {"song_id": "S2", "title": "Dusk"},
        ],
    )
    star_load.load_star_schema(
        warehouse,
        make_events_df(spark, [make_event(), make_event(session_id=11, location=None)]),
        records_df,
    )
    events = [
        make_event(session_id=11, location=None, last_name="Roe"),
        make_event(),
        make_event(),
        make_event(ts=0, song=None, user_id=2),
    ]
    star_load.load_star_schema(
        newer_warehouse,
        make_events_df(spark, events),
        make_records_df(spark, [null_location_record]),
    )

    cli_args = [
        warehouse.name,
        "--location",
        warehouse.location,
        "reconcile",
        newer_warehouse.name,
        "--newer-location",
    ]
    main([*cli_args, warehouse.location])
    with pytest.raises(SystemExit, match=str(EXIT_NOT_CONVERGED)):
        main(
            [
                *cli_args,
                newer_warehouse.location,
                "--output",
                str(tmp_path / "differences"),
            ]
        )
    assert set(to_multiset(spark.read.parquet(str(tmp_path / "differences")))) == {
        ("songplays", datetime(2025, 1, 6, 10), 1, 10, None, "changed", 1, 2, 1),
        ("users", None, 1, None, None, "changed", 1, 1, 0),
        ("users", None, 2, None, None, "added", 0, 1, 0),
        ("songs", None, None, None, "S2", "removed", 1, 0, 0),
        ("time", datetime(1970, 1, 1), None, None, None, "added", 0, 1, 0),
    }
