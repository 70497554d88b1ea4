"""Test that a retracted delivery is removed from streamed plays and all summaries, and is not re-ingested."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from playmart.commits import make_batch_load_id
from playmart.jobs import embargo, incremental, listening_sessions, summaries, upkeep
from playmart.reports.approximate import listeners_by_period
from playmart.schemas import SONGPLAYS, STAGING_EVENTS
from playmart.star import fact
from playmart.streaming import jobs
from playmart.streaming.runner import StreamOptions
from playmart.warehouse import MissingTableError, Warehouse
from tests.builders import (
    to_epoch_ms,
    to_multiset,
    make_event,
    make_events_df,
    make_record,
    make_records_df,
)
from tests.test_incremental import CrashingWarehouse, get_files_by_partition

FAULTY_DELIVERY_DATE = date(2025, 1, 9)
VALID_EVENTS = [make_event(), make_event(ts=to_epoch_ms("2025-01-02 10:00"))]
# A duplicate of a valid event, a different user on the same day, and an event on a day with no other events.
WITHDRAWN_EVENTS = [
    make_event(log_date=FAULTY_DELIVERY_DATE, **overrides)
    for overrides in ({}, {"user_id": 2}, {"ts": to_epoch_ms("2025-01-09 10:00")})
]


def write_summaries(warehouse, events):
    plays_df = fact.plays(
        make_events_df(warehouse.spark, events),
        make_records_df(warehouse.spark, [make_record()]),
    )
    summaries.refresh_daily_plays(warehouse, plays_df, "all")
    summaries.refresh_hourly_plays(warehouse, plays_df, "all")
    summaries.refresh_trending_artists(warehouse, plays_df, "all")
    summaries.add_listener_sketches(warehouse, plays_df, "all")


def read_summaries(warehouse):
    tables = (
        summaries.DAILY_PLAYS,
        summaries.HOURLY_PLAYS,
        summaries.TRENDING_ARTISTS,
        summaries.HOURLY_SONG_PLAYS,
    )
    estimates_df = listeners_by_period(
        warehouse.read(summaries.DAILY_LISTENER_SKETCHES)
    )
    return [
        to_multiset(estimates_df),
        *[to_multiset(warehouse.read(table), *table.columns) for table in tables],
    ]


def test_summaries_match_full_rebuild_despite_crash_after_every_commit(
    spark, warehouse
):
    rebuilt_warehouse = Warehouse.temporary(spark)
    write_summaries(rebuilt_warehouse, VALID_EVENTS)
    write_summaries(warehouse, VALID_EVENTS + WITHDRAWN_EVENTS)
    unaffected_files = get_files_by_partition(warehouse.read(summaries.DAILY_PLAYS))[
        "play_date=2025-01-02"
    ]
    crashing_warehouse = CrashingWarehouse(warehouse)
    while len(crashing_warehouse.crashed_after) < 7:
        with pytest.raises(InterruptedError):
            upkeep.withdraw_deliveries(
                crashing_warehouse, FAULTY_DELIVERY_DATE, FAULTY_DELIVERY_DATE
            )
    assert (
        upkeep.withdraw_deliveries(
            crashing_warehouse, FAULTY_DELIVERY_DATE, FAULTY_DELIVERY_DATE
        )
        == []
    )
    assert read_summaries(warehouse) == read_summaries(rebuilt_warehouse)
    assert (
        get_files_by_partition(warehouse.read(summaries.DAILY_PLAYS))[
            "play_date=2025-01-02"
        ]
        == unaffected_files
    )


def test_retracted_delivery_is_not_reingested_from_replayed_batch_or_unprocessed_files(
    spark, warehouse, tmp_path
):
    def write_events_and_run_stream(target_warehouse, events):
        events_df = make_events_df(spark, events).coalesce(1)
        events_df.write.mode("append").parquet(str(tmp_path / "events"))
        stream_df = spark.readStream.schema(events_df.schema).parquet(
            str(tmp_path / "events")
        )
        options = StreamOptions(str(tmp_path / "progress"))
        jobs.songplays(
            target_warehouse,
            stream_df,
            options,
            make_records_df(spark, [make_record()]),
            summarised=True,
        ).awaitTermination()

    def get_distinct_play_totals():
        tables = summaries.DAILY_PLAYS, summaries.HOURLY_PLAYS
        totals = [
            warehouse.read(table).groupBy().sum("plays").first()[0] for table in tables
        ]
        return {warehouse.read(SONGPLAYS).count(), *totals}

    with pytest.raises(StreamingQueryException):
        write_events_and_run_stream(
            CrashingWarehouse(warehouse), VALID_EVENTS + WITHDRAWN_EVENTS
        )
    expected_plays = to_multiset(
        warehouse.read(SONGPLAYS).filter(
            ~embargo.is_delivered_between(FAULTY_DELIVERY_DATE, FAULTY_DELIVERY_DATE)
        )
    )
    upkeep.withdraw_deliveries(warehouse, FAULTY_DELIVERY_DATE, FAULTY_DELIVERY_DATE)
    write_events_and_run_stream(warehouse, WITHDRAWN_EVENTS)
    assert to_multiset(
        warehouse.read(SONGPLAYS)
    ) == expected_plays and get_distinct_play_totals() == {2}
    embargo.unblock_deliveries(warehouse, FAULTY_DELIVERY_DATE, FAULTY_DELIVERY_DATE)
    write_events_and_run_stream(warehouse, WITHDRAWN_EVENTS[:1])
    assert get_distinct_play_totals() == {3} and len(warehouse.loads(SONGPLAYS)) == 1


def test_unblocking_subrange_keeps_other_dates_blocked(warehouse):
    embargo.block_deliveries(warehouse, date(2025, 1, 1), date(2025, 1, 9))
    embargo.unblock_deliveries(warehouse, date(2025, 1, 3), date(2025, 1, 8))
    assert embargo.get_retracted_ranges(warehouse) == {
        (date(2025, 1, 1), date(2025, 1, 2)),
        (FAULTY_DELIVERY_DATE, FAULTY_DELIVERY_DATE),
    }
    embargo.unblock_deliveries(warehouse, date.min, date.max)
    assert embargo.get_retracted_ranges(warehouse) == set()


def test_retraction_reports_tables_that_cannot_be_corrected(spark, warehouse):
    with pytest.raises(MissingTableError):
        upkeep.withdraw_deliveries(
            warehouse, FAULTY_DELIVERY_DATE, FAULTY_DELIVERY_DATE
        )
    incremental.upsert_users(
        warehouse,
        make_events_df(spark, WITHDRAWN_EVENTS),
        make_batch_load_id("stream", 0),
    )
    listening_sessions.merge_sessions(
        warehouse, make_events_df(spark, WITHDRAWN_EVENTS), "first"
    )
    assert upkeep.withdraw_deliveries(
        warehouse, FAULTY_DELIVERY_DATE, FAULTY_DELIVERY_DATE
    ) == ["users", "listening_sessions"]
    warehouse.create(STAGING_EVENTS)
    assert upkeep.withdraw_deliveries(
        warehouse, FAULTY_DELIVERY_DATE, FAULTY_DELIVERY_DATE
    ) == ["users", "listening_sessions"]
