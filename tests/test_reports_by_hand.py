"""Tests for reports on a four-play dataset, checked against hand-computed results."""

from datetime import date, datetime

import pytest

from playmart.plans import reports
from tests.builders import to_epoch_ms, to_multiset, make_event, make_record
from tests.odd_extracts import write_extracts

MONDAY = date(2025, 1, 6)
NEXT_MONDAY = date(2025, 1, 13)
FIRST, SECOND, THIRD = (datetime(2025, 1, 6, 10, minute) for minute in range(3))
LAST_PLAY_TIME = datetime(2025, 1, 13, 9)

EXPECTED_REPORT_ROWS = {
    reports.weekly_song_chart: [
        (MONDAY, 1, "S1", 2, 2, None),
        (MONDAY, 2, "S2", 1, 1, None),
        (NEXT_MONDAY, 1, "S2", 1, 1, 2),
    ],
    reports.song_transitions: [("Ava", "Dawn", 1, "Ava", "Dusk", 1, 1.0)],
    reports.active_users_rolling: [
        (MONDAY, 2, 2, 2, 2),
        *[(date(2025, 1, day), 0, 2, 2, 0) for day in range(7, 13)],
        (NEXT_MONDAY, 1, 1, 2, 0),
    ],
    reports.peak_concurrent_streams: [
        (MONDAY, 3, THIRD),
        (NEXT_MONDAY, 1, LAST_PLAY_TIME),
    ],
    reports.session_summary: [
        (1, 10, FIRST, SECOND, 60_000, 2, 2, "free", "paid"),
        (2, 20, THIRD, THIRD, 0, 1, 1, "free", "free"),
        (1, 11, LAST_PLAY_TIME, LAST_PLAY_TIME, 0, 1, 1, "paid", "paid"),
    ],
    reports.level_changes_daily: [(MONDAY, 1, 0, 1, 1)],
    reports.cohort_retention: [(MONDAY, 0, 2, 2, 1.0), (MONDAY, 1, 2, 1, 0.5)],
    reports.song_peak_time: [("Dawn", 2, 10, 2, 1, 2), ("Dusk", 2, 9, 1, 1, 2)],
    reports.user_listening_profile: [
        (1, 3, 2, 2, 1, 2, 2, 600, FIRST, LAST_PLAY_TIME, "AR1"),
        (2, 1, 0, 1, 1, 1, 1, 200, THIRD, THIRD, "AR1"),
    ],
    reports.approx_unique_songs_per_hour: [(FIRST, 3, 2, 1), (LAST_PLAY_TIME, 1, 1, 1)],
    reports.approx_listeners_by_period: [
        *[
            (grain, *counts)
            for grain in ("day", "week")
            for counts in ((MONDAY, 3, 2), (NEXT_MONDAY, 1, 1))
        ],
        ("month", date(2025, 1, 1), 4, 2),
        ("all", MONDAY, 4, 2),
    ],
    reports.approx_session_quantiles: [
        (MONDAY, 2, 0, 60_000, 60_000),
        (NEXT_MONDAY, 1, 0, 0, 0),
    ],
    reports.approx_heavy_songs: [("S1", 2, 4), ("S2", 2, 4)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    extracts_dir = tmp_path_factory.mktemp("four_plays")
    events = [
        make_event(ts=to_epoch_ms(str(FIRST))),
        make_event(ts=to_epoch_ms(str(SECOND)), song="Dusk", level="paid"),
        make_event(ts=to_epoch_ms(str(THIRD)), user_id=2, session_id=20),
        make_event(
            ts=to_epoch_ms(str(LAST_PLAY_TIME)),
            session_id=11,
            song="Dusk",
            level="paid",
        ),
    ]
    write_extracts(
        extracts_dir, events, [make_record(), make_record(song_id="S2", title="Dusk")]
    )
    return str(extracts_dir)


@pytest.mark.parametrize(
    "report", EXPECTED_REPORT_ROWS, ids=lambda report: report.__name__
)
def test_report_matches_hand_computed_rows(spark, data_dir, report):
    assert to_multiset(report(spark, data_dir)) == dict.fromkeys(
        EXPECTED_REPORT_ROWS[report], 1
    )
