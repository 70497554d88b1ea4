"""Test that sketch-based estimates stay within their documented error bounds."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from playmart.jobs import summaries
from playmart.plans import reports
from playmart.reports import approximate
from tests.builders import to_epoch_ms, make_event, make_events_df, frame
from tests.odd_extracts import write_extracts


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(5, 0.05 * exact)


@pytest.fixture(scope="module")
def rows():
    """Return plays that span a month boundary, heavily skewed by song: a third share one hot key, the empty ID."""
    rng = random.Random(6)
    start = datetime(2025, 1, 30)

    def sample_song_id():
        return rng.choice(
            ["", f"S{int(rng.paretovariate(0.5))}", f"S{rng.randrange(10**6)}"]
        )

    return [
        (
            start + timedelta(hours=rng.randrange(0, 150, 25)),
            rng.randrange(30_000),
            song_id,
            song_id[:4],
        )
        for song_id in (sample_song_id() for _ in range(90_000))
    ]


@pytest.fixture(scope="module")
def plays(spark, rows):
    raw_df = frame(
        spark,
        "time sp_user_id sp_song_id sp_artist_id",
        [(str(row[0]), *row[1:]) for row in rows],
    )
    return raw_df.selectExpr(
        "CAST(time AS timestamp_ntz) AS sp_start_time", *raw_df.columns[1:]
    ).repartition(9)


def test_hourly_distinct_song_and_artist_counts_are_within_tolerance(plays, rows):
    estimates = approximate.unique_songs_per_hour(plays).collect()
    assert {row.hour_start: row.plays for row in estimates} == Counter(
        row[0] for row in rows
    )
    for estimate in estimates:
        hour_rows = [row for row in rows if row[0] == estimate.hour_start]
        assert is_within_tolerance(
            estimate.unique_songs, len({row[2] for row in hour_rows})
        )
        assert is_within_tolerance(
            estimate.unique_artists, len({row[3] for row in hour_rows})
        )


def test_listeners_by_period_merges_sketches_from_two_loads(warehouse, plays, rows):
    for load_id, condition in (
        ("hit", "sp_song_id = ''"),
        ("rest", "sp_song_id <> ''"),
    ):
        summaries.add_listener_sketches(warehouse, plays.filter(condition), load_id)
    listeners = defaultdict(list)
    for start_time, user_id, *_ in rows:
        day = start_time.date()
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for period in [*period_starts.items(), ("all", date(2025, 1, 30))]:
            listeners[period].append(user_id)

    estimates = approximate.listeners_by_period(
        warehouse.read(summaries.DAILY_LISTENER_SKETCHES)
    ).collect()
    assert {(row.grain, row.period_start): row.plays for row in estimates} == {
        k: len(v) for k, v in listeners.items()
    }
    assert all(
        is_within_tolerance(
            row.listeners, len(set(listeners[row.grain, row.period_start]))
        )
        for row in estimates
    )


def test_heavy_hitter_songs_are_within_error_bounds(plays, rows):
    play_counts = Counter(row[2] for row in rows)
    total_plays = len(rows)
    heavy_hitters = approximate.find_heavy_hitter_songs(plays).collect()
    assert {
        song_id for song_id, count in play_counts.items() if count > total_plays / 500
    } <= {row.song_id for row in heavy_hitters}
    for row in heavy_hitters:
        assert play_counts[row.song_id] >= total_plays / 1000
        assert abs(row.plays - play_counts[row.song_id]) <= total_plays / 1000
        assert row.total_plays == total_plays


def test_session_quantiles_are_within_rank_error_bound(spark):
    rng = random.Random(7)
    durations = sorted(int(rng.expovariate(1e-6)) for _ in range(6000))
    start = to_epoch_ms("2025-01-12 23:59")
    events = [
        make_event(session_id=session_id, ts=start + offset)
        for session_id, duration in enumerate(durations)
        for offset in (0, duration)
    ]
    events += [
        make_event(user_id=2, ts=to_epoch_ms("2025-01-13")),
        make_event(user_id=None),
        make_event(session_id=None),
        make_event(ts=None),
    ]
    rows_by_week = {
        row.week_start: row
        for row in approximate.session_quantiles(
            make_events_df(spark, events)
        ).collect()
    }

    assert rows_by_week.pop(date(2025, 1, 13))[1:] == (1, 0, 0, 0)
    [(_, session_count, *quantiles)] = rows_by_week.values()
    assert session_count == len(durations)
    for probability, duration in zip((0.5, 0.9, 0.99), quantiles):
        assert (
            abs(durations.index(duration) + 1 - probability * session_count)
            <= session_count / 200 + 1
        )


def test_empty_input_returns_no_estimates(spark, tmp_path):
    write_extracts(tmp_path)
    for build_report in (
        reports.approx_unique_songs_per_hour,
        reports.approx_listeners_by_period,
        reports.approx_session_quantiles,
        reports.approx_heavy_songs,
    ):
        assert build_report(spark, str(tmp_path)).collect() == []
