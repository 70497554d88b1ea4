"""Test the funnel report and its underlying operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import median_low

import pytest

from playmart.functions.calendar import MS_PER_DAY
from playmart.operators.as_of import join_as_of_forward
from playmart.operators.medians import compute_lower_medians
from playmart.reports.funnel import UPGRADE_PAGES, weekly_funnel
from tests.builders import to_multiset, make_event, make_events_df, frame


@pytest.mark.parametrize("block_bits", [0, 3, 22])
def test_forward_as_of_join_matches_strictly_later_row_across_blocks(spark, block_bits):
    rng = random.Random(1)
    left_rows = [(rng.randrange(4), rng.randrange(-60, 60)) for _ in range(300)]
    right_rows = [
        (rng.randrange(1, 5), rng.randrange(-60, 60), rng.randrange(9))
        for _ in range(60)
    ]
    joined_df = join_as_of_forward(
        frame(spark, "key at", left_rows),
        frame(spark, "key at tag", right_rows),
        "key",
        "at",
        "next",
        block_bits,
    )
    assert to_multiset(joined_df) == Counter(
        (
            key,
            ts,
            min(
                (
                    right[1:]
                    for right in right_rows
                    if right[0] == key and right[1] > ts
                ),
                default=None,
            ),
        )
        for key, ts in left_rows
    )


def test_lower_medians_are_exact_regardless_of_bin_boundaries(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.choice([4, rng.randrange(-40, 40)]) for _ in range(size)]
        for size in range(1, 60)
    }
    df = frame(
        spark,
        "key value",
        [(key, value) for key, values in groups.items() for value in values],
    )
    expected = {(key, key, median_low(values)): 1 for key, values in groups.items()}
    assert (
        to_multiset(compute_lower_medians(df, ["key"], "value", bin_bits=2)) == expected
    )


def test_weekly_funnel_matches_brute_force(spark):
    rng = random.Random(3)
    # Day boundaries around the epoch, +/- 1 ms, cover ties, week boundaries and the exact conversion window limit.
    timestamps = [
        day * MS_PER_DAY + offset for day in range(-9, 12) for offset in (-1, 0, 1)
    ]
    visits = [
        (rng.randrange(25), rng.choice(UPGRADE_PAGES), rng.choice(timestamps))
        for _ in range(500)
    ]
    durations = defaultdict(lambda: defaultdict(list))
    paths = {
        (user_id, ts, ts) for user_id, page, ts in visits if page == UPGRADE_PAGES[0]
    }
    for step_no, next_page in enumerate([*UPGRADE_PAGES[1:], None], 1):
        for user_id, first_ts, last_ts in paths:
            day = date(1970, 1, 1) + timedelta(first_ts // MS_PER_DAY)
            durations[day - timedelta(day.weekday()), step_no][user_id].append(
                last_ts - first_ts
            )
        paths = {
            (user_id, first_ts, ts)
            for user_id, first_ts, last_ts in paths
            for visitor_id, page, ts in visits
            if (visitor_id, page) == (user_id, next_page)
            and last_ts < ts <= first_ts + 7 * MS_PER_DAY
        }
    expected = set()
    for week in {week for week, _ in durations}:
        for step_no, page in enumerate(UPGRADE_PAGES, 1):
            min_durations = list(map(min, durations[week, step_no].values()))
            median = median_low(min_durations) if min_durations else None
            expected.add(
                (
                    week,
                    step_no,
                    page,
                    len(min_durations),
                    len(min_durations) / len(durations[week, 1]),
                    median,
                )
            )

    invalid_visits = [
        (None, "Play", 0),
        (1, "Play", None),
        (1, None, 0),
        (99, "play", 0),
    ]
    events_df = make_events_df(
        spark,
        [
            make_event(user_id=user_id, page=page, ts=ts)
            for user_id, page, ts in visits * 2 + invalid_visits
        ],
    )
    assert to_multiset(weekly_funnel(events_df)) == Counter(expected)
    assert any(row[1] == 4 and row[3] > 2 for row in expected)
