"""Tests that the models beat simple baselines on held-out data and handle very small inputs."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.functions.calendar import MS_PER_DAY, date_to_epoch_ms, start_of_day
from playmart.mining import forecast, propensity
from playmart.mining.segments import DAY_PARTS
from playmart.plans import inputs, mining
from tests.builders import to_epoch_ms, make_event, make_events_df, make_record
from tests.odd_extracts import write_extracts, write_edge_case_extracts

CUTOFF = mining.MODEL_CUTOFF


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


def compute_roc_auc(predictions, label_col):
    positive_scores, negative_scores = (
        np.array([row.score for row in predictions if row[label_col] is label])
        for label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


@pytest.mark.parametrize(
    "plan, outcome, least",
    [
        (mining.predict_churn, "churned", 0.68),
        (mining.predict_upgrade, "upgraded", 0.56),
    ],
)
def test_propensity_scores_meet_minimum_auc_after_cutoff(
    spark, data_dir, plan, outcome, least
):
    predictions = plan(spark, data_dir).collect()
    assert all(0 <= row.score <= 1 for row in predictions)
    assert compute_roc_auc(predictions, outcome) >= least


@pytest.mark.parametrize(
    "predict", [propensity.predict_churn, propensity.predict_upgrade]
)
def test_events_on_or_after_cutoff_do_not_leak_into_scores(spark, predict):
    rng = random.Random(8)
    events = [
        make_event(
            user_id=user,
            ts=date_to_epoch_ms(CUTOFF) + day * MS_PER_DAY,
            level=rng.choice(["free"] * 5 + ["paid"]),
        )
        for user in range(150)
        for day in rng.sample(range(-70, 28), rng.randrange(1, 12))
    ]
    events_df = make_events_df(spark, events)
    scores, pre_cutoff_scores = (
        dict(predict(input_df, CUTOFF).select("user_id", "score").collect())
        for input_df in (
            events_df,
            events_df.where(F.col("ts") < date_to_epoch_ms(CUTOFF)),
        )
    )
    assert len(set(scores.values())) > 10
    assert scores == pytest.approx(pre_cutoff_scores)


def test_scoring_eligibility_and_outcome_labels(spark):
    def make_user_event(user_id, offset_days, level="free", offset_ms=0):
        return make_event(
            user_id=user_id,
            ts=date_to_epoch_ms(CUTOFF + timedelta(offset_days)) + offset_ms,
            level=level,
        )

    events_df = make_events_df(
        spark,
        [
            *[make_user_event(1, -28), make_user_event(1, 28, "paid")],
            *[make_user_event(2, -28, offset_ms=-1), make_user_event(2, 0)],
            *[
                make_user_event(3, -40),
                make_user_event(3, -1, None),
                make_user_event(3, 28, "paid", -1),
            ],
            *[
                make_user_event(4, -2),
                make_user_event(4, -2, "paid"),
                make_user_event(4, 0),
            ],
            *[make_user_event(None, -1), make_event(user_id=5, ts=None)],
        ],
    )
    churn_df = propensity.predict_churn(events_df, CUTOFF)
    upgrade_df = propensity.predict_upgrade(events_df, CUTOFF)
    assert {row.user_id: row.churned for row in churn_df.collect()} == {
        1: True,
        3: False,
        4: False,
    }
    assert {row.user_id: row.upgraded for row in upgrade_df.collect()} == {
        1: False,
        3: True,
    }


def group_artists_by_user(plays_df):
    artists_by_user = defaultdict(set)
    for user, artist in (
        plays_df.select("sp_user_id", "sp_artist_id").distinct().collect()
    ):
        artists_by_user[user].add(artist)
    return artists_by_user


def get_validated_recommendations(spark, data_dir):
    """Check invariants, then return each user's recommendations and artists played before and after the cutoff."""
    plays_df = inputs.plays(spark, data_dir)
    is_before_cutoff = F.col("sp_start_time") < start_of_day(CUTOFF)
    train_artists = group_artists_by_user(plays_df.where(is_before_cutoff))
    test_artists = group_artists_by_user(plays_df.where(~is_before_cutoff))
    known_artists = set().union(*train_artists.values())
    recommendations = defaultdict(list)
    for row in mining.recommend_artists(spark, data_dir).orderBy("position").collect():
        recommendations[row.user_id].append(row)
    assert set(recommendations) <= set(train_artists)
    for user, played_artists in train_artists.items():
        rows = recommendations[user]
        assert [row.position for row in rows] == list(
            range(1, min(10, len(known_artists - played_artists)) + 1)
        )
        assert len(
            {row.artist_id for row in rows} & (known_artists - played_artists)
        ) == len(rows)
        assert all(
            math.isfinite(a.score) and a.score >= b.score
            for a, b in zip(rows, rows[1:])
        )
    return (
        {
            user: {row.artist_id for row in rows}
            for user, rows in recommendations.items()
        },
        train_artists,
        test_artists,
    )


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    recommendations, train_artists, test_artists = get_validated_recommendations(
        spark, data_dir
    )
    listener_counts = Counter(
        artist for played_artists in train_artists.values() for artist in played_artists
    )
    artists_by_popularity = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    baseline = {
        user: [
            artist for artist in artists_by_popularity if artist not in played_artists
        ][:10]
        for user, played_artists in train_artists.items()
    }

    def count_hits(recommended_by_user):
        return sum(
            len(test_artists[user].intersection(artists))
            for user, artists in recommended_by_user.items()
        )

    assert count_hits(recommendations) >= 1.2 * count_hits(baseline) > 0


def test_returns_fewer_recommendations_when_few_unplayed_artists_remain(
    spark, tmp_path
):
    write_edge_case_extracts(tmp_path)
    recommendations, _, _ = get_validated_recommendations(spark, str(tmp_path))
    assert any(len(artists) < 10 for artists in recommendations.values())


def test_segments_are_compact_and_non_empty(spark, data_dir):
    users_pdf = mining.segment_listeners(spark, data_dir).toPandas()
    shares = users_pdf[list(DAY_PARTS)].to_numpy()
    segment_ids = users_pdf["segment"].to_numpy()
    centroids = np.array(
        [shares[segment_ids == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(shares.sum(axis=1), 1)
    assert (squared_distances.argmin(axis=1) == segment_ids).mean() >= 0.95
    assert ((shares - centroids[segment_ids]) ** 2).sum() <= (
        (shares - shares.mean(axis=0)) ** 2
    ).sum() / 2


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    week_pdf, last_week_pdf = (
        mining.forecast_hourly_plays(spark, data_dir, start_date)
        .orderBy("hour_start")
        .toPandas()
        for start_date in (mining.FORECAST_START, mining.FORECAST_START - timedelta(7))
    )
    assert (week_pdf.forecast >= 0).all()
    assert (week_pdf.forecast - week_pdf.actual_plays).abs().mean() < (
        last_week_pdf.actual_plays - week_pdf.actual_plays
    ).abs().mean()


def test_forecast_trains_only_on_plays_before_start_date(spark, tmp_path):
    write_extracts(
        tmp_path,
        [
            make_event(ts=to_epoch_ms("2025-03-10")),
            make_event(ts=to_epoch_ms("2025-03-16 23:59:59.9")),
        ],
        [make_record()],
    )
    hourly_rows = (
        mining.forecast_hourly_plays(spark, str(tmp_path), date(2025, 3, 10))
        .orderBy("hour_start")
        .collect()
    )
    assert [(row.actual_plays, row.forecast) for row in hourly_rows] == [(1, 0)] + [
        (0, 0)
    ] * 166 + [(1, 0)]


def test_old_plays_still_affect_forecast(spark, tmp_path):
    write_extracts(
        tmp_path,
        [
            make_event(ts=to_epoch_ms("2024-06-03 10:00") + week * 7 * MS_PER_DAY)
            for week in range(8)
        ],
        [make_record()],
    )
    hourly_rows = (
        mining.forecast_hourly_plays(spark, str(tmp_path), date(2025, 3, 10))
        .orderBy("hour_start")
        .collect()
    )
    assert hourly_rows[10].forecast == pytest.approx(1)


def test_forecast_repeats_constant_weekly_pattern():
    weekly_pattern = np.random.default_rng(0).integers(0, 50, 168).astype(float)
    assert forecast.forecast_next_week(
        np.tile(weekly_pattern, (6, 1))
    ) == pytest.approx(weekly_pattern)


@pytest.mark.parametrize(
    "events", [[], [make_event(ts=to_epoch_ms("2025-02-01"))]], ids=["none", "one"]
)
def test_models_handle_empty_or_single_event_history(spark, tmp_path, events):
    write_extracts(tmp_path, events, [make_record()])
    for plan in (
        mining.predict_churn,
        mining.predict_upgrade,
        mining.segment_listeners,
        mining.artist_communities,
        mining.artist_flow_rank,
    ):
        assert len(plan(spark, str(tmp_path)).collect()) == len(events), plan.__name__
    assert mining.recommend_artists(spark, str(tmp_path)).collect() == []
