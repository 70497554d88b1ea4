"""Tests that listening profiles compute each distinct count separately, which limits shuffle size."""

from datetime import datetime

from playmart.reports.audience import user_listening_profile
from tests.builders import to_multiset
from tests.metering import metered


def test_no_profile_stage_shuffles_more_rows_than_the_input(spark):
    plays_df = spark.range(0, 2000, numPartitions=2).selectExpr(
        "7L AS sp_user_id",
        "concat('song ', id) AS sp_song_id",
        "concat('artist ', id % 1500) AS sp_artist_id",
        "id DIV 2 AS sp_session_id",
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, CAST(id AS INT)) AS sp_start_time",
        "IF(id < 300, 'paid', 'free') AS sp_level",
        "10 AS seconds",
    )
    with metered(spark) as stages:
        profile = to_multiset(user_listening_profile(plays_df))
    time_range = datetime(2025, 1, 1), datetime(2025, 3, 25, 7)
    assert profile == {
        (7, 2000, 300, 2000, 1500, 1000, 84, 20_000, *time_range, "artist 0"): 1
    }
    assert max(stage.shuffled_rows for stage in stages) <= 2000
