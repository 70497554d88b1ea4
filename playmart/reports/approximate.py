"""Approximate reports built on sketches, whose size is bounded regardless of catalogue or audience size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import epoch_ms_to_date, hour_start, week_start
from playmart.reports.sessions import SESSION_KEYS, filter_session_events
from playmart.star.fact import get_delivery_columns

# 2^14 registers: a standard error of 0.8% in at most 8 KiB.
_HLL_BITS = 14
_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# Each task produces one frequency sketch. They are merged in this many groups before the final merge.
_MERGE_GROUPS = 256


def unique_songs_per_hour(plays: DataFrame) -> DataFrame:
    """Return the exact play count and approximate distinct song and artist counts for each clock hour."""
    return plays.groupBy(hour_start(F.col("sp_start_time")).alias("hour_start")).agg(
        F.count("*").alias("plays"),
        F.hll_sketch_estimate(_build_hll_sketch("sp_song_id")).alias("unique_songs"),
        F.hll_sketch_estimate(_build_hll_sketch("sp_artist_id")).alias(
            "unique_artists"
        ),
    )


def daily_listener_sketches(plays: DataFrame) -> DataFrame:
    """Return the play count and an HLL sketch of listeners per date, and per delivery if those columns are present."""
    return plays.groupBy(
        F.col("sp_start_time").cast("date").alias("play_date"),
        *get_delivery_columns(plays)
    ).agg(
        F.count("*").alias("plays"),
        _build_hll_sketch("sp_user_id").alias("listener_sketch"),
    )


def listeners_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up the daily sketches into play counts and approximate listener counts per day, week, month and overall."""
    day = F.col("play_date")
    starts = {
        "day": day,
        "week": week_start(day),
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = F.array(
        *[
            F.struct(F.lit(grain).alias("grain"), start.alias("start"))
            for grain, start in starts.items()
        ]
    )
    return (
        sketches.select("*", F.inline(periods))
        .groupBy("grain", "start")
        .agg(
            F.coalesce("start", F.min(day)).alias("period_start"),
            F.sum("plays").alias("plays"),
            F.hll_sketch_estimate(F.hll_union_agg("listener_sketch")).alias(
                "listeners"
            ),
        )
        .drop("start")
    )


def session_quantiles(events: DataFrame) -> DataFrame:
    """Return the session count and approximate session duration quantiles, by session start week."""
    sessions = (
        filter_session_events(events)
        .groupBy(*SESSION_KEYS)
        .agg(F.min("ts").alias("started"), (F.max("ts") - F.min("ts")).alias("length"))
    )
    quantiles = F.percentile_approx(
        "length", list(_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return sessions.groupBy(
        week_start(epoch_ms_to_date(F.col("started"))).alias("week_start")
    ).agg(
        F.count("*").alias("sessions"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)]
    )


def find_heavy_hitter_songs(plays: DataFrame, one_in: int = 500) -> DataFrame:
    """Return the songs that account for more than ``1 / one_in`` of all plays, with approximate counts.

    Songs below half that threshold are never returned. A sketch that tracks m songs over n plays overestimates
    by less than 3.5 n / m; here that is under a fifth of the threshold, and the cutoff is 75% of the threshold.
    """
    max_items_tracked = F.lit(20 * one_in)
    partial_sketches = plays.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("sp_song_id"), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("plays"),
    )
    # Group by a constant so that empty input returns no rows; an ungrouped merge would fail.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("plays").alias("total_plays"),
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * one_in)
    )
    return (
        merged_sketch.select(F.inline(frequent_items), "total_plays")
        .filter(F.col("count") > F.col("total_plays") * (0.75 / one_in))
        .select(
            F.col("item").alias("song_id"), F.col("count").alias("plays"), "total_plays"
        )
    )


def _build_hll_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of ``column``. Values are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64(column), _HLL_BITS)
