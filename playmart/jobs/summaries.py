"""Incrementally maintained play summaries that stay exact with late-arriving events.

Each summary is backed by a table of partial aggregates, partitioned by day. A load is merged into the partials of the
days it affects, and the summary is recomputed for those days. No other partition is read or written, and a partition
never has more than one set of files. Both tables record the loads applied, so a failed load can be retried safely.
The partials also track their source batch, so a batch can be retracted without scanning the fact table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import hour_start
from playmart.operators.ranking import get_top_per_group
from playmart.reports.approximate import daily_listener_sketches
from playmart.schemas import Table, make_unconstrained_fields
from playmart.scratch import discarding_scratch, materialize
from playmart.star.fact import get_delivery_columns
from playmart.warehouse import Warehouse

_DELIVERY_FIELDS = make_unconstrained_fields(log_date="date")

DAILY_LISTENER_PLAYS = Table(
    "daily_listener_plays",
    make_unconstrained_fields(play_date="date", user_id="bigint", plays="bigint"),
    bookkeeping=_DELIVERY_FIELDS,
    folders=("play_date",),
    by_load=False,
)
DAILY_PLAYS = Table(
    "daily_plays",
    make_unconstrained_fields(play_date="date", plays="bigint", listeners="bigint"),
    bookkeeping=make_unconstrained_fields(refreshed_by="string"),
    folders=("play_date",),
    by_load=False,
)
HOURLY_SONG_PLAYS = Table(
    "hourly_song_plays",
    make_unconstrained_fields(
        day="date",
        hour_start="timestamp_ntz",
        level="string",
        song_id="string",
        plays="bigint",
    ),
    bookkeeping=_DELIVERY_FIELDS,
    folders=("day",),
    by_load=False,
)
HOURLY_PLAYS = Table(
    "hourly_plays",
    make_unconstrained_fields(
        hour_start="timestamp_ntz",
        level="string",
        plays="bigint",
        unique_songs="bigint",
    ),
    bookkeeping=make_unconstrained_fields(day="date", refreshed_by="string"),
    folders=("day",),
    by_load=False,
)
WINDOW_ARTIST_PLAYS = Table(
    "window_artist_plays",
    make_unconstrained_fields(
        day="date", window_start="timestamp_ntz", artist_id="string", plays="bigint"
    ),
    bookkeeping=_DELIVERY_FIELDS,
    folders=("day",),
    by_load=False,
)
TRENDING_ARTISTS = Table(
    "trending_artists",
    make_unconstrained_fields(
        window_start="timestamp_ntz", position="int", artist_id="string", plays="bigint"
    ),
    bookkeeping=make_unconstrained_fields(day="date", refreshed_by="string"),
    folders=("day",),
    by_load=False,
)
DAILY_LISTENER_SKETCHES = Table(
    "daily_listener_sketches",
    make_unconstrained_fields(
        play_date="date", plays="bigint", listener_sketch="binary"
    ),
    bookkeeping=_DELIVERY_FIELDS,
)

TREND_WINDOW_HOURS = 24
TREND_SLIDE_HOURS = 6
TREND_TOP_K = 5


def refresh_daily_plays(warehouse: Warehouse, plays: DataFrame, load_id: str) -> None:
    """Update the play count and distinct listener count per date with a load's plays."""
    counts = _count_plays(
        plays,
        play_date=F.col("sp_start_time").cast("date"),
        user_id=F.col("sp_user_id"),
    )
    _refresh_summary(
        warehouse,
        DAILY_LISTENER_PLAYS,
        counts,
        DAILY_PLAYS,
        _aggregate_daily_totals,
        load_id,
    )


def refresh_hourly_plays(warehouse: Warehouse, plays: DataFrame, load_id: str) -> None:
    """Update the play count and distinct song count per hour and subscription level with a load's plays."""
    hour = hour_start(F.col("sp_start_time"))
    counts = _count_plays(
        plays, hour_start=hour, level=F.col("sp_level"), song_id=F.col("sp_song_id")
    )
    counts = counts.withColumn("day", F.col("hour_start").cast("date"))
    _refresh_summary(
        warehouse,
        HOURLY_SONG_PLAYS,
        counts,
        HOURLY_PLAYS,
        _aggregate_hourly_totals,
        load_id,
    )


def refresh_trending_artists(
    warehouse: Warehouse, plays: DataFrame, load_id: str, k: int = TREND_TOP_K
) -> None:
    """Update the ``k`` most-played artists per 24-hour sliding window (6-hour slide) with a load's plays."""
    slide_counts = _count_plays(
        plays,
        step=hour_start(F.col("sp_start_time"), TREND_SLIDE_HOURS),
        artist_id=F.col("sp_artist_id"),
    )
    window_starts = [
        F.timestamp_add("HOUR", F.lit(-hours), "step")
        for hours in range(0, TREND_WINDOW_HOURS, TREND_SLIDE_HOURS)
    ]
    counts = slide_counts.withColumn(
        "window_start", F.explode(F.array(*window_starts))
    ).withColumn("day", F.col("window_start").cast("date"))
    _refresh_summary(
        warehouse,
        WINDOW_ARTIST_PLAYS,
        counts,
        TRENDING_ARTISTS,
        partial(_rank_top_artists, k),
        load_id,
    )


def add_listener_sketches(warehouse: Warehouse, plays: DataFrame, load_id: str) -> None:
    """Append fixed-size listener sketches for the dates in a load. Sketches are mergeable, so nothing is rewritten."""
    warehouse.append(DAILY_LISTENER_SKETCHES, daily_listener_sketches(plays), load_id)


def retract_from_summaries(warehouse: Warehouse, is_retracted: Column) -> None:
    """Remove the plays matching ``is_retracted``, a predicate on ``log_date``, from every stored summary.

    Only the affected day partitions are rewritten, and periods with no remaining plays are dropped. Each summary is
    written before its partials, so a retry after a failure between the two writes still finds the affected days.
    """
    for partials, summary in (
        (DAILY_LISTENER_PLAYS, DAILY_PLAYS),
        (HOURLY_SONG_PLAYS, HOURLY_PLAYS),
        (WINDOW_ARTIST_PLAYS, TRENDING_ARTISTS),
    ):
        if warehouse.exists(partials) and (
            days := _collect_partition_dates(
                warehouse.read(partials).filter(is_retracted), partials
            )
        ):
            remaining_counts = warehouse.read_folders(partials, days).filter(
                ~is_retracted
            )
            warehouse.replace_folders(
                summary,
                _get_summary_aggregator(warehouse, summary)(remaining_counts),
                days,
            )
            warehouse.replace_folders(partials, remaining_counts, days)
    if warehouse.exists(DAILY_LISTENER_SKETCHES):
        warehouse.remove_rows(
            DAILY_LISTENER_SKETCHES, lambda sketches: sketches.filter(~is_retracted)
        )


def _count_plays(plays: DataFrame, **group_keys: Column) -> DataFrame:
    group_columns = [column.alias(name) for name, column in group_keys.items()]
    return plays.groupBy(*group_columns, *get_delivery_columns(plays)).agg(
        F.count("*").alias("plays")
    )


def _aggregate_daily_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("play_date").agg(
        F.sum("plays").alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def _aggregate_hourly_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("day", "hour_start", "level").agg(
        F.sum("plays").alias("plays"), F.count_distinct("song_id").alias("unique_songs")
    )


def _rank_top_artists(k: int, partials: DataFrame) -> DataFrame:
    totals = partials.groupBy("day", "window_start", "artist_id").agg(
        F.sum("plays").alias("plays")
    )
    return get_top_per_group(
        totals, ["window_start"], [F.desc("plays"), "artist_id"], k
    )


def _get_summary_aggregator(
    warehouse: Warehouse, summary: Table
) -> Callable[[DataFrame], DataFrame]:
    """Return the function that computes ``summary`` from its partials. For rankings, k is the maximum stored position."""
    if summary is TRENDING_ARTISTS:
        return partial(
            _rank_top_artists,
            warehouse.read(summary).agg(F.max("position")).first()[0] or TREND_TOP_K,
        )
    return (
        _aggregate_daily_totals if summary is DAILY_PLAYS else _aggregate_hourly_totals
    )


def _collect_partition_dates(counts: DataFrame, partials: Table) -> list[str]:
    return [
        row[0]
        for row in counts.select(F.col(partials.folders[0]).cast("string"))
        .distinct()
        .collect()
    ]


@discarding_scratch()
def _refresh_summary(
    warehouse: Warehouse,
    partials: Table,
    counts: DataFrame,
    summary: Table,
    summarise: Callable[[DataFrame], DataFrame],
    load_id: str,
) -> None:
    if load_id in warehouse.loads(summary):
        return
    if load_id not in warehouse.loads(partials):
        counts = materialize(
            counts.select(*partials.columns, *get_delivery_columns(counts))
        )
        combined = counts.unionByName(
            warehouse.read_folders(
                partials, _collect_partition_dates(counts, partials)
            ),
            allowMissingColumns=True,
        )
        merged_counts = combined.groupBy(*combined.drop("plays").columns).agg(
            F.sum("plays").alias("plays")
        )
        warehouse.replace_folders(partials, merged_counts, load_id=load_id)
    affected_counts = warehouse.read_folders(
        partials, warehouse.folders(partials, load_id)
    )
    warehouse.replace_folders(
        summary,
        summarise(affected_counts).withColumn("refreshed_by", F.lit(load_id)),
        load_id=load_id,
    )
