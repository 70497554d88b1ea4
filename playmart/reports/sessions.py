"""Session-level reports. A session is identified by (user_id, session_id)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import epoch_ms_to_timestamp, is_valid_epoch_ms
from playmart.operators.joins import join_summary
from playmart.operators.ordering import sort_into_partitions, with_adjacent_rows
from playmart.operators.ranking import get_top_per_group
from playmart.scratch import materialize
from playmart.star.fact import is_song_event

SESSION_KEYS = ["user_id", "session_id"]


def filter_session_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null user_id and session_id and a valid timestamp."""
    return events.filter(
        F.col("user_id").isNotNull()
        & F.col("session_id").isNotNull()
        & is_valid_epoch_ms(F.col("ts"))
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Return each session's time range, event counts, and first and last non-null level."""
    item_in_session = F.col("item_in_session")
    sortable_level = F.when(
        F.col("level").isNotNull(),
        F.struct("ts", item_in_session.isNull(), item_in_session, "level"),
    )
    return (
        filter_session_events(events)
        .groupBy(*SESSION_KEYS)
        .agg(
            epoch_ms_to_timestamp(F.min("ts")).alias("started"),
            epoch_ms_to_timestamp(F.max("ts")).alias("ended"),
            (F.max("ts") - F.min("ts")).alias("duration_ms"),
            F.count("*").alias("events"),
            F.count_if(is_song_event()).alias("song_events"),
            F.min(sortable_level)["level"].alias("first_level"),
            F.max(sortable_level)["level"].alias("last_level"),
        )
    )


def with_previous_event(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return events in session order, with the preceding event's values in a ``previous`` struct.

    Duplicates and events with a null session key, ``ts`` or value in ``columns`` are dropped.
    ``previous`` is null for the first event of a session.
    """
    sort_columns = [*SESSION_KEYS, "ts", "item_in_session", *columns]
    valid_events = events.select(*sort_columns).dropna(
        subset=[*SESSION_KEYS, "ts", *columns]
    )
    lagged_events = with_adjacent_rows(
        sort_into_partitions(valid_events, sort_columns),
        SESSION_KEYS,
        sort_columns[len(SESSION_KEYS) :],
    )
    # Duplicates are adjacent after sorting, so filtering them here avoids the shuffle of a DISTINCT.
    is_duplicate = F.col("previous").eqNullSafe(
        F.struct(*sort_columns[len(SESSION_KEYS) :])
    )
    return lagged_events.filter(~is_duplicate).select(
        *SESSION_KEYS, *columns, "previous"
    )


def song_transitions(events: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent next songs for each song, identified by its logged artist and title."""
    counts = (
        with_previous_event(events, ["artist", "song"])
        .filter(F.col("previous").isNotNull())
        .selectExpr(
            "previous.artist",
            "previous.song",
            "artist AS next_artist",
            "song AS next_song",
        )
        .groupBy("artist", "song", "next_artist", "next_song")
        .agg(F.count("*").alias("transitions"))
    )
    totals = counts.groupBy("artist", "song").agg(F.sum("transitions").alias("total"))
    top_transitions = get_top_per_group(
        counts,
        ["artist", "song"],
        [F.desc("transitions"), "next_artist", "next_song"],
        k,
    )
    return top_transitions.join(totals, ["artist", "song"]).select(
        "artist",
        "song",
        "position",
        "next_artist",
        "next_song",
        "transitions",
        (F.col("transitions") / F.col("total")).alias("share"),
    )


def song_skip_rates(events: DataFrame) -> DataFrame:
    """Return the start count, skip rate and mean listening time for each logged artist and song.

    Starts are deduplicated. A start is a skip if the session's next start occurs within half the song's length.
    Starts at a session's last start time are not ``timed``; a song with no timed starts has a null rate and mean.
    """
    start_columns = [*SESSION_KEYS, "ts", "artist", "song", "length"]
    starts = materialize(
        events.select(*start_columns).dropna().filter(F.col("length") > 0).distinct()
    )
    join_keys = [*SESSION_KEYS, "ts"]
    start_times = with_adjacent_rows(
        sort_into_partitions(starts.select(*join_keys).distinct(), join_keys),
        SESSION_KEYS,
        ["ts"],
    )
    gap_ms = F.col("following.ts").cast("decimal(20,0)") - F.col("ts")
    starts_with_gaps = join_summary(
        starts, start_times.select(*join_keys, gap_ms.alias("gap_ms")), join_keys
    )
    gap_ms = F.col("gap_ms")
    length_ms = F.col("length") * 1000
    skip_count = F.count_if(gap_ms * 2 < length_ms)
    listened_ms = F.when(gap_ms.isNotNull(), F.least(gap_ms, length_ms))
    return starts_with_gaps.groupBy("artist", "song").agg(
        F.count("*").alias("starts"),
        F.count("gap_ms").alias("timed"),
        skip_count.alias("skips"),
        F.try_divide(skip_count, F.count("gap_ms")).alias("skip_rate"),
        F.try_divide(F.sum(listened_ms).cast("double"), F.count("gap_ms") * 1000).alias(
            "mean_heard_seconds"
        ),
    )
