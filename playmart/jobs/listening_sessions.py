"""Sessionize each user's events using a 30-minute inactivity gap.

The session id in the logs is ignored. Sessions are partitioned by the week in which they end, and
a batch rewrites only the partitions that it can affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import (
    floor_divide,
    epoch_ms_to_timestamp,
    is_valid_epoch_ms,
    week_start,
)
from playmart.schemas import Table, make_unconstrained_fields
from playmart.scratch import discarding_scratch, materialize
from playmart.star.fact import is_song_event
from playmart.warehouse import Warehouse

SESSION_GAP = timedelta(minutes=30)
SESSION_EVENT_COLUMNS = ["user_id", "ts", "artist", "song", "length"]

_SESSION_FIELDS = make_unconstrained_fields(
    user_id="bigint",
    started="timestamp_ntz",
    ended="timestamp_ntz",
    events="bigint",
    song_events="bigint",
)
LISTENING_SESSIONS = Table(
    "listening_sessions",
    _SESSION_FIELDS,
    bookkeeping=make_unconstrained_fields(week="date"),
    folders=("week",),
    by_load=False,
)


def build_activity_spans(events: DataFrame) -> DataFrame:
    """Pre-aggregate each user's events into half-hour buckets (at most 48 a day), each always within one session."""
    half_hour = floor_divide(F.col("ts"), SESSION_GAP // timedelta(milliseconds=1))
    return (
        events.filter(F.col("user_id").isNotNull() & is_valid_epoch_ms(F.col("ts")))
        .groupBy("user_id", half_hour.alias("half_hour"))
        .agg(
            epoch_ms_to_timestamp(F.min("ts")).alias("started"),
            epoch_ms_to_timestamp(F.max("ts")).alias("ended"),
            F.count("*").alias("events"),
            F.count_if(is_song_event()).alias("song_events"),
        )
        .drop("half_hour")
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``SESSION_GAP`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("started", "ended")
    max_previous_end = F.max("ended").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (F.col("started") > max_previous_end + F.lit(SESSION_GAP)).alias(
        "opens"
    )
    return (
        spans.select("*", is_new_session)
        .withColumn("session_no", F.count_if("opens").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("events").alias("events"),
            F.sum("song_events").alias("song_events"),
        )
        .drop("session_no")
    )


@discarding_scratch()
def merge_sessions(warehouse: Warehouse, events: DataFrame, load_id: str) -> None:
    """Merge a batch of events into the stored sessions. Rerunning a committed ``load_id`` is a no-op."""
    if load_id in warehouse.loads(LISTENING_SESSIONS):
        return
    spans = materialize(build_activity_spans(events))
    incoming_weeks = spans.select(week_start(F.col("ended")).alias("week")).distinct()
    first_week = min(_collect_weeks(incoming_weeks), default=None)
    weeks_within_gap = F.sequence(
        F.unix_date(week_start(F.col("started") - F.lit(SESSION_GAP))),
        F.unix_date(week_start(F.col("ended") + F.lit(SESSION_GAP))),
        F.lit(7),
    )
    affected_weeks = (
        warehouse.read(LISTENING_SESSIONS)
        .filter(F.col("week") >= F.date_sub(F.lit(first_week).cast("date"), 7))
        .select("week", F.explode(weeks_within_gap).alias("reached"))
        .distinct()
        .join(
            incoming_weeks.select(F.unix_date("week").alias("reached")),
            "reached",
            "left_semi",
        )
        .select("week")
        .union(incoming_weeks)
    )
    weeks = _collect_weeks(affected_weeks)
    existing_sessions = warehouse.read_folders(LISTENING_SESSIONS, weeks).drop("week")
    sessions = merge_spans(spans.unionByName(existing_sessions)).withColumn(
        "week", week_start(F.col("ended"))
    )
    warehouse.replace_folders(LISTENING_SESSIONS, sessions, weeks, load_id)


def _collect_weeks(df: DataFrame) -> list[str]:
    return [
        row.week for row in df.select(F.col("week").cast("string")).distinct().collect()
    ]
