"""Subscription level history (SCD Type 2), since the user dimension keeps only each user's latest row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import (
    truncating_divide,
    epoch_ms_to_date,
    epoch_ms_to_timestamp,
    is_valid_epoch_ms,
)
from playmart.operators.ordering import (
    sort_into_partitions,
    with_adjacent_rows,
    with_row_number_per_key,
)
from playmart.scratch import materialize

_SORT_COLUMNS = ["user_id", "ts", "session_id", "item_in_session", "level"]


def build_level_history(events: DataFrame) -> DataFrame:
    """Return one row per run of a user's consecutive events at the same level, numbered by ``version``.

    A run is valid from its first event until the next run begins; the current run has a null ``valid_to``.
    """
    sorted_events = _sort_events_with_neighbours(events, F.col("level").isNotNull())
    is_run_start, is_run_end = (
        ~F.col("level").eqNullSafe(F.col(f"{side}.level"))
        for side in ("previous", "following")
    )
    # Each run emits two boundary rows (its first and last event), so rows 2n - 1 and 2n belong to run n.
    boundaries = (
        sorted_events.filter(is_run_start | is_run_end)
        .withColumn("next_ts", F.when(is_run_end, F.col("following.ts")))
        .withColumn(
            "mark",
            F.explode(
                F.sequence(F.lit(1), is_run_start.cast("int") + is_run_end.cast("int"))
            ),
        )
        .drop("previous", "following", "mark")
    )
    numbered = with_row_number_per_key(materialize(boundaries), ["user_id"], "mark_no")
    version = truncating_divide(F.col("mark_no") + 1, 2).cast("int")
    return numbered.groupBy("user_id", version.alias("version"), "level").agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("valid_from"),
        epoch_ms_to_timestamp(F.max("next_ts")).alias("valid_to"),
        (F.max("position") - F.min("position") + 1).alias("events"),
    )


def count_daily_level_changes(events: DataFrame) -> DataFrame:
    """Count daily upgrades and downgrades between the free and paid levels, and the distinct users who made them."""
    changes = _sort_events_with_neighbours(
        events, F.col("level").isin("free", "paid")
    ).filter(F.col("level") != F.col("previous.level"))
    return (
        changes.groupBy(epoch_ms_to_date(F.col("ts")).alias("change_date"))
        .agg(
            F.count_if(F.col("level") == "paid").alias("upgrades"),
            F.count_if(F.col("level") == "free").alias("downgrades"),
            F.count_distinct("user_id").alias("users"),
        )
        .withColumn("net_change", F.col("upgrades") - F.col("downgrades"))
    )


def _sort_events_with_neighbours(events: DataFrame, level_filter: Column) -> DataFrame:
    valid_events = events.filter(
        F.col("user_id").isNotNull() & is_valid_epoch_ms(F.col("ts")) & level_filter
    ).select(*_SORT_COLUMNS)
    return with_adjacent_rows(
        sort_into_partitions(valid_events, _SORT_COLUMNS), ["user_id"], ["level", "ts"]
    )
