"""Funnel analysis: conversion rates and time to convert across an ordered sequence of pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import (
    MS_PER_DAY,
    epoch_ms_to_date,
    is_valid_epoch_ms,
    week_start,
)
from playmart.operators.as_of import join_as_of_forward
from playmart.operators.medians import compute_lower_medians
from playmart.scratch import discarding_scratch, materialize

UPGRADE_PAGES = ("Play", "Advert", "Upgrade", "Confirm Upgrade")


def weekly_funnel(
    events: DataFrame,
    pages: Sequence[str] = UPGRADE_PAGES,
    within_ms: int = 7 * MS_PER_DAY,
) -> DataFrame:
    """Count the ``users`` who reached each funnel step, by entry week.

    A funnel path is one user's visits to a prefix of ``pages``, in order and with increasing timestamps, spanning at
    most ``within_ms``. Other events may occur between steps, and every visit to the first page is a funnel entry.
    ``conversion`` is the share of the first step's users, and ``median_ms`` is the lower median of each user's
    shortest time to reach the step.
    """
    step_stats = compute_lower_medians(
        _compute_min_step_durations(events, pages, within_ms),
        ["entry_week", "step_no"],
        "span",
    )
    steps = step_stats.filter("step_no = 1").select(
        "entry_week", F.posexplode(F.lit(list(pages))).alias("index", "page")
    )
    user_count = F.coalesce("size", F.lit(0))
    return (
        steps.withColumn("step_no", F.col("index") + 1)
        .join(step_stats, ["entry_week", "step_no"], "left")
        .select(
            "entry_week",
            "step_no",
            "page",
            user_count.alias("users"),
            (user_count / F.max("size").over(Window.partitionBy("entry_week"))).alias(
                "conversion"
            ),
            F.col("median").alias("median_ms"),
        )
    )


@discarding_scratch()
def _compute_min_step_durations(
    events: DataFrame, pages: Sequence[str], within_ms: int
) -> DataFrame:
    """Return each user's shortest time (``span``) from funnel entry to each step, by entry week.

    Greedily taking the earliest visit to the next page minimizes the time to every step. Paths are therefore built
    from the last page to the first with as-of joins, each visit prepending its timestamp to the next visit's ``times``.
    """
    is_funnel_event = (
        F.col("user_id").isNotNull()
        & is_valid_epoch_ms(F.col("ts"))
        & F.col("page").isin(list(pages))
    )
    visits = materialize(
        events.filter(is_funnel_event)
        .select("page", "user_id", "ts")
        .distinct()
        .sortWithinPartitions("page")
    )

    def get_page_visits(page: str) -> DataFrame:
        return visits.filter(F.col("page") == page).drop("page")

    paths = get_page_visits(pages[-1]).withColumn("times", F.array("ts"))
    for page in reversed(pages[:-1]):
        joined = join_as_of_forward(
            get_page_visits(page), materialize(paths), "user_id", "ts", "next"
        )
        step_times = F.concat(F.array("ts"), F.coalesce("next.times", F.array()))
        paths = joined.select("user_id", "ts", step_times.alias("times"))

    steps = paths.select(
        "user_id", "ts", F.posexplode("times").alias("index", "reached")
    )
    elapsed_ms = F.col("reached") - F.col("ts")
    by_user = steps.filter(elapsed_ms <= within_ms).groupBy(
        week_start(epoch_ms_to_date(F.col("ts"))).alias("entry_week"),
        (F.col("index") + 1).alias("step_no"),
        "user_id",
    )
    return materialize(
        by_user.agg(F.min(elapsed_ms).alias("span")).drop("user_id"), keep=True
    )
