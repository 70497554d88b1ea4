"""Late-arriving event metrics, which show how far back a delivery changes reported figures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import epoch_ms_to_date


def summarize_delivery_lateness(events: DataFrame) -> DataFrame:
    """Count each delivery date's events by lateness bucket, and the earlier event dates that they affect.

    An event dated after its delivery counts as ``early``, which suggests clock skew.
    """
    counts = events.groupBy("log_date", epoch_ms_to_date(F.col("ts")).alias("day")).agg(
        F.count("*").alias("events")
    )
    days_late = F.datediff("log_date", "day")
    buckets = {
        "undated": days_late.isNull(),
        "early": days_late < 0,
        "same_day": days_late == 0,
        "within_week": days_late.between(1, 7),
        "later": days_late > 7,
    }
    return counts.groupBy("log_date").agg(
        F.sum("events").alias("events"),
        *[
            F.sum(F.when(in_bucket, F.col("events")).otherwise(0)).alias(name)
            for name, in_bucket in buckets.items()
        ],
        F.count_if(days_late > 0).alias("dates_reopened"),
        F.max(days_late).alias("max_days_late"),
    )
