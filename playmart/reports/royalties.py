"""Monthly artist royalty shares under the pro-rata (pooled) and user-centric payout models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import epoch_ms_to_date, is_valid_epoch_ms
from playmart.operators.joins import join_summary
from playmart.scratch import materialize
from playmart.star.fact import JOIN_KEY, add_event_join_keys, add_record_join_keys


def royalty_shares(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``listens``, ``listeners``, ``pooled_share`` and ``listener_share`` for each UTC month and artist.

    A listen is a deduplicated event that produces a play. It has a weight of 1, split equally among the distinct
    artists of its matching records to avoid double counting. The pooled share is the artist's fraction of all listens
    in the month. The listener share is the artist's fraction of each user's listens, averaged over all of the month's
    listeners, so every user has equal weight regardless of volume. Both shares sum to 1 in every month.
    """
    catalogue = add_record_join_keys(records).dropna(
        subset=["song_id", "artist_id", *JOIN_KEY]
    )
    credits = catalogue.select(*JOIN_KEY, "artist_id").distinct()
    matched_listens = materialize(
        join_summary(
            _count_monthly_listens(events), credits.groupBy(*JOIN_KEY).count(), JOIN_KEY
        )
    )

    user_month_key = ["month_start", "user_id"]
    weights = join_summary(matched_listens, credits, JOIN_KEY).groupBy(
        *user_month_key, "artist_id"
    )
    weights = weights.agg(F.sum(F.col("listens") / F.col("count")).alias("weight"))
    user_totals = matched_listens.groupBy(*user_month_key).agg(
        F.sum("listens").alias("total")
    )
    artist_totals = (
        join_summary(weights, user_totals, user_month_key)
        .groupBy("month_start", "artist_id")
        .agg(
            F.sum("weight").alias("listens"),
            F.count("*").alias("listeners"),
            F.sum(F.col("weight") / F.col("total")).alias("fractions"),
        )
    )
    monthly_totals = user_totals.groupBy("month_start").agg(
        F.sum("total").alias("all_listens"), F.count("*").alias("all_listeners")
    )
    return join_summary(artist_totals, monthly_totals, ["month_start"]).select(
        "month_start",
        "artist_id",
        "listens",
        "listeners",
        (F.col("listens") / F.col("all_listens")).alias("pooled_share"),
        (F.col("fractions") / F.col("all_listeners")).alias("listener_share"),
    )


def _count_monthly_listens(events: DataFrame) -> DataFrame:
    """Count listens by month, user and logged song, so a popular song enters the joins once per monthly listener."""
    valid_events = (
        add_event_join_keys(events)
        .dropna(subset=["user_id", "level", "session_id"])
        .filter(is_valid_epoch_ms(F.col("ts")))
    )
    deduplicated = valid_events.select(
        "user_id", "session_id", "ts", "length", *JOIN_KEY
    ).distinct()
    month_start = F.trunc(epoch_ms_to_date(F.col("ts")), "month").alias("month_start")
    return deduplicated.groupBy(month_start, "user_id", *JOIN_KEY).agg(
        F.count("*").alias("listens")
    )
