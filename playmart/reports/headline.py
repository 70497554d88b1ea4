"""The four headline reports, each in two variants.

The ``plays_*`` reports count plays. The legacy ``id_sum_*`` reports sum an id column instead, as the
warehouse's original reports did under the same headings; they are kept to reproduce historical figures
and are not a meaningful measure of listening.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import extract_date_parts
from playmart.functions.text import full_name
from playmart.operators.ranking import get_top_rows


def plays_total(plays: DataFrame) -> DataFrame:
    """Return the total play count as a single row."""
    return plays.agg(_count_plays(plays))


def plays_by_level(plays: DataFrame) -> DataFrame:
    """Count plays by the user's subscription level at the time of the play."""
    return plays.groupBy(F.col("sp_level").alias("level")).agg(_count_plays(plays))


def plays_top_users(plays: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` users with the most plays. Users with the same name are counted separately."""
    counts = (
        _count_plays_per_user(plays, users)
        .groupBy("user_id", "full_name")
        .agg(F.sum("plays").alias("plays"))
    )
    return get_top_rows(counts, "plays", "user_id", k)


def plays_top_days(
    plays: DataFrame, time_dim: DataFrame | None = None, k: int = 5
) -> DataFrame:
    """Return the ``k`` days of the month with the most plays, across all months."""
    return get_top_rows(
        _aggregate_by_day(plays, time_dim, _count_plays(plays), "plays"),
        "plays",
        "day",
        k,
    )


def id_sum_total(plays: DataFrame) -> DataFrame:
    """Return the sum of all play ids, or null if there are no plays."""
    return plays.agg(_sum_play_ids())


def id_sum_by_level(plays: DataFrame) -> DataFrame:
    """Sum play ids by subscription level."""
    return plays.groupBy(F.col("sp_level").alias("level")).agg(_sum_play_ids())


def id_sum_top_users(plays: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` full names by sum of user ids over their plays. Users with the same name are combined."""
    user_id_sum = F.col("user_id").cast("decimal(19,0)") * F.col("plays").cast(
        "decimal(18,0)"
    )
    sums = (
        _count_plays_per_user(plays, users)
        .groupBy("full_name")
        .agg(F.sum(user_id_sum).alias("id_sum"))
    )
    return get_top_rows(sums, "id_sum", "full_name", k)


def id_sum_top_days(
    plays: DataFrame, time_dim: DataFrame | None = None, k: int = 5
) -> DataFrame:
    """Return the ``k`` days of the month with the largest sum of play ids, across all months."""
    return get_top_rows(
        _aggregate_by_day(plays, time_dim, _sum_play_ids(), "id_sum"),
        "id_sum",
        "day",
        k,
    )


def aggregate_play_totals(plays: DataFrame, *keys: str | Column) -> DataFrame:
    """Pre-aggregate plays by ``keys``, with the play count in ``copies`` and the sum of play ids in ``sp_id``."""
    return plays.groupBy(*keys).agg(
        _count_plays(plays).alias("copies"), _sum_play_ids().alias("sp_id")
    )


def _count_plays(plays: DataFrame) -> Column:
    """Count plays, summing ``copies`` if the input is pre-aggregated."""
    return (
        F.coalesce(F.sum("copies"), F.lit(0))
        if "copies" in plays.columns
        else F.count("*")
    ).alias("plays")


def _sum_play_ids() -> Column:
    """Sum play ids as decimals. The sum of n ids is about n^2 / 2, which overflows 64 bits at four billion plays."""
    return F.sum(F.col("sp_id").cast("decimal(28,0)")).alias("id_sum")


def _count_plays_per_user(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Count plays per user and join user names. Aggregating before the join avoids skew from high-volume users."""
    user_names = users.select(
        F.col("u_id").alias("user_id"),
        full_name(F.col("u_first_name"), F.col("u_last_name")).alias("full_name"),
    )
    return (
        plays.groupBy(F.col("sp_user_id").alias("user_id"))
        .agg(_count_plays(plays))
        .join(user_names, "user_id")
    )


def _aggregate_by_day(
    plays: DataFrame, time_dim: DataFrame | None, measure: Column, name: str
) -> DataFrame:
    """Aggregate ``measure`` by day of month, taken from the time dimension if given, otherwise from the start time."""
    if time_dim is None:
        return plays.groupBy(
            extract_date_parts(F.col("sp_start_time"))["day"].alias("day")
        ).agg(measure)
    by_start_time = plays.groupBy(F.col("sp_start_time").alias("t_start_time")).agg(
        measure
    )
    return (
        by_start_time.join(time_dim, "t_start_time")
        .groupBy(F.col("t_day").alias("day"))
        .agg(F.sum(name).alias(name))
    )
