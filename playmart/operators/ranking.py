"""Select the top-k rows of a table or of each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_rows(
    df: DataFrame, metric_col: str, tiebreaker_col: str, k: int
) -> DataFrame:
    """Return the ``k`` rows with the highest ``metric_col``, breaking ties by ascending ``tiebreaker_col``."""
    return df.orderBy(F.desc(metric_col), tiebreaker_col).limit(k)


def get_top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group in ``order``, with their 1-based ``position``.

    Spark keeps only ``k`` rows per group in each task before the shuffle, so large groups do not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def get_max_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the lexicographic maximum of the ``order`` columns for each key, with nulls sorting lowest."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order)).alias("_best"))
        .select(*keys, "_best.*")
    )
