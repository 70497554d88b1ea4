"""Exact medians of large groups, computed from a two-level histogram instead of sorting each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import truncating_divide


def compute_lower_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, bin_bits: int = 15
) -> DataFrame:
    """Return the ``size`` and lower ``median`` of the non-null bigint ``value_col`` per group of non-null ``keys``.

    Values are counted in bins of width ``2 ** bin_bits``, then individually within the bin containing the median.
    Windows run over a group's bins or one bin's distinct values, never over the input rows. ``df`` is read twice.
    """
    binned = df.withColumn("bin", F.shiftright(value_col, bin_bits))
    window = Window.partitionBy(*keys)
    bins = (
        binned.groupBy(*keys, "bin")
        .count()
        .withColumn("size", F.sum("count").over(window))
    )
    rows_before = F.sum("count").over(window.orderBy("bin")) - F.col("count")
    median_bins = bins.withColumn(
        "rank", truncating_divide(F.col("size") + 1, 2) - rows_before
    ).filter("rank BETWEEN 1 AND count")

    value_counts = (
        binned.groupBy(*keys, "bin", value_col)
        .count()
        .join(median_bins.drop("count"), [*keys, "bin"])
    )
    candidates = value_counts.withColumn(
        "upto", F.sum("count").over(window.orderBy(value_col))
    ).filter("upto >= rank")
    return candidates.groupBy(*keys, "size").agg(F.min(value_col).alias("median"))
