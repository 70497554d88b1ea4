"""Partition rows into the fewest output files of a bounded size, with one shuffle.

Rows are first counted per range of the sort key, which identifies the range in which each file of a partition starts.
Only rows in those ranges need row numbers; all others get their file index from the number of preceding boundaries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import truncating_divide
from playmart.operators.ordering import sort_into_partitions, with_row_number_per_key
from playmart.scratch import materialize

_STRETCH, _FILE = "_stretch", "_file"
_MAX_RANGE_ID = (1 << 63) - 1


def repartition_by_output_file(
    df: DataFrame,
    partition_col: str,
    sort_col: str,
    range_id: Column,
    rows_per_file: int,
) -> DataFrame:
    """Repartition and sort ``df`` so that a writer fills each partition's files in ``sort_col`` order, nulls last.

    Every file of a partition except the last gets exactly ``rows_per_file`` rows. ``partition_col`` must not be null,
    and the integer ``range_id`` must be non-decreasing in ``sort_col``. ``df`` is read up to three times and must be
    deterministic.
    """
    ranged_df = df.withColumn(_STRETCH, F.coalesce(range_id, F.lit(_MAX_RANGE_ID)))
    boundaries = materialize(
        _find_file_boundaries(ranged_df, partition_col, rows_per_file)
    )
    assigned_df = df.withColumn(_FILE, F.lit(0))
    if not boundaries.isEmpty():
        boundary_lists = boundaries.groupBy(partition_col).agg(
            F.collect_list(_STRETCH).alias("_cuts")
        )
        boundary_ranges = F.broadcast(boundaries.distinct())
        interior_df = ranged_df.join(
            boundary_ranges, [partition_col, _STRETCH], "left_anti"
        ).join(F.broadcast(boundary_lists), partition_col, "left")
        boundaries_before = F.coalesce(
            F.array_size(F.filter("_cuts", lambda x: x < F.col(_STRETCH))), F.lit(0)
        )
        sorted_df = sort_into_partitions(
            ranged_df.join(boundary_ranges, [partition_col, _STRETCH]),
            [partition_col, _STRETCH, sort_col],
        )
        numbered_df = with_row_number_per_key(
            sorted_df, [partition_col, _STRETCH], "_number"
        )
        file_index = truncating_divide(
            F.col("_offset") + F.col("_number") - 1, rows_per_file
        )
        assigned_df = interior_df.select(
            *df.columns, boundaries_before.alias(_FILE)
        ).union(numbered_df.select(*df.columns, file_index))
    return (
        assigned_df.repartition(partition_col, _FILE)
        .sortWithinPartitions(partition_col, _FILE, F.asc_nulls_last(sort_col))
        .drop(_FILE)
    )


def _find_file_boundaries(
    ranged_df: DataFrame, partition_col: str, rows_per_file: int
) -> DataFrame:
    """For each file after a partition's first, return the range containing its first row and that range's row offset."""
    running_total = F.sum("count").over(
        Window.partitionBy(partition_col).orderBy(_STRETCH)
    )
    counts = (
        ranged_df.groupBy(partition_col, _STRETCH)
        .count()
        .withColumn("_offset", running_total - F.col("count"))
    )
    first_file = F.greatest(
        truncating_divide(F.col("_offset") + rows_per_file - 1, rows_per_file), F.lit(1)
    )
    last_file = truncating_divide(F.col("_offset") + F.col("count") - 1, rows_per_file)
    file_starts = counts.filter(first_file <= last_file).withColumn(
        _FILE, F.explode(F.sequence(first_file, last_file))
    )
    return file_starts.select(partition_col, _STRETCH, "_offset")
