"""Skew-resistant row numbering and lag/lead that avoid sending all rows of a key to one task.

A window over ``partitionBy(user)`` gives one task all the rows of the busiest account. Here rows are
instead range-partitioned by their sort order into similar sizes, even if that splits a key. Each partition
is processed independently, and results that span a boundary are corrected from a table with one row per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import truncating_divide
from playmart.scratch import materialize

_PARTITION_COLUMN = "_slice"
_ROW_COLUMN = "_row"
# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_BITS = 33
BLOCK_ROWS = 4096


def sort_into_partitions(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort ``df`` for use with the other functions in this module.

    Columns given by name sort ascending with nulls last. The result is materialized, because range
    boundaries come from a sample and would change if the sort ran again.
    """
    keys = [F.asc_nulls_last(key) if isinstance(key, str) else key for key in order]
    # Salt with the source partition ID, which spreads even identical rows and is stable across task retries.
    partitioned_df = df.withColumn(
        _PARTITION_COLUMN, F.spark_partition_id()
    ).repartitionByRange(*keys, _PARTITION_COLUMN)
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    return materialize(
        partitioned_df.sortWithinPartitions(*keys).withColumns(
            {_PARTITION_COLUMN: F.spark_partition_id(), _ROW_COLUMN: row_index}
        )
    )


def with_position(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add a consecutive 0-based global position. Requires the unfiltered output of ``sort_into_partitions``."""
    sizes = sorted_df.groupBy(_PARTITION_COLUMN).agg(F.count("*").alias("_size"))
    rows_before = F.sum("_size").over(Window.orderBy(_PARTITION_COLUMN)) - F.col(
        "_size"
    )
    offsets = sizes.select(_PARTITION_COLUMN, rows_before.alias("_offset"))
    joined_df = sorted_df.join(F.broadcast(offsets), _PARTITION_COLUMN)
    return joined_df.withColumn(output_col, F.col("_offset") + F.col(_ROW_COLUMN)).drop(
        "_offset"
    )


def with_adjacent_rows(
    sorted_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``position``, plus ``previous`` and ``following`` structs with ``columns`` from the adjacent rows.

    A struct is null if the adjacent row belongs to another key. Rows are regrouped into blocks of
    consecutive positions, each padded with a copy of the row before it and the row after it. The sort
    order must begin with ``keys``. Requires the unfiltered output of ``sort_into_partitions``.
    """

    def get_block_id(offset: int) -> Column:
        return truncating_divide(F.col("position") + offset, BLOCK_ROWS)

    blocks = with_position(sorted_df, "position").withColumn(
        "_block", F.explode(F.sequence(get_block_id(-1), get_block_id(1)))
    )
    window = Window.partitionBy("_block", *keys).orderBy("position")
    values = F.struct(*columns)
    windowed_df = blocks.withColumns(
        {
            "previous": F.lag(values).over(window),
            "following": F.lead(values).over(window),
        }
    )
    return windowed_df.filter(F.col("_block") == get_block_id(0)).drop("_block")


def with_row_number_per_key(
    sorted_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key. The sort order must begin with ``keys``, which must not be null.

    Accepts any subset of the output of ``sort_into_partitions``. The result's partitions follow the sort order.
    """
    sizes = sorted_df.groupBy(_PARTITION_COLUMN, *keys).agg(F.count("*").alias("_size"))
    rows_before = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy(_PARTITION_COLUMN)
    ) - F.col("_size")
    # Only a partition's first key can have started in an earlier partition, so this has at most one row per partition.
    offsets = sizes.select(
        _PARTITION_COLUMN, *keys, rows_before.alias("_carried")
    ).filter(F.col("_carried") > 0)
    local_row_number = F.row_number().over(
        Window.partitionBy(_PARTITION_COLUMN, *keys).orderBy(_ROW_COLUMN)
    )
    numbered_df = sorted_df.repartitionByRange(_PARTITION_COLUMN).withColumn(
        output_col, local_row_number
    )
    return (
        numbered_df.join(F.broadcast(offsets), [_PARTITION_COLUMN, *keys], "left")
        .withColumn(output_col, F.col(output_col) + F.coalesce("_carried", F.lit(0)))
        .drop("_carried")
    )
