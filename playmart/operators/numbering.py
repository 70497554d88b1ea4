"""Assign consecutive positions in a sort order, using range partitions computed from exact counts.

A range partitioner samples its input and would pick different boundaries on a rerun, so its output must be
materialized before it can be numbered. Here rows are instead counted by their leading integer sort key. That fixes
every partition and its starting offset, so rows are shuffled once, are not materialized, and get the same positions
when a task is retried.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import truncating_divide
from playmart.operators.ordering import sort_into_partitions, with_position
from playmart.scratch import discarding_scratch, materialize

_LEAD, _NUMBER = "_lead", "_slice_number"
# Running totals are computed within ranges spanning this many bits of the leading key, and then across the ranges.
_RANGE_BITS = 16


def with_position_by_histogram(
    df: DataFrame,
    leading_key: Column,
    order: Sequence[str],
    output_col: str,
    least_rows: int = 20_000,
    crowd_rows: int = 1_000_000,
) -> DataFrame:
    """Add a consecutive 0-based position, ordered by the bigint ``leading_key`` and then by ``order`` with nulls last.

    Rows with a null leading key get a null position. ``df`` is read twice and must be deterministic. The target
    partition size is the row count divided by the number of shuffle partitions, or ``least_rows`` if that is larger.
    A boundary cannot split one leading key, so a key with more rows than both the target size and ``crowd_rows`` is
    treated as skewed. Only skewed keys are sampled, materialized and range-partitioned by the remaining sort columns.
    """
    keyed_df = df.withColumn(_LEAD, leading_key)
    partitions = _compute_range_partitions(keyed_df, least_rows, crowd_rows) or [
        Row(first=0, offset=0, size=0, is_crowd=False)
    ]
    skewed_partitions = [p for p in partitions if p.is_crowd]
    is_skewed = F.coalesce(
        F.col(_LEAD).isin([p.first for p in skewed_partitions]), F.lit(False)
    )

    assigned_df = _with_partition_id(
        keyed_df.filter(~is_skewed), [p.first for p in partitions]
    )
    row_number = F.row_number().over(
        Window.partitionBy(_NUMBER).orderBy(*map(F.asc_nulls_last, [_LEAD, *order]))
    )
    position = F.when(
        F.col(_LEAD).isNotNull(),
        _to_array_literal([p.offset for p in partitions])[F.col(_NUMBER)]
        + row_number
        - 1,
    )
    numbered_df = assigned_df.repartitionById(len(partitions), _NUMBER).select(
        *df.columns, position.alias(output_col)
    )
    if not skewed_partitions:
        return numbered_df

    skewed_offsets = accumulate((p.size for p in skewed_partitions), initial=0)
    shifts = [
        p.offset - skewed_offset
        for p, skewed_offset in zip(skewed_partitions, skewed_offsets)
    ]
    shift = F.map_from_arrays(
        _to_array_literal([p.first for p in skewed_partitions]),
        _to_array_literal(shifts),
    )[F.col(_LEAD)]
    skewed_df = with_position(
        sort_into_partitions(keyed_df.filter(is_skewed), [_LEAD, *order]), output_col
    )
    return numbered_df.union(skewed_df.select(*df.columns, F.col(output_col) + shift))


@discarding_scratch()
def _compute_range_partitions(
    led: DataFrame, least_rows: int, crowd_rows: int
) -> list[Row]:
    """Return each partition's ``first`` key, ``offset`` and ``size`` in order, at most two per shuffle partition."""
    num_partitions = int(led.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = materialize(led.groupBy(_LEAD).agg(F.count("*").alias("size"))).filter(
        F.col(_LEAD).isNotNull()
    )
    counts = counts.withColumn("stretch", F.shiftright(_LEAD, _RANGE_BITS))

    def count_rows_before(window) -> Column:
        return F.sum("size").over(window) - F.col("size")

    target_size = F.greatest(
        F.ceil(F.sum("size").over(Window.partitionBy()) / num_partitions),
        F.lit(least_rows),
    ).alias("share")
    ranges = counts.groupBy("stretch").agg(F.sum("size").alias("size"))
    ranges = ranges.select(
        "stretch",
        count_rows_before(Window.orderBy("stretch")).alias("start"),
        target_size,
    )
    offset = F.col("start") + count_rows_before(
        Window.partitionBy("stretch").orderBy(_LEAD)
    )
    # A skewed key exceeds the target size, so it is always the last key to start in its offset bucket.
    is_skewed = (F.col("size") > F.greatest("share", F.lit(crowd_rows))).alias(
        "is_crowd"
    )
    key_offsets = counts.join(ranges, "stretch").withColumn("offset", offset)
    key_offsets = key_offsets.groupBy(
        truncating_divide(F.col("offset"), F.col("share")), is_skewed
    )
    partitions = key_offsets.agg(
        F.min(_LEAD).alias("first"),
        F.min("offset").alias("offset"),
        F.sum("size").alias("size"),
    )
    return sorted(partitions.collect(), key=lambda p: p.first)


def _with_partition_id(df: DataFrame, lower_bounds: list[int]) -> DataFrame:
    """Assign partition IDs by binary search over ``lower_bounds``. Null keys are spread across the partitions."""
    bounds = _to_array_literal(lower_bounds)
    partition_id = F.col(_NUMBER)
    df = df.withColumn(_NUMBER, F.lit(0))
    for bit in reversed(range((len(lower_bounds) - 1).bit_length())):
        candidate_id = partition_id + (1 << bit)
        df = df.withColumn(
            _NUMBER,
            F.when(F.get(bounds, candidate_id) <= F.col(_LEAD), candidate_id).otherwise(
                partition_id
            ),
        )
    return df.withColumn(
        _NUMBER,
        F.when(F.isnull(_LEAD), F.spark_partition_id() % len(lower_bounds)).otherwise(
            partition_id
        ),
    )


def _to_array_literal(values: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")
