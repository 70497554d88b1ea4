"""A skew-resistant forward as-of join that spreads each key's rows across tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK, _OFFER = "_block", "_offer"


def join_as_of_forward(
    left: DataFrame,
    right: DataFrame,
    key_col: str,
    time_col: str,
    output_col: str,
    block_bits: int = 22,
) -> DataFrame:
    """Join each ``left`` row to the earliest ``right`` row with the same ``key_col`` and a strictly later ``time_col``.

    The match is added as the struct ``output_col``, which holds every right column except the key, with the time first.
    Ties resolve to the smallest struct, and the struct is null if there is no match. Times must be non-null bigints.
    Rows are matched within blocks of ``2 ** block_bits`` time units, and matches in later blocks come from a summary
    table with one row per block. Both inputs are scanned twice.
    """
    right_struct = F.struct(
        time_col,
        *[column for column in right.columns if column not in (key_col, time_col)]
    ).alias(_OFFER)
    combined = left.unionByName(
        right.select(key_col, time_col, right_struct), allowMissingColumns=True
    )
    combined = combined.withColumn(_BLOCK, F.shiftright(time_col, block_bits))
    next_match = F.last(_OFFER, ignorenulls=True)

    later_blocks_window = (
        Window.partitionBy(key_col)
        .orderBy(F.desc(_BLOCK))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = combined.groupBy(key_col, _BLOCK).agg(F.min(_OFFER).alias(_OFFER))
    carryover = blocks.withColumn(_OFFER, next_match.over(later_blocks_window)).filter(
        F.col(_OFFER).isNotNull()
    )

    # Scan in descending time, carryover row first. Left rows sort before right rows on ties, so equal times never match.
    descending_window = Window.partitionBy(key_col, _BLOCK).orderBy(
        F.desc_nulls_first(time_col), F.desc_nulls_first(_OFFER)
    )
    matched = combined.unionByName(carryover, allowMissingColumns=True)
    matched = matched.withColumn(
        output_col,
        next_match.over(descending_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return matched.filter(F.col(_OFFER).isNull()).select(*left.columns, output_col)
