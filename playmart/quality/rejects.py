"""Counts of the rows rejected by committed loads."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.schemas import CORE_TABLES, REJECT_COLUMN, REJECT_REASON, Table
from playmart.warehouse import Warehouse


def count_rejects(
    warehouse: Warehouse, tables: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Count the rejected rows for each of the stored ``tables``, by reason and failing column."""
    rejects = [
        warehouse.rejects(table).select(
            F.lit(table.name).alias("table_name"),
            F.col(REJECT_REASON).alias("reason"),
            F.col(REJECT_COLUMN).alias("column_name"),
        )
        for table in tables
    ]
    return (
        reduce(DataFrame.unionByName, rejects)
        .groupBy(*rejects[0].columns)
        .agg(F.count("*").alias("rejected"))
    )
