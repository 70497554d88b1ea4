"""A join that lets adaptive query execution split skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``summary`` that was just grouped by ``on``. Null keys match, as they do in grouping.

    A plain join would reuse the aggregation's partitioning, which prevents adaptive query execution from
    splitting a skewed key. Null-safe join keys hash differently, so both sides are shuffled for the join.
    """
    renamed = summary.withColumnsRenamed({name: f"_summary_{name}" for name in on})
    condition = [F.col(name).eqNullSafe(F.col(f"_summary_{name}")) for name in on]
    return df.join(renamed, condition, how).drop(*[f"_summary_{name}" for name in on])
