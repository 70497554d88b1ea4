"""Exact profiling of every column in a table, using one scan and one large shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column, even for an empty table, with its null count, range, distinct count and mode.

    Numbers are compared at full precision and reported as doubles; NaN is a single value greater than all others, and
    negative zero equals zero. Other types are compared and reported as strings. Ties for the mode are broken by the
    smallest value, and the ratio of ``top_rows`` to ``row_count`` shows how skewed a join on the column would be.
    Values are partially aggregated before the shuffle, so a dominant value does not skew the profiling itself.
    """
    types = {field.name: _get_comparison_type(field.dataType) for field in df.schema}
    # Unpivot into one slot column per comparison type. Each value fills its type's slot and leaves the others null.
    slots = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(
            dict.fromkeys(["string", "double", *types.values()])
        )
    }

    def build_cell(name: str, value: Column) -> Column:
        values = [
            (value if dtype == types[name] else F.lit(None))
            .cast(dtype)
            .alias(slots[dtype])
            for dtype in slots
        ]
        return F.struct(F.lit(name).alias("column_name"), *values)

    renamed = df.toDF(*[f"column_{index}" for index in range(len(types))])
    unpivoted = renamed.select(
        F.inline(F.array(*map(build_cell, types, map(F.col, renamed.columns))))
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(
        F.count("*").alias("copies")
    )
    placeholders = df.sparkSession.range(1).select(
        F.inline(F.array(*[build_cell(name, F.lit(None)) for name in types])), "id"
    )

    text = F.col(slots["string"])
    value = F.struct(*slots.values())
    is_not_null = F.greatest(*map(F.isnotnull, slots.values()))
    summary = (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.when(~is_not_null, F.col("copies"))).alias("null_rows"),
            F.count_if(is_not_null).alias("distinct_values"),
            F.min(F.when(is_not_null, value)).alias("min"),
            F.max(F.when(is_not_null, value)).alias("max"),
            F.min(
                F.when(
                    is_not_null,
                    F.struct((-F.col("copies")).alias("rarity"), *slots.values()),
                )
            ).alias("top"),
            F.sum((text == "").cast("int") * F.col("copies")).alias("empty_rows"),
        )
    )

    def get_numeric_value(stat: str) -> Column:
        return F.coalesce(
            *[
                F.col(stat)[slot].cast("double")
                for dtype, slot in slots.items()
                if dtype != "string"
            ]
        )

    return summary.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "row_count",
        "null_rows",
        "distinct_values",
        F.coalesce(-F.col("top.rarity"), F.lit(0)).alias("top_rows"),
        *[
            get_numeric_value(stat).alias(f"{stat}_number")
            for stat in ("min", "max", "top")
        ],
        *[
            F.col(stat)[slots["string"]].alias(f"{stat}_text")
            for stat in ("min", "max", "top")
        ],
        "empty_rows",
    )


def _get_comparison_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "bigint"
    return data_type.simpleString() if isinstance(data_type, NumericType) else "string"
