"""DataFrame and Arrow helpers for passing texts to NumPy, and for materializing and joining the results."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.scratch import materialize

# Texts are processed in slices of about this size, which bounds a task's arrays and keeps them in the CPU cache.
SLICE_BYTES = 1 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, keep: bool = False) -> DataFrame:
    """Materialize ``df`` as a compressed table in the shared folder, and clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, keep=keep, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_arrow_columns(
    df: DataFrame, func: Callable, schema: str, *input_cols: str | Column
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``func`` from Arrow arrays of ``input_cols`` (text column first)."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(*columns: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(func(*chunk), arrow_schema)
            for chunk in iter_slices(columns)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Marked non-deterministic only to stop Spark from evaluating the UDF a second time for a downstream filter.
    udf = F.arrow_udf(compute, spark_schema).asNondeterministic()
    result_col = temp_column_name()
    result_df = df.withColumn(result_col, udf(*input_cols))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def flat_map_texts(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` to the columns of ``df`` (text column first), producing any number of rows with ``schema``."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch.columns):
                yield to_record_batch(func(*chunk), arrow_schema)

    return df.mapInArrow(compute, schema)


def iter_slices(
    columns: Sequence[pa.Array], size: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield row slices with about ``size`` bytes in the first column. A longer text is never split."""
    lengths = pc.binary_length(columns[0]).fill_null(0).to_numpy()
    split_points = np.flatnonzero(np.diff(np.cumsum(lengths + 1) // size)) + 1
    for start, stop in pairwise([0, *split_points, len(lengths)]):
        yield [column.slice(start, stop - start) for column in columns]


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from one list, NumPy array or Arrow array per field of ``arrow_schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def bytes_to_matrix(
    byte_strings: pa.Array | pa.ChunkedArray, dtype: type
) -> np.ndarray:
    """Convert one or more equal-length byte strings to the rows of a matrix."""
    return np.frombuffer(b"".join(byte_strings.to_pylist()), dtype).reshape(
        len(byte_strings), -1
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def left_join_as_struct(
    left_df: DataFrame, join_keys: Sequence[Column], right_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``right_df`` as a struct, matching ``join_keys`` to its first columns. Return the result and struct name."""
    struct_col = temp_column_name()
    struct_df = right_df.select(F.struct(*right_df.columns).alias(struct_col))
    return (
        left_df.join(
            struct_df,
            [
                key == struct_df[struct_col][field]
                for key, field in zip(join_keys, right_df.columns)
            ],
            "left",
        ),
        struct_col,
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join so the narrow side of a join, which grows with the corpus, is never broadcast.

    This gives the same query plan on a sample as on the full corpus, and avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from a rewritten ``text``, if ``docs`` has that column."""
    dtypes = dict(docs.dtypes)
    return (
        docs.withColumn("n_chars", F.length("text").cast(dtypes["n_chars"]))
        if "n_chars" in dtypes
        else docs
    )
