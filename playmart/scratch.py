"""Materialize intermediate results in the cluster's shared scratch directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# This thread's stack of discarding_scratch scopes, outermost first. Each lists the DataFrames to delete on exit.
_blocks: ContextVar[tuple[list[DataFrame], ...]] = ContextVar("blocks", default=())
_SCRATCH_DIR_ATTR = "_scratch_folder"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch directory, grouped by application id to simplify cleanup."""
    return f"{_get_scratch_dir(spark)}/playmart-{spark.sparkContext.applicationId}/{uuid4().hex}"


def materialize(
    df: DataFrame, keep: bool = False, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet in the scratch directory and read it back.

    This truncates the lineage and gives Spark accurate size statistics. A join then broadcasts the result if it
    is small, and otherwise reshuffles both sides, the only plan shape in which Spark can split a skewed key.
    With ``keep``, the data outlives the innermost :func:`discarding_scratch` scope and can serve as its result.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.mode("errorifexists").parquet(path, compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    vars(materialized_df)[_SCRATCH_DIR_ATTR] = path
    if scopes := _blocks.get()[: -1 if keep else None]:
        scopes[-1].append(materialized_df)
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        if path := vars(df).pop(_SCRATCH_DIR_ATTR, None):
            spark = df.sparkSession
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


@contextmanager
def discarding_scratch() -> Iterator[None]:
    """Delete the data that :func:`materialize` wrote in this scope on exit. Also usable as a decorator.

    Intended for work whose result is committed to a table or materialized with ``keep``. A DataFrame that
    depends on the other intermediate results must not be used outside the scope.
    """
    materialized_dfs = []
    token = _blocks.set((*_blocks.get(), materialized_dfs))
    try:
        yield
    finally:
        _blocks.reset(token)
        delete_materialized(*materialized_dfs)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage between the steps of an iterative algorithm."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_scratch_dir(df.sparkSession))
    return df.checkpoint()


def _get_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return sc.getCheckpointDir()
