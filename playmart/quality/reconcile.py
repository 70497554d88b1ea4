"""Reconciliation of two stored star schemas, for validating a migration or previewing a reload."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, STAR_TABLES, TIME, USERS, Table
from playmart.warehouse import Warehouse

_KEY_TYPES = {
    "start_time": "timestamp_ntz",
    "user_id": "bigint",
    "session_id": "bigint",
    "catalogue_id": "string",
}
# The key columns used to group each table's differences.
_KEY_COLUMNS = {
    SONGPLAYS: {
        "start_time": "sp_start_time",
        "user_id": "sp_user_id",
        "session_id": "sp_session_id",
    },
    USERS: {"user_id": "u_id"},
    SONGS: {"catalogue_id": "s_id"},
    ARTISTS: {"catalogue_id": "a_id"},
    TIME: {"start_time": "t_start_time"},
}


def reconcile_warehouses(old: Warehouse, new: Warehouse) -> DataFrame:
    """Return one row per star table and key whose rows differ between the warehouses, without modifying either.

    Rows are compared exactly on all declared columns except the play id. The comparison is null-safe and counts
    duplicates. ``old_rows`` and ``new_rows`` are the key's row counts, and ``common_rows`` is the number of matching
    pairs. ``change`` is added, removed or changed. Key columns that do not apply to a table are null.
    """
    for warehouse in (old, new):
        warehouse.require(*STAR_TABLES)
    return reduce(
        DataFrame.union,
        [_diff_table(table, old.read(table), new.read(table)) for table in STAR_TABLES],
    )


def count_changes(differences: DataFrame) -> DataFrame:
    """Count the affected keys and the rows present on only one side, by table and change type."""
    return differences.groupBy("table_name", "change").agg(
        F.count("*").alias("keys"),
        F.sum(F.col("old_rows") - F.col("common_rows")).alias("only_old_rows"),
        F.sum(F.col("new_rows") - F.col("common_rows")).alias("only_new_rows"),
    )


def _diff_table(table: Table, old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff a table by unioning both sides and counting by full row, then by key. A join would fan out on duplicates."""
    compare_columns = [name for name in table.columns if name != "sp_id"]
    unioned = old.select(*compare_columns, F.lit(True).alias("is_old")).union(
        new.select(*compare_columns, F.lit(False))
    )
    row_counts = unioned.groupBy(*compare_columns).agg(
        F.count_if("is_old").alias("old"), F.count_if(~F.col("is_old")).alias("new")
    )
    key_counts = row_counts.groupBy(
        *[F.col(column).alias(name) for name, column in _KEY_COLUMNS[table].items()]
    ).agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        F.sum(F.least("old", "new")).alias("common_rows"),
    )
    change = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    key_columns = [
        (F.col(name) if name in _KEY_COLUMNS[table] else F.lit(None)).cast(dtype)
        for name, dtype in _KEY_TYPES.items()
    ]
    return key_counts.filter(
        F.greatest("old_rows", "new_rows") > F.col("common_rows")
    ).select(
        F.lit(table.name).alias("table_name"),
        *[value.alias(name) for value, name in zip(key_columns, _KEY_TYPES)],
        change.alias("change"),
        "old_rows",
        "new_rows",
        "common_rows",
    )
