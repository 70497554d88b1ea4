"""Validate table constraints, which Parquet does not enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.schemas import REJECT_COLUMN, REJECT_COLUMNS, REJECT_REASON, Table

MISSING = "missing"
MALFORMED = "malformed"
BAD_NUMBER = "bad_number"
TOO_LONG = "too_long"
OUT_OF_RANGE = "out_of_range"
LOAD_FAILURE_MESSAGE = "refuses the load"


def is_complete(df: DataFrame, table: Table) -> Column:
    """Return whether all required columns are non-null. Columns not yet present in ``df`` are ignored."""
    condition = F.lit(True)
    for name in _get_required_columns(df, table):
        condition &= F.col(name).isNotNull()
    return condition


def flag_missing(df: DataFrame, table: Table) -> DataFrame:
    """Flag rows with a null required column as rejected, recording the first such column."""
    first_missing = F.coalesce(
        *[
            F.when(F.col(name).isNull(), name)
            for name in _get_required_columns(df, table)
        ]
    )
    return df.withColumns(
        {
            REJECT_REASON: F.when(~is_complete(df, table), MISSING),
            REJECT_COLUMN: first_missing,
        }
    )


def is_accepted() -> Column:
    return F.col(REJECT_REASON).isNull()


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows not flagged as rejected, without the reject columns."""
    return df.filter(is_accepted()).drop(*REJECT_COLUMNS)


def find_first_violation(table: Table) -> Column:
    """Return the reason a row would fail a strict load and the offending column, or null for a valid row."""
    violations = [
        F.concat(
            REJECT_REASON, F.coalesce(F.concat(F.lit(" "), REJECT_COLUMN), F.lit(""))
        )
    ]
    violations += [
        F.when(F.octet_length(field.name) > field.max_bytes, f"{TOO_LONG} {field.name}")
        for field in table.fields
        if field.max_bytes is not None
    ]
    return F.coalesce(*violations)


def fail_on_rejects(df: DataFrame, table: Table) -> DataFrame:
    """Make the write of ``df`` fail if any row is rejected or has a string over the table's byte limits."""
    violation = find_first_violation(table)
    error = F.raise_error(
        F.concat(F.lit(f"{table.name} {LOAD_FAILURE_MESSAGE}: "), violation)
    )
    return df.withColumn(
        REJECT_REASON, F.when(violation.isNotNull(), error).cast("string")
    )


def _get_required_columns(df: DataFrame, table: Table) -> list[str]:
    return [name for name in table.required if name in df.columns]
