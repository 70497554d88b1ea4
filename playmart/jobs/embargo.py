"""Track retracted delivery dates so that jobs with automatic file discovery do not re-ingest them.

A stream may have unprocessed files from those dates, or may replay an unfinished batch. Streams and syncs therefore
skip these events until the dates are unblocked. Manually submitted loads are not filtered.
"""

from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.schemas import Table, make_unconstrained_fields
from playmart.warehouse import Warehouse

# One row per retracted date range; both bounds are inclusive.
RETRACTED_DELIVERIES = Table(
    "withdrawn_deliveries",
    make_unconstrained_fields(first_day="date", last_day="date"),
    by_load=False,
)


def is_delivered_between(
    first_day: date, last_day: date, log_date: Column | None = None
) -> Column:
    """Check whether ``log_date`` is between ``first_day`` and ``last_day`` inclusive; false if it is null."""
    return F.coalesce(
        (F.col("log_date") if log_date is None else log_date).between(
            first_day, last_day
        ),
        F.lit(False),
    )


def get_retracted_ranges(warehouse: Warehouse) -> set[tuple[date, date]]:
    rows = (
        warehouse.read(RETRACTED_DELIVERIES).collect()
        if warehouse.exists(RETRACTED_DELIVERIES)
        else []
    )
    return set(map(tuple, rows))


def exclude_retracted(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Filter out rows from retracted deliveries. Rows are kept if ``log_date`` is null or the column is missing."""
    for date_range in (
        get_retracted_ranges(warehouse) if "log_date" in df.columns else ()
    ):
        df = df.filter(~is_delivered_between(*date_range))
    return df


def block_deliveries(warehouse: Warehouse, first_day: date, last_day: date) -> None:
    """Block future ingestion of the deliveries from ``first_day`` through ``last_day``."""
    _write_retracted_ranges(
        warehouse, get_retracted_ranges(warehouse) | {(first_day, last_day)}
    )


def unblock_deliveries(warehouse: Warehouse, first_day: date, last_day: date) -> None:
    """Allow corrected deliveries for these dates to be ingested. Retracted or skipped rows are not restored."""
    blocked_ranges = get_retracted_ranges(warehouse)
    one_day = timedelta(1)
    ranges_before = {
        (start, min(end, first_day - one_day))
        for start, end in blocked_ranges
        if start < first_day
    }
    _write_retracted_ranges(
        warehouse,
        ranges_before
        | {
            (max(start, last_day + one_day), end)
            for start, end in blocked_ranges
            if end > last_day
        },
    )


def _write_retracted_ranges(
    warehouse: Warehouse, ranges: set[tuple[date, date]]
) -> None:
    if ranges != get_retracted_ranges(warehouse):
        bound_arrays = [
            pa.array([date_range[i] for date_range in ranges], pa.date32())
            for i in (0, 1)
        ]
        ranges_df = warehouse.spark.createDataFrame(
            pa.table(bound_arrays, RETRACTED_DELIVERIES.columns)
        )
        warehouse.replace(RETRACTED_DELIVERIES, ranges_df.coalesce(1))
