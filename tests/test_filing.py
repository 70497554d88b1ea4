"""Test that compaction fills files to the target row count and shuffles each row once."""

import pytest
from pyspark.sql import functions as F

from playmart.jobs import staging, upkeep
from playmart.schemas import STAGING_EVENTS
from tests.builders import (
    to_multiset,
    make_event,
    make_events_df,
    make_record,
    make_records_df,
)
from tests.metering import metered


@pytest.mark.parametrize(
    "rows_per_file, sizes",
    [(700, [700, 700, 700, 700, 200]), (1000, [1000] * 3), (3000, [3000])],
)
def test_compaction_shuffles_once_and_fills_files_in_timestamp_order(
    spark, warehouse, rows_per_file, sizes
):
    timestamps = [
        None if i < 30 else (i * 7919 % 3000 - 100) * 1000 for i in range(3000)
    ]
    staging.stage_parsed(
        warehouse,
        make_events_df(spark, [make_event(ts=ts) for ts in timestamps]),
        make_records_df(spark, [make_record()]),
    )
    rows_before = to_multiset(warehouse.read(STAGING_EVENTS))
    with metered(spark) as stages:
        upkeep.compact_staged_events(warehouse, rows_per_file)
    assert sum(stage.shuffled_rows for stage in stages) < 2 * len(timestamps)
    assert to_multiset(warehouse.read(STAGING_EVENTS)) == rows_before
    ts_nulls_last = F.coalesce("ts", F.lit(1 << 60))
    file_stats_df = (
        warehouse.files(STAGING_EVENTS)
        .groupBy("file")
        .agg(F.min(ts_nulls_last), F.max(ts_nulls_last), F.count("*"))
    )
    file_stats = sorted(to_multiset(file_stats_df.drop("file")))
    assert [size for _, _, size in file_stats] == sizes
    assert all(
        earlier[1] < later[0] for earlier, later in zip(file_stats, file_stats[1:])
    )
