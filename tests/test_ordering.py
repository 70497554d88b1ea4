"""Tests that partitioned ordering matches a global sort regardless of partition boundaries."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from playmart.operators import ordering
from playmart.operators.numbering import with_position_by_histogram
from playmart.operators.ordering import (
    sort_into_partitions,
    with_adjacent_rows,
    with_row_number_per_key,
    with_position,
)
from playmart.star import fact
from tests.builders import (
    to_multiset,
    make_event,
    make_events_df,
    frame,
    make_record,
    make_records_df,
)

SORT_COLUMNS = ["key", "value"]


def nulls_last(row):
    return [(value is None, value) for value in row]


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: one hot key holds half of them, and duplicates of one row exceed a full block."""
    rng = random.Random(1)
    skewed_rows = [
        (rng.choice([5, rng.randrange(40)]), rng.choice([None, *range(50)]))
        for _ in range(8000)
    ]
    skewed_rows += [(7, 3)] * (ordering.BLOCK_ROWS + 10)
    rng.shuffle(skewed_rows)
    return skewed_rows


@pytest.fixture
def sliced(spark, rows, many_slices):
    return sort_into_partitions(
        frame(spark, "key value", rows).repartition(6), SORT_COLUMNS
    )


def test_positions_follow_sort_order_without_gaps(sliced, rows):
    positioned_rows = (
        with_position(sliced, "position").select("position", *SORT_COLUMNS).collect()
    )
    assert sorted(map(tuple, positioned_rows)) == [
        (index, *row) for index, row in enumerate(sorted(rows, key=nulls_last))
    ]


def test_hot_keys_and_duplicate_rows_do_not_skew_partitions(sliced, rows):
    assert (
        max(row["count"] for row in sliced.groupBy("_slice").count().collect())
        < len(rows) / 5
    )


def test_row_numbers_restart_per_key_and_continue_across_partitions(sliced, rows):
    rows_by_key = groupby(sorted(rows, key=nulls_last), lambda row: row[0])
    expected = {
        (*row, row_number): 1
        for _, group in rows_by_key
        for row_number, row in enumerate(group, 1)
    }
    assert (
        to_multiset(
            with_row_number_per_key(sliced, ["key"], "number"), *SORT_COLUMNS, "number"
        )
        == expected
    )


def test_adjacent_rows_cross_block_boundaries_but_not_keys(sliced, rows):
    sorted_rows = sorted(rows, key=nulls_last)

    def get_adjacent_value(index, offset):
        exists = (
            0 <= index + offset < len(sorted_rows)
            and sorted_rows[index + offset][0] == sorted_rows[index][0]
        )
        return (sorted_rows[index + offset][1],) if exists else None

    expected = {
        (index, get_adjacent_value(index, -1), get_adjacent_value(index, 1)): 1
        for index in range(len(sorted_rows))
    }
    assert (
        to_multiset(
            with_adjacent_rows(sliced, ["key"], ["value"]),
            "position",
            "previous",
            "following",
        )
        == expected
    )


@pytest.mark.parametrize("crowd_rows", [1, 10**6], ids=["crowds_are_cut", "no_crowds"])
def test_histogram_positions_follow_sort_order_and_skip_null_leading_keys(
    spark, rows, many_slices, crowd_rows
):
    wide_range_rows = [((key - 9) * 20_000, value) for key, value in rows] + [
        (-(2**62), 1),
        (2**62, 1),
    ]
    input_df = frame(
        spark, "key value", wide_range_rows + [(None, 1)] * 50
    ).repartition(6)
    positioned_df = with_position_by_histogram(
        input_df,
        F.col("key"),
        ["value"],
        "position",
        least_rows=1,
        crowd_rows=crowd_rows,
    )
    expected = {
        (*row, index): 1
        for index, row in enumerate(sorted(wide_range_rows, key=nulls_last))
    }
    assert to_multiset(positioned_df) == expected | {(None, 1, None): 50}
    max_partition_rows = max(
        to_multiset(
            positioned_df.filter("position >= 0"), F.spark_partition_id()
        ).values()
    )
    assert (max_partition_rows < len(rows) / 4) == (crowd_rows == 1)


def test_histogram_positions_use_one_shuffle_without_sampling_or_materialization(spark):
    numbers_df = spark.range(100_000).selectExpr("id * 7919 % 100000 AS value")
    positioned_df = with_position_by_histogram(
        numbers_df, F.expr("value div 3"), ["value"], "position"
    )
    plan = positioned_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange") == 1
        and "rangepartitioning" not in plan
        and not positioned_df.inputFiles()
    )
    partition_counts = (
        positioned_df.filter("position = value")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row[1] for row in partition_counts) == 100_000 and all(
        abs(row[1] - 20_000) < 3 for row in partition_counts
    )


def test_play_ids_do_not_depend_on_input_partitioning(spark, many_slices):
    rng = random.Random(2)
    events = [
        make_event(ts=rng.randrange(5) * 1000, user_id=rng.choice([1, 2, None]))
        for _ in range(300)
    ]
    records_df = make_records_df(spark, [make_record(), make_record(song_id="S2")])
    results = [
        to_multiset(
            fact.with_dense_ids(
                fact.build_play_candidates(
                    make_events_df(spark, input_events).repartition(num_partitions),
                    records_df,
                )
            )
        )
        for input_events, num_partitions in ((events, 1), (events[::-1], 7))
    ]
    ids = sorted(row[0] for row in results[0].elements() if row[0] is not None)
    assert results[0] == results[1]
    assert ids == list(range(2 * sum(row["user_id"] is not None for row in events)))
