"""Tests for row counts after append-mode loads."""

from playmart.plans import loads
from playmart.schemas import SONGPLAYS
from tests.builders import to_multiset
from tests.metering import metered


def test_distinct_play_id_count_is_exact_without_shuffling_every_id(spark, warehouse):
    def make_plays_df(ids_df):
        null_columns = [
            f"CAST(NULL AS {field.type}) AS {field.name}"
            for field in SONGPLAYS.fields[1:]
        ]
        return ids_df.selectExpr("id AS sp_id", *null_columns)

    warehouse.append(
        SONGPLAYS,
        make_plays_df(spark.range(-100, 9900).union(spark.range(63, 65))),
        "first",
    )
    warehouse.append(
        SONGPLAYS,
        make_plays_df(
            spark.range(9000, 20_000).union(spark.range(1 << 40, (1 << 40) + 1))
        ),
        "second",
    )
    with metered(spark) as stages:
        counts = to_multiset(loads._count_rows_after_runs(warehouse, SONGPLAYS, 2))
    assert counts == {
        (1, "songplays", 10_002, 10_000): 1,
        (2, "songplays", 21_003, 20_101): 1,
    }
    assert sum(stage.shuffled_rows for stage in stages) < 1000
