"""Test that warehouse tables change only through atomic, fully committed loads."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from playmart.commits import make_batch_load_id
from playmart.jobs import staging
from playmart.schemas import REJECT_REASON, Table, make_unconstrained_fields
from playmart.warehouse import Warehouse
from tests.builders import to_multiset, with_failing_column, frame

SCORES = Table(
    "scores",
    make_unconstrained_fields(name="string", score="bigint"),
    keeps_rejects=True,
)
SCORES_BY_NAME = Table(
    "scores_by_name", SCORES.fields, folders=("name",), by_load=False
)


def scores(spark, **scores_by_name):
    return frame(spark, "name score", scores_by_name.items())


def read_scores(warehouse, table=SCORES):
    return dict(to_multiset(warehouse.read(table), "name", "score").elements())


def list_data_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_missing_table_reads_as_empty(warehouse):
    assert not warehouse.exists(SCORES)
    assert warehouse.read(SCORES).dtypes[:2] == [
        ("name", "string"),
        ("score", "bigint"),
    ]
    assert (read_scores(warehouse), warehouse.loads(SCORES)) == ({}, {})


def test_replace_overwrites_table_and_is_visible_in_sql_views(spark, warehouse):
    warehouse.replace(SCORES, scores(spark, a=1))
    warehouse.replace(SCORES, scores(spark, b=2))
    warehouse.register_views()
    assert to_multiset(spark.sql("SELECT name, score FROM scores")) == {("b", 2): 1}


def test_previous_snapshot_remains_readable_after_replace(spark, warehouse):
    warehouse.replace(SCORES, scores(spark, a=1))
    snapshot_df = warehouse.read(SCORES)
    warehouse.replace(SCORES, snapshot_df.selectExpr("name", "score + 1 AS score"))
    assert (to_multiset(snapshot_df, "score"), read_scores(warehouse)) == (
        {(1,): 1},
        {"a": 2},
    )


def test_old_versions_are_vacuumed(spark, warehouse):
    for score in range(4):
        warehouse.replace(SCORES, scores(spark, a=score))
    table_dir = Path(urlparse(warehouse.location).path) / SCORES.name
    assert (
        len(list(table_dir.glob("part=*"))),
        len(list(table_dir.glob("commits/*.json"))),
    ) == (2, 2)


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, warehouse):
    warehouse.replace(SCORES, scores(spark, a=1), "first")
    for write_fn in (warehouse.replace, warehouse.append):
        with pytest.raises(SparkRuntimeException, match="made to fail"):
            write_fn(SCORES, with_failing_column(scores(spark, b=2), "score"), "second")
        assert (read_scores(warehouse), warehouse.loads(SCORES)) == (
            {"a": 1},
            {"first": 1},
        )
    warehouse.append(SCORES, scores(spark, b=2), "second")
    assert (read_scores(warehouse), warehouse.loads(SCORES)) == (
        {"a": 1, "b": 2},
        {"first": 1, "second": 2},
    )


def test_append_is_idempotent_per_load_id_even_for_empty_loads(spark, warehouse):
    warehouse.append(SCORES, scores(spark, a=1), "day:1")
    warehouse.append(SCORES, scores(spark, b=2).limit(0), "day:2")
    for load_id in ("day:1", "day:2"):
        warehouse.append(SCORES, scores(spark, c=3), load_id)
    assert (read_scores(warehouse), warehouse.loads(SCORES)) == (
        {"a": 1},
        {"day:1": 1, "day:2": 2},
    )


def test_commit_log_keeps_one_high_water_mark_per_stream(spark, warehouse):
    warehouse.append(SCORES, scores(spark, history=-1), "history")
    history_files = list_data_files(warehouse.read(SCORES))
    for stream_id, batch_id in [
        *[("a", batch_id) for batch_id in range(11)],
        ("ab", 0),
        ("a", 3),
        ("a", 10),
    ]:
        warehouse.append(
            SCORES,
            scores(spark, **{f"{stream_id}{batch_id}": batch_id}),
            make_batch_load_id(stream_id, batch_id),
        )
        warehouse.merge_pieces(SCORES, 4)
    assert warehouse.loads(SCORES) == {"history": 1, "a@10": 12, "ab@0": 13}
    assert to_multiset(warehouse.read(SCORES), "load_no") == {
        (load_no,): 1 for load_no in range(1, 14)
    }
    assert to_multiset(warehouse.read_loads(SCORES, ["a@2"]), "score") == {(2,): 1}
    assert (
        len(
            {
                file.parent
                for file in list_data_files(warehouse.read_loads(SCORES, ["a@10"]))
            }
        )
        == 1
    )
    data_files = list_data_files(warehouse.read(SCORES))
    assert (
        set(history_files) < set(data_files)
        and len({file.parent for file in data_files}) == 5
    )
    assert (
        max(data_files[0].parents[1].glob("commits/*.json")).read_text().count("@") == 2
    )


def test_rejects_are_committed_with_load_but_excluded_from_table(spark, warehouse):
    warehouse.replace(
        SCORES,
        frame(
            spark,
            f"name score {REJECT_REASON}",
            [("a", 1, None), ("b", None, "missing")],
        ),
    )
    assert read_scores(warehouse) == {"a": 1}
    assert to_multiset(warehouse.rejects(SCORES), "name", REJECT_REASON) == {
        ("b", "missing"): 1
    }


def test_partition_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    warehouse.replace_folders(SCORES_BY_NAME, scores(spark, a=1, b=2, c=3))
    unaffected_files = [
        path
        for path in list_data_files(warehouse.read(SCORES_BY_NAME))
        if path.parent.name == "name=a"
    ]
    warehouse.replace_folders(SCORES_BY_NAME, scores(spark, b=20, d=4), emptied=["c"])
    assert read_scores(warehouse, SCORES_BY_NAME) == {"a": 1, "b": 20, "d": 4}
    assert unaffected_files and all(path.exists() for path in unaffected_files)
    assert to_multiset(
        warehouse.read_folders(SCORES_BY_NAME, ["b", "it's"]), "score"
    ) == {(20,): 1}


def test_invalid_usage_raises_value_error(spark, warehouse):
    with pytest.raises(ValueError, match="warehouse name"):
        Warehouse(spark, "a; DROP DATABASE b")
    with pytest.raises(ValueError, match="load id"):
        warehouse.append(SCORES, scores(spark, a=1), "it's")
    warehouse.create(SCORES)
    with pytest.raises(ValueError, match="already exists"):
        warehouse.create(SCORES)
    with pytest.raises(ValueError, match="cannot be appended"):
        warehouse.append(SCORES_BY_NAME, scores(spark, a=1), "first")
