"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from playmart import scratch
from playmart.jobs import summaries
from playmart.operators.bloom import apply_bloom_filter
from playmart.operators.joins import join_summary
from playmart.plans import audits, loads, reports
from playmart.sources import extracts
from playmart.sources.json_records import parse_log_lines
from playmart.star import dimensions, fact
from tests.builders import (
    to_epoch_ms,
    make_event,
    make_events_df,
    make_record,
    make_records_df,
)

LAZY_PLAN_BUILDERS = [
    loads.build_songplays_exact,
    loads.artists_one_per_id,
    reports.id_sum_top_users,
    reports.plays_total,
    reports.plays_by_level,
    reports.plays_top_users,
    reports.plays_top_days,
    reports.unique_songs_per_hour,
    reports.song_peak_time,
    reports.plays_calendar_rollup,
    reports.top_artists_by_location,
    reports.plays_by_artist_origin,
    reports.catalogue_reach,
    reports.user_listening_profile,
    reports.session_summary,
    audits.log_key_drift,
    audits.check_not_null,
    audits.check_foreign_keys,
    audits.match_rate_daily,
    audits.unmatched_songs,
    audits.profile_staging,
]


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys, configure):
    """Disable automatic broadcast joins and return a function that captures a DataFrame's physical plan."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def small_skew(configure):
    """Lower the AQE thresholds so that a few thousand rows count as a skewed partition."""
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


@pytest.mark.parametrize("plan", LAZY_PLAN_BUILDERS, ids=lambda plan: plan.__name__)
def test_plans_avoid_python_udfs_cross_joins_and_broadcasts(
    spark, data_dir, plan_of, plan
):
    assert not re.search(
        "Python|Cartesian|NestedLoop|Broadcast", plan_of(plan(spark, data_dir))
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, data_dir, plan_of):
    [scan] = re.findall(
        ".*listen_events.*", plan_of(reports.plays_by_level(spark, data_dir))
    )
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert columns == [
        "artist",
        "length",
        "level",
        "session_id",
        "song",
        "ts",
        "user_id",
    ]
    assert "IsNotNull(artist)" in scan.partition("PushedFilters")[2]


def test_time_dimension_reads_all_event_columns_only_for_rejects(
    spark, data_dir, plan_of
):
    plan = plan_of(
        dimensions.build_time_candidates(extracts.listen_events(spark, data_dir))
    )
    timestamp_scan, rejects_scan = re.findall(
        r"PushedFilters: (.*?),?\s+ReadSchema: (\S+)", plan
    )
    assert timestamp_scan[1] == "struct<ts:bigint>" and "IsNull(ts)" in rejects_scan[0]


def test_json_is_parsed_once_without_shuffle(spark, data_dir, plan_of):
    parsed_df = parse_log_lines(
        spark.read.parquet(f"{data_dir}/log_lines.parquet"),
        extracts.log_paths(spark, data_dir),
    )
    plan = plan_of(parsed_df.filter("reject_reason IS NULL AND user_id > 0"))
    assert plan.count("from_json") == 1 and "Exchange" not in plan


def test_parser_codegen_stays_below_jit_method_size_limit(
    spark, data_dir, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    parse_log_lines(
        extracts.log_lines(spark, data_dir), extracts.log_paths(spark, data_dir)
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize("match", [fact.plays, fact.unmatched_events])
def test_song_join_splits_skewed_partition(spark, plan_of, small_skew, match):
    songs = [f"Song {i}" if i % 3 else "Dawn" for i in range(6000)]
    events = [
        make_event(song=song, ts=i * 7919, user_id=i * 104_729)
        for i, song in enumerate(songs)
    ]
    result_df = match(
        make_events_df(spark, events),
        make_records_df(spark, [make_record(title=song) for song in set(songs)]),
    )
    assert len(result_df.collect()) == (len(events) if match is fact.plays else 0)
    assert "skew=true" in plan_of(result_df)


def test_join_summary_splits_skewed_partition(spark, plan_of, small_skew):
    numbers_df = spark.range(0, 30_000, numPartitions=8)
    skewed_df = numbers_df.selectExpr(
        "IF(id % 2 = 0, NULL, id % 500) AS key", "xxhash64(id) AS value"
    )
    joined_df = join_summary(
        skewed_df, skewed_df.groupBy("key").agg(F.max("value")), ["key"]
    )
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "words, most_strangers", [(1 << 20, 2), (250, 1000), (1, 99_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, words, most_strangers
):
    filtered_df = apply_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 100), ["id"], words
    )
    match_count, row_count = filtered_df.agg(
        F.count_if(F.col("id") % 100 == 0), F.count("*")
    ).first()
    assert match_count == 1000 and row_count - match_count <= most_strangers


def test_bloom_filter_prunes_large_catalogue_to_records_matching_small_batch(
    spark, plan_of
):
    catalogue_df = spark.range(200_000).selectExpr(
        "'Ava' AS artist_name", "'Song ' || id AS title", "200.4 AS duration"
    )
    events_df = make_events_df(
        spark,
        [
            make_event(song=song)
            for song in ("Song 7", "Song 7", "Song 123456", "Unknown", None)
        ],
    )
    filtered_df = fact.bloom_filter_records(events_df, catalogue_df)
    assert "Exchange" not in plan_of(filtered_df).partition("Range")[0]
    assert sorted(row.title for row in filtered_df.collect()) == [
        "Song 123456",
        "Song 7",
    ]


def test_read_folders_prunes_unselected_partitions(spark, warehouse):
    plays_df = fact.plays(
        make_events_df(spark, [make_event(), make_event(ts=to_epoch_ms("2025-01-07"))]),
        make_records_df(spark, [make_record()]),
    )
    summaries.refresh_daily_plays(warehouse, plays_df, "first")
    single_day_df = warehouse.read_folders(
        summaries.DAILY_LISTENER_PLAYS, ["2025-01-07"]
    )
    assert {Path(uri).parent.name for uri in single_day_df.inputFiles()} == {
        "play_date=2025-01-07"
    }


def test_small_json_extract_is_repartitioned_to_default_parallelism(spark, data_dir):
    assert (
        extracts.log_lines(spark, data_dir).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_job_removes_only_its_own_scratch_files(spark):
    def input_files_exist(df):
        return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())

    existing_df = scratch.materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), scratch.discarding_scratch():
        job_df = scratch.materialize(existing_df)
        assert input_files_exist(job_df)
        raise ZeroDivisionError
    assert input_files_exist(existing_df) and not input_files_exist(job_df)


def make_session_stub(master, scratch_dir):
    context = SimpleNamespace(
        master=master, applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={scratch.SCRATCH_DIR_CONFIG_KEY: scratch_dir}
    )


def test_scratch_path_uses_and_requires_shared_directory_on_cluster():
    assert scratch.new_scratch_path(
        make_session_stub("yarn", "hdfs:///shared/")
    ).startswith("hdfs:///shared/playmart-app-1/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_session_stub("yarn", None))
