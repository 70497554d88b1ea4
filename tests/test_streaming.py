"""Test that streaming jobs ingest new files and recover from a stop or crash without data loss or duplicates."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from playmart.jobs import incremental
from playmart.jobs.distinct_events import DISTINCT_EVENTS
from playmart.jobs.listening_sessions import LISTENING_SESSIONS
from playmart.jobs.summaries import HOURLY_PLAYS, TRENDING_ARTISTS
from playmart.plans.expected import load_expected_sql
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, USERS
from playmart.sources import extracts
from playmart.sources.files import stream_lines
from playmart.streaming import jobs
from playmart.streaming.runner import (
    StreamOptions,
    replay_deliveries,
    start_batch_loads,
)
from tests.builders import (
    LOG_PATHS,
    to_multiset,
    make_event,
    make_events_df,
    make_log_line,
    make_record,
    make_records_df,
    write_file,
)
from tests.comparing import assert_same_table, run_sql
from tests.odd_extracts import write_edge_case_extracts


def test_lines_from_new_files_are_staged_exactly_once(spark, warehouse, tmp_path):
    def stage_available_files():
        lines_df = stream_lines(spark, str(tmp_path / "logs"))
        jobs.stage_events(
            warehouse, lines_df, StreamOptions(str(tmp_path / "progress")), LOG_PATHS
        ).awaitTermination()
        return sorted(
            to_multiset(warehouse.read(STAGING_EVENTS), "user_id", "line_no").elements()
        )

    # The second line is deliberately malformed so that it is rejected.
    write_file(
        tmp_path / "logs/01/a.json",
        "\n".join([make_log_line(user_id=1), "{cut", make_log_line(user_id=1)]),
    )
    assert stage_available_files() == [(1, 1), (1, 3)]
    write_file(tmp_path / "logs/02/deeper/b.json", "\n" + make_log_line(user_id=2))
    assert (
        stage_available_files() == stage_available_files() == [(1, 1), (1, 3), (2, 2)]
    )
    assert to_multiset(warehouse.rejects(STAGING_EVENTS), "line_no") == {(2,): 1}


def test_batch_replay_after_post_commit_crash_is_idempotent(spark, warehouse, tmp_path):
    events_df = make_events_df(spark, [make_event()] * 3)
    records_df = make_records_df(spark, [make_record()])
    events_df.write.parquet(str(tmp_path / "events"))
    stream_df = spark.readStream.schema(events_df.schema).parquet(
        str(tmp_path / "events")
    )
    options = StreamOptions(str(tmp_path / "progress"))

    def commit_and_crash(batch_df, load_id):
        incremental.append_plays(warehouse, batch_df, records_df, load_id)
        raise RuntimeError("made to crash")

    with pytest.raises(StreamingQueryException, match="made to crash"):
        start_batch_loads(stream_df, options, commit_and_crash).awaitTermination()
    jobs.songplays(warehouse, stream_df, options, records_df).awaitTermination()
    assert warehouse.read(SONGPLAYS).count() == 3


def test_running_stream_upserts_latest_user_records(spark, warehouse, tmp_path):
    landing_path = str(tmp_path / "events")
    initial_df = make_events_df(spark, [make_event(ts=2, level="paid")])
    initial_df.write.parquet(landing_path)
    options = StreamOptions(str(tmp_path / "progress"), interval="100 milliseconds")
    query = jobs.users(
        warehouse,
        spark.readStream.schema(initial_df.schema).parquet(landing_path),
        options,
    )
    try:
        query.processAllAvailable()
        make_events_df(spark, [make_event(ts=1), make_event(user_id=2)]).coalesce(
            1
        ).write.mode("append").parquet(landing_path)
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(warehouse.read(USERS), "u_id", "u_level") == {
        (1, "paid"): 1,
        (2, "free"): 1,
    }


@pytest.mark.parametrize(
    "job, table, sql_name",
    [
        (jobs.hourly_plays, HOURLY_PLAYS, "hourly_plays"),
        (jobs.trending_artists, TRENDING_ARTISTS, "trending_artists"),
        (jobs.distinct_events, DISTINCT_EVENTS, "distinct_events"),
        (jobs.sessions, LISTENING_SESSIONS, "listening_sessions"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_results_are_independent_of_arrival_order(
    spark, warehouse, tmp_path, job, table, sql_name
):
    write_edge_case_extracts(tmp_path)
    events_df = extracts.listen_events(spark, str(tmp_path))
    if job in (jobs.hourly_plays, jobs.trending_artists):
        job = partial(job, records=extracts.song_records(spark, str(tmp_path)))
    replay_deliveries(
        [events_df.filter(f"pmod(hash(*), 3) = {bucket}") for bucket in range(3)],
        partial(job, warehouse),
    )
    actual_df = warehouse.read(table).select(*table.columns)
    assert_same_table(
        actual_df.toArrow(), run_sql(load_expected_sql(sql_name), tmp_path)
    )


def test_recreated_checkpoint_directory_does_not_skip_batches(
    spark, warehouse, tmp_path
):
    for user_id in (1, 2):
        write_file(tmp_path / f"logs-{user_id}/a.json", make_log_line(user_id=user_id))
        lines_df = stream_lines(spark, str(tmp_path / f"logs-{user_id}"))
        jobs.stage_events(
            warehouse, lines_df, StreamOptions(str(tmp_path / "progress")), LOG_PATHS
        ).awaitTermination()
        (tmp_path / "progress").rename(tmp_path / f"progress-{user_id}")
    assert to_multiset(warehouse.read(STAGING_EVENTS), "user_id") == {(1,): 1, (2,): 1}
