"""End-to-end tests from nested JSON directories to reports. The corrupt lines and files are synthetic."""

import json
import re

import pytest
from pyspark.errors import SparkRuntimeException

from playmart.__main__ import main
from playmart.jobs import nightly, staging
from playmart.jobs.loading import LoadOptions
from playmart.schemas import REJECT_REASON, REJECT_SOURCE, STAGING_EVENTS, STAGING_SONGS
from tests.builders import (
    LOG_PATHS,
    to_epoch_ms,
    to_multiset,
    make_files_df,
    make_lines_df,
    make_log_line,
    make_song_json,
    write_file,
)


@pytest.fixture
def sources(tmp_path):
    logs_dir = tmp_path / "logs"
    songs_dir = tmp_path / "songs"
    write_file(
        logs_dir / "2025/01/06.json",
        "\n".join(
            [make_log_line(), "", make_log_line()[:30], make_log_line(user_id="2")]
        ),
    )
    write_file(
        logs_dir / "2025/02/07.json",
        make_log_line(ts=to_epoch_ms("2025-02-07"), level="paid", song="Dusk") + "\n",
    )
    write_file(songs_dir / "A/A/1.json", make_song_json())
    write_file(
        songs_dir / "A/B/2.json",
        make_song_json(song_id="S2", title="Dusk").replace(", ", ",\n"),
    )
    write_file(songs_dir / "B/3.json", "")
    return str(logs_dir), str(songs_dir)


def counts(report_df):
    return {
        (report, label): value
        for report, label, value in report_df.collect()
        if report.startswith("plays")
    }


def test_nightly_job_is_idempotent(spark, warehouse, sources):
    for _ in range(2):
        assert counts(nightly.run_etl(spark, *sources, warehouse.name, LOG_PATHS)) == {
            ("plays_total", "all"): 3,
            ("plays_by_level", "free"): 2,
            ("plays_by_level", "paid"): 1,
            ("plays_top_users", "1"): 2,
            ("plays_top_users", "2"): 1,
            ("plays_top_days", "6"): 2,
            ("plays_top_days", "7"): 1,
        }


def test_second_run_in_append_mode_multiplies_play_count_by_five(
    spark, warehouse, sources
):
    for _ in range(2):
        report_df = nightly.run_etl(
            spark, *sources, warehouse.name, LOG_PATHS, LoadOptions(append=True)
        )
    assert counts(report_df)["plays_total", "all"] == 15


def test_cli_loads_reports_and_resets(warehouse, sources, tmp_path, capsys):
    def run_cli(*args):
        main([warehouse.name, "--location", warehouse.location, *args])
        return [
            re.findall(r"[^|\s]+", line)
            for line in capsys.readouterr().out.splitlines()
        ]

    mapping_file = tmp_path / "paths.json"
    mapping_file.write_text(json.dumps({"jsonpaths": list(LOG_PATHS.values())}))
    source_args = [
        "--logs",
        sources[0],
        "--songs",
        sources[1],
        "--log-paths",
        str(mapping_file),
    ]
    load_output = run_cli("load", *source_args)
    assert ["plays_total", "all", "3"] in load_output and [
        "staging_songs",
        "malformed",
        "NULL",
        "1",
    ] in load_output
    assert ["songplays", "9", "7", "0"] in run_cli("reset")
    assert ["staging_events", "2", "4", "3", "1"] in run_cli("stage", *source_args)
    assert ["songplays", "3", "3"] in run_cli("star", "--run-id", "monday")
    assert run_cli("report") == load_output
    assert ["staging_songs", "malformed", "NULL", "2"] in run_cli(
        "merge", *source_args, "--load-id", "again"
    )


def test_staging_audits_every_record_and_stores_rejects(warehouse, sources):
    audit_df = staging.stage_source_folders(
        warehouse, sources[0], LOG_PATHS, sources[1]
    )
    assert set(to_multiset(audit_df)) == {
        ("staging_events", 2, 4, 3, 1),
        ("staging_songs", 3, 3, 2, 1),
    }
    [rejected_line] = warehouse.rejects(STAGING_EVENTS).collect()
    assert rejected_line.file_path.endswith("2025/01/06.json")
    assert (
        rejected_line.line_no,
        rejected_line[REJECT_REASON],
        rejected_line[REJECT_SOURCE],
    ) == (3, "malformed", make_log_line()[:30])
    [rejected_file] = warehouse.rejects(STAGING_SONGS).collect()
    assert (
        rejected_file.file_path.endswith("B/3.json")
        and rejected_file[REJECT_REASON] == "malformed"
    )


def test_audit_reads_each_source_once_and_counts_files_without_records(
    spark, warehouse
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines_df = make_lines_df(spark, [make_log_line(), "", "{"]).union(
        make_lines_df(spark, [" "], "blank.json")
    )
    lines_df, files_df = (
        df.mapInArrow(count_rows, df.schema)
        for df in (lines_df, make_files_df(spark, [make_song_json(), ""]))
    )
    options = LoadOptions(append=True, load_id="monday")
    audit_df = staging.stage_with_audit(
        warehouse, lines_df, LOG_PATHS, files_df, options
    )
    assert set(to_multiset(audit_df)) == {
        ("staging_events", 2, 2, 1, 1),
        ("staging_songs", 2, 2, 1, 1),
    }
    retry_audit_df = staging.stage_with_audit(
        warehouse, lines_df, LOG_PATHS, files_df, options
    )
    assert (
        to_multiset(retry_audit_df.drop("files")) == to_multiset(audit_df.drop("files"))
        and rows_read.value == 6
    )


def test_one_invalid_line_fails_strict_load(spark, warehouse):
    strict_options = LoadOptions(strict=True)
    staging.stage_events(
        warehouse, make_lines_df(spark, [make_log_line()]), LOG_PATHS, strict_options
    )
    with pytest.raises(
        SparkRuntimeException,
        match="staging_events refuses the load: bad_number status",
    ):
        staging.stage_events(
            warehouse,
            make_lines_df(spark, [make_log_line(), make_log_line(status="OK")]),
            LOG_PATHS,
            strict_options,
        )
    assert warehouse.read(STAGING_EVENTS).count() == 1


def test_only_files_with_invalid_lines_are_rejected(spark, warehouse):
    lines_df = (
        make_lines_df(spark, [make_log_line(), "", make_log_line()], "good.json")
        .union(make_lines_df(spark, [make_log_line(), "{", "{"], "bad.json"))
        .union(make_lines_df(spark, [" "], "blank.json"))
    )
    assert set(
        to_multiset(staging.stage_valid_files(warehouse, lines_df, LOG_PATHS))
    ) == {
        ("good.json", 2, 0, None, 2),
        ("bad.json", 3, 2, 2, 0),
        ("blank.json", 0, 0, None, 0),
    }
    assert to_multiset(warehouse.rejects(STAGING_EVENTS), REJECT_REASON) == {
        ("malformed",): 2,
        ("file_refused",): 1,
    }
