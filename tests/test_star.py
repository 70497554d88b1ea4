"""Test the star schema and headline reports against hand-computed results for six events and five songs."""

from collections import Counter
from datetime import datetime
from threading import Barrier

import pytest
from pyspark.errors import SparkRuntimeException

from playmart.jobs import nightly, star_load
from playmart.jobs.loading import LoadOptions
from playmart.reports import timeline
from playmart.schemas import (
    ARTISTS,
    REJECT_COLUMN,
    REJECT_REASON,
    REJECT_SOURCE,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.star import dimensions, fact
from playmart.warehouse import Warehouse
from tests.builders import (
    to_epoch_ms,
    to_multiset,
    make_event,
    make_events_df,
    with_failing_column,
    make_record,
    make_records_df,
)

NULL_LOCATION_FIELDS = {
    "artist_location": None,
    "artist_latitude": None,
    "artist_longitude": None,
}
ARTIST_BO = {
    "artist_id": "AR2",
    "artist_name": "Bo",
    "year": 1999,
    **NULL_LOCATION_FIELDS,
}
RECORDS = [
    make_record(song_id="S1", duration=200.4),
    make_record(
        song_id="S2",
        duration=199.6,
        year=0,
        artist_latitude=59.93,
        artist_longitude=10.71,
    ),
    make_record(song_id="S3", title="Dusk", duration=180.5, **ARTIST_BO),
    make_record(song_id="S4", title="Noon", duration=90, **ARTIST_BO),
    make_record(
        song_id="S5",
        title="Night",
        duration=60,
        artist_id="AR2",
        artist_name="Bo & Cy",
        artist_longitude=-73.5,
    ),
]
USER_MAX = {
    "user_id": 9,
    "first_name": "Max",
    "last_name": "Roe",
    "gender": "M",
    "session_id": 90,
}
EVENTS = [
    make_event(ts=to_epoch_ms("2018-12-30 00:00:00.100"), length=200.4),
    make_event(
        ts=to_epoch_ms("2018-12-30 00:00:00.900"),
        user_id=2,
        level="paid",
        artist="Bo",
        song="Dusk",
        length=181.2,
    ),
    make_event(
        ts=to_epoch_ms("2018-12-31 23:59:59.999"),
        level="paid",
        artist="Bo",
        song="Dusk",
        length=180.49,
    ),
    make_event(
        ts=to_epoch_ms("2019-01-01 00:00"),
        artist="Bo",
        song="Noon",
        length=90,
        **USER_MAX,
    ),
    make_event(
        ts=to_epoch_ms("2019-01-01 01:00"),
        artist="bo",
        song="Noon",
        length=90,
        **USER_MAX,
    ),
    make_event(
        ts=to_epoch_ms("2019-01-01 02:00"),
        user_id=None,
        artist=None,
        song=None,
        length=None,
    ),
]


@pytest.fixture(scope="module")
def inputs(spark):
    return make_events_df(spark, EVENTS), make_records_df(spark, RECORDS)


@pytest.fixture(scope="module")
def loaded(spark, inputs):
    warehouse = Warehouse.temporary(spark)
    star_load.load_star_schema(warehouse, *inputs, dense_ids=True)
    return warehouse


def get_row_counts(warehouse):
    return {table.name: warehouse.read(table).count() for table in STAR_TABLES}


def test_events_join_all_songs_matching_artist_title_and_rounded_length(loaded):
    assert sorted(
        to_multiset(
            loaded.read(SONGPLAYS), "sp_id", "sp_start_time", "sp_user_id", "sp_song_id"
        ).elements()
    ) == [
        (0, datetime(2018, 12, 30), 1, "S1"),
        (1, datetime(2018, 12, 30), 1, "S2"),
        (2, datetime(2018, 12, 30), 2, "S3"),
        (3, datetime(2019, 1, 1), 9, "S4"),
    ]


def test_full_precision_join_distinguishes_rereleases(inputs):
    assert to_multiset(fact.plays(*inputs, scale=5), "sp_song_id") == {
        ("S1",): 1,
        ("S4",): 1,
    }


def test_user_dimension_uses_latest_event_even_if_unmatched(loaded):
    assert to_multiset(loaded.read(USERS), "u_id", "u_level") == {
        (1, "paid"): 1,
        (2, "paid"): 1,
        (9, "free"): 1,
    }


def test_songs_keep_unknown_years_and_round_duration_half_up(loaded):
    assert sorted(
        to_multiset(loaded.read(SONGS), "s_id", "s_year", "s_duration").elements()
    ) == [
        ("S1", 2001, 200),
        ("S2", 0, 200),
        ("S3", 1999, 181),
        ("S4", 1999, 90),
        ("S5", 2001, 60),
    ]


def test_artists_are_deduplicated_before_rounding_coordinates(loaded):
    assert to_multiset(loaded.read(ARTISTS), *ARTISTS.columns) == {
        ("AR1", "Ava", "Oslo", 60, 11): 2,
        ("AR2", "Bo", None, None, None): 1,
        ("AR2", "Bo & Cy", "Oslo", 60, -74): 1,
    }


def test_non_finite_or_overflowing_coordinates_become_null(spark):
    records_df = make_records_df(
        spark,
        [
            make_record(artist_latitude=value)
            for value in (float("nan"), float("inf"), 1e10)
        ],
    )
    assert to_multiset(
        dimensions.build_artist_candidates(records_df), "a_latitude", REJECT_REASON
    ) == {(None, None): 3}


def test_time_dimension_uses_iso_week_and_calendar_year(loaded):
    assert sorted(to_multiset(loaded.read(TIME), *TIME.columns).elements()) == [
        (datetime(2018, 12, 30), 0, 30, 52, 12, 2018, 0),
        (datetime(2018, 12, 31, 23, 59, 59), 23, 31, 1, 12, 2018, 1),
        (datetime(2019, 1, 1, 0), 0, 1, 1, 1, 2019, 2),
        (datetime(2019, 1, 1, 1), 1, 1, 1, 1, 2019, 2),
        (datetime(2019, 1, 1, 2), 2, 1, 1, 1, 2019, 2),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_timestamps_are_utc_and_truncated_toward_zero_in_any_session_time_zone(
    spark, configure, zone
):
    configure({"spark.sql.session.timeZone": zone})
    events_df = make_events_df(
        spark,
        [
            make_event(ts=ts)
            for ts in (to_epoch_ms("2025-03-09 02:30:00.999"), -1999, 2**62)
        ],
    )
    assert to_multiset(
        dimensions.build_time_rows(events_df), "t_start_time", "t_hour"
    ) == {
        (datetime(2025, 3, 9, 2, 30), 2): 1,
        (datetime(1969, 12, 31, 23, 59, 59), 23): 1,
    }


def test_headline_report_includes_count_and_id_sum_variants(loaded):
    values_by_report = {}
    for report, label, value in nightly.build_headline_report(loaded).collect():
        values_by_report.setdefault(report, {})[label] = value
    assert values_by_report == {
        "plays_total": {"all": 4},
        "plays_by_level": {"free": 3, "paid": 1},
        "plays_top_users": {"1": 2, "2": 1, "9": 1},
        "plays_top_days": {"30": 3, "1": 1},
        "id_sum_total": {"all": 6},
        "id_sum_by_level": {"free": 4, "paid": 2},
        "id_sum_top_users": {"Max Roe": 9, "Ann Lee": 4},
        "id_sum_top_days": {"1": 3, "30": 3},
    }


def test_song_peak_time_for_single_title(inputs):
    assert to_multiset(timeline.song_peak_time(fact.plays(*inputs), "Dawn")) == {
        ("Dawn", 2, 0, 2, 0, 2): 1
    }


def test_rows_missing_required_values_are_stored_as_rejects(spark, warehouse):
    events_df = make_events_df(
        spark,
        [
            make_event(),
            make_event(user_id=2, ts=None, gender=None),
            make_event(user_id=None),
        ],
    )
    records_df = make_records_df(
        spark,
        [
            make_record(),
            make_record(title="Dusk", year=None),
            make_record(title="Noon", artist_id=None),
        ],
    )
    star_load.load_star_schema(warehouse, events_df, records_df)
    assert get_row_counts(warehouse) == {
        "songplays": 1,
        "users": 1,
        "songs": 1,
        "artists": 1,
        "time": 1,
    }
    reject_counts = sum(
        (
            to_multiset(warehouse.rejects(table), REJECT_REASON, REJECT_COLUMN)
            for table in STAR_TABLES
        ),
        Counter(),
    )
    null_columns = [
        "sp_start_time",
        "sp_user_id",
        "u_gender",
        "s_year",
        "s_artist_id",
        "a_id",
        "t_start_time",
    ]
    assert reject_counts == {("missing", column): 1 for column in null_columns}
    source_json = warehouse.rejects(TIME).first()[REJECT_SOURCE]
    assert '"user_id":2' in source_json and '"user_agent":"phone"' in source_json


@pytest.mark.parametrize(
    "fault, message",
    [
        ({"user_id": None}, "missing sp_user_id"),
        ({"level": "premium"}, "too_long sp_level"),
    ],
)
def test_strict_load_fails_on_invalid_row_and_preserves_existing_table(
    spark, warehouse, inputs, fault, message
):
    strict_options = LoadOptions(strict=True)
    star_load.load_songplays(warehouse, *inputs, strict_options)
    with pytest.raises(
        SparkRuntimeException, match=f"songplays refuses the load: {message}"
    ):
        star_load.load_songplays(
            warehouse,
            make_events_df(spark, [make_event(), make_event(**fault)]),
            inputs[1],
            strict_options,
        )
    assert warehouse.read(SONGPLAYS).count() == 4


def test_tables_commit_independently(spark, warehouse, inputs):
    star_load.load_star_schema(warehouse, *inputs)
    with pytest.raises(SparkRuntimeException, match="made to fail"):
        star_load.load_star_schema(
            warehouse,
            make_events_df(spark, EVENTS[:1]),
            with_failing_column(inputs[1], "year"),
        )
    assert get_row_counts(warehouse) == {
        "songplays": 2,
        "users": 1,
        "songs": 5,
        "artists": 4,
        "time": 1,
    }


def test_concurrent_table_loads_inherit_isolated_copies_of_local_properties(
    spark, warehouse, inputs, monkeypatch
):
    sc = spark.sparkContext
    barrier = Barrier(len(STAR_TABLES), timeout=120)
    owners_by_table = {}

    def capture_local_property(table, df, load_id):
        inherited_owner = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", table.name)
        barrier.wait()
        owners_by_table[table.name] = (inherited_owner, sc.getLocalProperty("owner"))

    monkeypatch.setattr(warehouse, "replace", capture_local_property)
    sc.setLocalProperty("owner", "caller")
    star_load.load_star_schema(warehouse, *inputs)
    assert owners_by_table == {
        table.name: ("caller", table.name) for table in STAR_TABLES
    }


def test_appended_plays_continue_dense_id_sequence(warehouse, inputs):
    for load_id in ("first", "second", "second"):
        star_load.load_songplays(
            warehouse,
            *inputs,
            LoadOptions(append=True, load_id=load_id),
            dense_ids=True,
        )
    assert to_multiset(warehouse.read(SONGPLAYS), "sp_id") == {
        (play_id,): 1 for play_id in range(8)
    }


def test_resume_loads_only_uncommitted_tables(warehouse, inputs, loaded):
    events_df, records_df = inputs
    with pytest.raises(SparkRuntimeException, match="made to fail"):
        star_load.resume_star_load(
            warehouse, events_df, with_failing_column(records_df, "year"), "monday"
        )
    assert get_row_counts(warehouse) == {
        "songplays": 4,
        "users": 3,
        "songs": 0,
        "artists": 0,
        "time": 0,
    }
    committed_plays = to_multiset(warehouse.read(SONGPLAYS))

    restarted_warehouse = Warehouse(
        warehouse.spark.newSession(), warehouse.name, warehouse.location
    )
    events_df = make_events_df(restarted_warehouse.spark, EVENTS)
    records_df = make_records_df(restarted_warehouse.spark, RECORDS)
    assert star_load.resume_star_load(
        restarted_warehouse, events_df, records_df, "monday"
    ) == ["songs", "artists", "time"]
    assert (
        star_load.resume_star_load(restarted_warehouse, events_df, records_df, "monday")
        == []
    )
    assert star_load.get_committed_tables(restarted_warehouse, "monday") == {
        "songplays": 1,
        "users": 1,
        "songs": 2,
        "artists": 2,
        "time": 2,
    }
    assert (
        get_row_counts(restarted_warehouse),
        to_multiset(restarted_warehouse.read(SONGPLAYS)),
    ) == (get_row_counts(loaded), committed_plays)
    assert star_load.get_committed_tables(restarted_warehouse, "tuesday") == {}
