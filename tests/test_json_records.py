"""Tests for parsing JSON text into staging rows. The corrupt lines and files here are synthetic."""

import json
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from playmart.quality.drift import detect_log_schema_drift
from playmart.schemas import REJECT_COLUMN, REJECT_REASON, REJECT_SOURCE, STAGING_EVENTS
from playmart.sources import mapping
from playmart.sources.json_records import parse_log_lines, parse_song_files
from tests.builders import (
    LOG_PATHS,
    to_multiset,
    make_files_df,
    make_lines_df,
    to_log_key,
    make_log_line,
    make_song_json,
)

BAD_NUMBER = "bad_number"
TOO_LONG = "too_long"

# For each column, maps raw JSON text to the expected parsed value or reject reason.
EVENT_VALUE_CASES = {
    "user_id": {
        "39": 39,
        '"39"': 39,
        '" 39 "': 39,
        '"+039"': 39,
        '""': None,
        "null": None,
        "-7": -7,
        "39.0": 39,
        '"39.000"': 39,
        "3.9e1": 39,
        '"390e-1"': 39,
        "9007199254740993.0": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": BAD_NUMBER,
        "1e30": BAD_NUMBER,
        "39.5": BAD_NUMBER,
        "39.0000000000000000000001": BAD_NUMBER,
        '"abc"': BAD_NUMBER,
        '"null"': BAD_NUMBER,
        r'"\"39\""': BAD_NUMBER,
        r'"\u00339"': 39,
        '"0x1F"': BAD_NUMBER,
        '"39L"': BAD_NUMBER,
        '"."': BAD_NUMBER,
        '" "': BAD_NUMBER,
        "true": BAD_NUMBER,
        "[39]": BAD_NUMBER,
        '{"id": 39}': BAD_NUMBER,
    },
    "registration": {
        "1540919166796.0": 1540919166796,
        "1.540919166796E12": 1540919166796,
    },
    "status": {
        "32767": 32767,
        "-32768": -32768,
        "32768": BAD_NUMBER,
        '"32768.0"': BAD_NUMBER,
    },
    "length": {
        "200.49999": Decimal(200),
        "200.5": Decimal(201),
        "-200.5": Decimal(-201),
        '"200.5"': Decimal(201),
        "200.49999999999999999999": Decimal(200),
        "2.005e2": Decimal(201),
        '""': None,
        "999999999999999999.4": Decimal(10**18 - 1),
        "999999999999999999.5": BAD_NUMBER,
        '"NaN"': BAD_NUMBER,
        '"3:20"': BAD_NUMBER,
    },
    "song": {
        '""': "",
        '" Dawn "': " Dawn ",
        r'"Café \"live\""': 'Café "live"',
        "1999": "1999",
        **{
            number: number
            for number in (
                "19.50",
                "0.0001",
                "12345678.5",
                "-0",
                "-0.0",
                "1E+2",
                "9" * 50,
            )
        },
        '[ 0.10, {"length": 2.50} ]': '[0.10,{"length":2.50}]',
        "true": "true",
        "[1,2]": "[1,2]",
        '"null"': "null",
        json.dumps("x" * 256): "x" * 256,
        json.dumps("x" * 257): TOO_LONG,
    },
    "level": {
        '"ééé"': "ééé",
        '"éééé"': TOO_LONG,
        '"premium"': TOO_LONG,
        '"paid   "': TOO_LONG,
    },
}
MALFORMED_TEXTS = [
    "plain text",
    "39",
    "null",
    "[]",
    f"[{make_log_line()}]",
    make_log_line()[:-1],
    make_log_line()[:60],
    make_log_line() + make_log_line(),
    f"{make_log_line()} {make_log_line()}",
    f"{make_log_line()},{make_log_line()}",
    make_log_line() + ",",
    make_log_line() + "}",
    make_log_line() + "]}",
    make_log_line() + " trailing words",
    "{'artist': 'Ava'}",
    "{artist: 1}",
    '{"length": NaN}',
    '{"userId": 039}',
    '{"artist": "Ava",}',
    '{"unmapped": [1, }',
    '{"artist": "a\ttab"}',
]


def parse_lines_by_number(spark, lines, paths=LOG_PATHS, table=STAGING_EVENTS):
    return {
        row.line_no: row
        for row in parse_log_lines(make_lines_df(spark, lines), paths, table).collect()
    }


def test_values_are_cast_or_rejected(spark):
    cases = [
        (column, text, expected)
        for column, values in EVENT_VALUE_CASES.items()
        for text, expected in values.items()
    ]
    rows = parse_lines_by_number(
        spark, [f'{{"{to_log_key(column)}": {text}}}' for column, text, _ in cases]
    )
    actual = [
        (row[REJECT_COLUMN] or column, text, row[REJECT_REASON] or row[column])
        for (column, text, _), (_, row) in zip(cases, sorted(rows.items()), strict=True)
    ]
    assert actual == cases


def test_line_must_be_exactly_one_json_object(spark):
    rows = parse_lines_by_number(spark, MALFORMED_TEXTS)
    rejects = [
        (row[REJECT_SOURCE], row[REJECT_REASON], row[REJECT_COLUMN])
        for _, row in sorted(rows.items())
    ]
    assert rejects == [(text, "malformed", None) for text in MALFORMED_TEXTS]


def test_invalid_utf8_is_rejected_as_malformed(spark):
    lines_df = make_lines_df(spark, [""]).withColumn(
        "line", F.lit(b'{"artist": "\xff"}').cast("string")
    )
    assert to_multiset(parse_log_lines(lines_df, LOG_PATHS), REJECT_REASON) == {
        ("malformed",): 1
    }


def test_skips_blank_lines_and_keeps_duplicates(spark):
    rows = parse_lines_by_number(
        spark, ["", make_log_line(), " \t", f"  {make_log_line()}\r", " ", "{}"]
    )
    assert {
        line_no: (row.artist, row[REJECT_REASON]) for line_no, row in rows.items()
    } == {
        2: ("Ava", None),
        4: ("Ava", None),
        6: (None, None),
    }


def test_key_matching_is_case_sensitive_and_top_level_only(spark):
    row = parse_lines_by_number(
        spark,
        ['{"Artist": "A", "extra": {"song": "B"}, "USERID": "x", "page": "Home"}'],
    )[1]
    assert (row.artist, row.song, row.user_id, row.page, row[REJECT_REASON]) == (
        None,
        None,
        None,
        "Home",
        None,
    )


def test_reject_column_is_first_invalid_column_in_mapping_order(spark):
    line = make_log_line(auth="much too long", user_id="abc")
    reversed_paths = dict(reversed(LOG_PATHS.items()))
    assert parse_lines_by_number(spark, [line])[1][REJECT_COLUMN] == "auth"
    assert (
        parse_lines_by_number(spark, [line], reversed_paths)[1][REJECT_COLUMN]
        == "user_id"
    )


def test_mapping_supports_shared_keys_and_nested_paths(spark):
    paths = LOG_PATHS | {
        "user_id": "$.user.id",
        "first_name": "$['user']['names'][0]",
        "song": "$['Artist']",
        "page": "$['ts']",
    }
    line = '{"user": {"id": "7", "names": ["Ann", "Lee"]}, "artist": "low", "Artist": "high", "ts": 12}'
    row = parse_lines_by_number(spark, [line], paths)[1]
    assert (row.user_id, row.first_name, row.artist, row.song, row.page, row.ts) == (
        7,
        "Ann",
        "low",
        "high",
        "12",
        12,
    )


def test_narrower_id_type_rejects_overflowing_values(spark):
    narrow_table = STAGING_EVENTS.with_types(session_id="smallint")
    rows = parse_lines_by_number(
        spark,
        [make_log_line(session_id=32_767), make_log_line(session_id=40_000)],
        table=narrow_table,
    )
    assert [rows[1][REJECT_COLUMN], rows[2][REJECT_COLUMN]] == [None, "session_id"]


def test_song_file_fields_are_mapped_by_key_name(spark):
    file_contents = [
        json.dumps(
            json.loads(
                make_song_json(
                    duration="180.5", artist_latitude="", artist_longitude="-7.25"
                )
            ),
            indent=2,
        ),
        "",
        make_song_json(artist_latitude="Infinity"),
        make_song_json().replace("59.91", "1e999"),
        make_song_json(artist_id="A" * 21),
        make_song_json(year=2001.5),
    ]
    rows = (
        parse_song_files(make_files_df(spark, file_contents))
        .orderBy("file_path")
        .collect()
    )
    assert (rows[0].duration, rows[0].artist_latitude, rows[0].artist_longitude) == (
        181,
        None,
        -7.25,
    )
    assert [(row[REJECT_REASON], row[REJECT_COLUMN]) for row in rows] == [
        (None, None),
        ("malformed", None),
        (BAD_NUMBER, "artist_latitude"),
        (BAD_NUMBER, "artist_latitude"),
        (TOO_LONG, "artist_id"),
        (BAD_NUMBER, "year"),
    ]


def test_schema_drift_distinguishes_json_value_types(spark):
    lines = [
        '{"ts": 1, "new": "1", "a \\"quoted\\" key": "true"}',
        '{"ts": "1", "new": {"ts": null}, "Ts": [true]}',
        '{"ts": 1.5, "new": "{}", "song": null, "flag": false, "flag": false, "": "[]"}',
        *MALFORMED_TEXTS,
    ]
    assert set(
        to_multiset(
            detect_log_schema_drift(make_lines_df(spark, lines), LOG_PATHS),
            "json_key",
            "kind",
            "mapped",
            "lines",
        )
    ) == {
        ("ts", "number", True, 2),
        ("ts", "string", True, 1),
        ("Ts", "array", False, 1),
        ("new", "string", False, 2),
        ("new", "object", False, 1),
        ("song", "null", True, 1),
        ("flag", "boolean", False, 1),
        ('a "quoted" key', "string", False, 1),
        ("", "string", False, 1),
    }


def test_mapping_file_lists_one_path_per_column(spark, tmp_path):
    path = tmp_path / "paths.json"
    path.write_text(json.dumps({"jsonpaths": list(LOG_PATHS.values())}, indent=2))
    assert mapping.from_file(spark, str(path)) == LOG_PATHS


def test_invalid_mappings_raise_value_error(spark):
    with pytest.raises(ValueError, match="18 columns but 1 paths"):
        mapping.map_by_position(["$.artist"])
    with pytest.raises(ValueError, match="exactly once"):
        parse_log_lines(make_lines_df(spark, []), {"artist": "$.artist"})
    with pytest.raises(ValueError, match="Not a JSON path"):
        parse_log_lines(make_lines_df(spark, []), LOG_PATHS | {"artist": "artist"})


def test_preserves_numeric_precision_and_rejects_injected_end_marker(spark):
    # Synthetic lines, some deliberately corrupted.
    expected = {
        '{"song":"x"},{"playmart_end_of_record":"y"}]} junk': (
            None,
            None,
            None,
            "malformed",
            None,
        ),
        '{"userId":9007199254740993e0}': (9007199254740993, None, None, None, None),
        '{"ts":1.0000000000000000001e3}': (None, None, None, BAD_NUMBER, "ts"),
        '{"ts":1.0000000000000000001}': (None, None, None, BAD_NUMBER, "ts"),
        '{"song":3.14159265358979323846,"ts":1E3}': (
            None,
            1000,
            "3.14159265358979323846",
            None,
            None,
        ),
        '{"song":1e3 }': (None, None, "1e3", None, None),
        '{"song":{"a":[1e3,"2e3,"]}}': (None, None, '{"a":[1e3,"2e3,"]}', None, None),
        '{"ts":{"a":1,"a":2}}': (None, None, None, BAD_NUMBER, "ts"),
        "{1e3:2}": (None, None, None, "malformed", None),
        '{"ts":01e3}': (None, None, None, "malformed", None),
    }
    parsed_df = parse_log_lines(make_lines_df(spark, expected), LOG_PATHS).orderBy(
        "line_no"
    )
    actual = parsed_df.select(
        "user_id", "ts", "song", REJECT_REASON, REJECT_COLUMN
    ).collect()
    assert dict(zip(expected, map(tuple, actual))) == expected


def test_numeric_literals_stay_verbatim_in_string_columns_and_are_cast_in_numeric_columns(
    spark,
):
    number_parts = (
        ("", "-"),
        ("0", "7", "12345678", "1" + "0" * 25),
        ("", ".0", ".50", ".0001"),
        ("", "e5", "E-07"),
    )
    numbers = list(map("".join, product(*number_parts)))
    templates = [
        '{"length":200.5,"song":%s,"registration":17.0}',
        '{"artist": "a \\":1.50,", "song" :\t%s , "length" : 200.5, "registration": 17.0}',
        '{"length": 200.5, "registration": 17.0, "\\u0073ong": %s}',
    ]
    rows = parse_lines_by_number(
        spark, [template % number for number in numbers for template in templates]
    )
    actual = [
        (row.song, row.length, row.registration) for _, row in sorted(rows.items())
    ]
    assert actual == [(number, 201, 17) for number in numbers for _ in templates]
    assert {row.artist for row in rows.values()} == {None, 'a ":1.50,'}

    nested_paths = LOG_PATHS | {"song": "$.track.length"}
    rows = parse_lines_by_number(
        spark,
        ['{"track": {"length": %s}}' % number for number in numbers],
        nested_paths,
    )
    assert [row.song for _, row in sorted(rows.items())] == numbers
    songs_df = parse_song_files(
        make_files_df(
            spark,
            ['{\n"duration": 1.5,\n"title":\n%s\n}' % number for number in numbers],
        )
    )
    assert to_multiset(songs_df, "title", "duration") == {
        (number, 2): 1 for number in numbers
    }
