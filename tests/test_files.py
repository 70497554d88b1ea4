"""Test reading directories of JSON files."""

import gzip

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from playmart.jobs import staging
from playmart.sources import files
from playmart.sources.files import read_documents, read_lines
from tests.builders import to_multiset, make_song_json, write_file

# File names that Spark's readers special-case, and names that need escaping in a URI or glob pattern.
EDGE_CASE_FILE_NAMES = [
    "plain.json",
    "_metadata/e.json",
    "x/_metadata",
    "_common_metadata.json",
    "g.json._COPYING_",
    "up._COPYING_/h.json",
    "_k=v/i.json",
    "k=v/_j=w.json",
    "_SUCCESS/inside.json",
    ".a/_b/.c",
    *[
        f"{directory}/{prefix}é b+%41#?[1]{{x,y}}*.json"
        for directory in ("odd [a] %", "_odd")
        for prefix in ("", ".")
    ],
]


def collect_sorted_by_file_name(df):
    return sorted((row.file_path.rsplit("/", 1)[1], *row[1:]) for row in df.collect())


def test_read_lines_reads_recursively_and_numbers_lines_per_file(spark, tmp_path):
    write_file(tmp_path / "top.json", "a\n\nb")
    write_file(tmp_path / "2025/year=1/deep.json", "c\r\nd\r\n")
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(b"e\n"))
    assert collect_sorted_by_file_name(read_lines(spark, str(tmp_path))) == [
        ("deep.json", 1, "c"),
        ("deep.json", 2, "d"),
        ("packed.json.gz", 1, "e"),
        ("top.json", 1, "a"),
        ("top.json", 2, ""),
        ("top.json", 3, "b"),
    ]


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {line_no}" for line_no in range(1, 3001)]
    for name in ("one.json", "two.json"):
        write_file(tmp_path / name, "\n".join(lines))
    assert read_lines(spark, str(tmp_path), numbered=False).rdd.getNumPartitions() > 10
    assert collect_sorted_by_file_name(read_lines(spark, str(tmp_path))) == [
        (name, line_no, line)
        for name in ("one.json", "two.json")
        for line_no, line in enumerate(lines, 1)
    ]


def test_read_documents_reads_whole_files_including_empty_ones(spark, tmp_path):
    write_file(tmp_path / "A/B/two lines.json", "{\n}")
    write_file(tmp_path / "A/empty.json", "")
    write_file(tmp_path / "é.json", "{}")
    documents = read_documents(spark, str(tmp_path)).collect()
    assert sorted(row.body for row in documents) == ["", "{\n}", "{}"]


def test_reads_hidden_files_and_skips_only_marker_files(spark, warehouse, tmp_path):
    names = [
        "a.json",
        "_b.json",
        ".c.json",
        "_late/d e+%.json",
        "x/y/z/.deep/f.json",
        "_k=v/g.json",
    ]
    for name in names:
        write_file(tmp_path / name, make_song_json(title=name) + "\r\n")
    for name in ("_SUCCESS", "x/_SUCCESS", "x/.other.json.crc", "x/other.crc"):
        write_file(tmp_path / name, "marker")
    write_file(tmp_path / "x/y/z/empty.json", "")
    write_file(tmp_path / "_late/_cut.json", "{")
    assert to_multiset(read_lines(spark, str(tmp_path)), "line_no", "line") == {
        (1, line): 1 for line in ["{", *[make_song_json(title=name) for name in names]]
    }
    assert set(
        to_multiset(
            staging.stage_song_folder(warehouse, str(tmp_path)),
            "file_path",
            "outcome",
            "title",
        )
    ) == {
        *[(name, "loaded", name) for name in names],
        ("x/y/z/empty.json", "blank", None),
        ("_late/_cut.json", "rejected", None),
    }
    assert (
        "Exchange"
        not in read_documents(spark, str(tmp_path))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_empty_directory_returns_no_lines_or_documents(spark, tmp_path):
    assert read_lines(spark, str(tmp_path)).count() == 0
    assert read_documents(spark, str(tmp_path)).count() == 0


def test_large_hidden_file_is_split_across_tasks_in_the_jvm(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    write_file(tmp_path / "_late.json", "\n".join(map(str, range(1, 5001))))
    unnumbered_df = read_lines(spark, str(tmp_path), numbered=False)
    assert unnumbered_df.rdd.getNumPartitions() > 10
    assert "Arrow" not in unnumbered_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_by_file_name(read_lines(spark, str(tmp_path))) == [
        ("_late.json", n, str(n)) for n in range(1, 5001)
    ]


def test_small_documents_are_coalesced_into_few_partitions(spark, tmp_path):
    num_files = 64 * spark.sparkContext.defaultParallelism + 64
    for i in range(num_files):
        write_file(tmp_path / f"{i % 5}/{i}.json", str(i))
    documents_df = read_documents(spark, str(tmp_path))
    assert to_multiset(documents_df, "body") == {(str(i),): 1 for i in range(num_files)}
    assert (
        len(to_multiset(documents_df, F.spark_partition_id()))
        <= spark.sparkContext.defaultParallelism
    )
