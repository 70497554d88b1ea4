"""Schema drift detection: finds JSON log keys that are missing from the load's path mapping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from playmart.functions.json_text import (
    tag_strings,
    infer_json_type,
    untag_string,
    with_parsed_json_object,
)
from playmart.sources.mapping import PathMapping, split_path


def detect_log_schema_drift(lines: DataFrame, paths: PathMapping) -> DataFrame:
    """Count each top-level key and JSON type in the well-formed lines, and flag whether the key is mapped.

    A duplicate key within a line is counted once, using its first value.
    """
    parsed = with_parsed_json_object(
        lines, "object", tag_strings(F.col("line")), MapType(StringType(), StringType())
    )
    exploded = parsed.select(
        "file_path",
        "object",
        F.explode(F.array_distinct(F.map_keys("object"))).alias("key"),
    )
    per_file = exploded.groupBy(
        "file_path", "key", infer_json_type(F.col("object")[F.col("key")]).alias("kind")
    ).agg(F.count("*").alias("lines"))
    mapped_keys = sorted({split_path(path)[0] for path in paths.values()})
    return (
        per_file.groupBy(untag_string(F.col("key")).alias("json_key"), "kind")
        .agg(
            F.sum("lines").alias("lines"),
            F.count("*").alias("files"),
            F.min("file_path").alias("first_file"),
        )
        .select(
            "json_key",
            "kind",
            F.col("json_key").isin(mapped_keys).alias("mapped"),
            "lines",
            "files",
            "first_file",
        )
    )
