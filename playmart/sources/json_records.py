"""Parse JSON text into typed staging rows and validate each record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from playmart.functions.json_text import (
    protect_numbers,
    restore_numbers,
    with_parsed_json_object,
)
from playmart.functions.numbers import parse_number
from playmart.functions.text import is_blank
from playmart.operators.constraints import BAD_NUMBER, MALFORMED, TOO_LONG
from playmart.schemas import (
    REJECT_COLUMN,
    REJECT_REASON,
    REJECT_SOURCE,
    STAGING_EVENTS,
    STAGING_SONGS,
    Field,
    Table,
)
from playmart.sources.mapping import PathMapping, map_by_name, split_path


def parse_log_lines(
    lines: DataFrame, paths: PathMapping, table: Table = STAGING_EVENTS
) -> DataFrame:
    """Parse each non-blank line of ``lines`` (file_path, line_no, line) into a staging row."""
    records = lines.select("file_path", "line_no", "line").filter(
        ~is_blank(F.col("line"))
    )
    return parse_records(records, "line", table, paths)


def parse_song_files(files: DataFrame, table: Table = STAGING_SONGS) -> DataFrame:
    """Parse each file in ``files`` (file_path, body) into a staging row, matching keys to columns by name."""
    return parse_records(
        files.select("file_path", "body"), "body", table, map_by_name(table)
    )


def parse_records(
    records: DataFrame, text_column: str, table: Table, paths: PathMapping
) -> DataFrame:
    """Parse the JSON in ``text_column``, replacing it with the table's columns and the three reject columns.

    Missing keys, JSON nulls and empty strings in numeric columns become null. String columns store non-string
    values as JSON text. Numbers keep their original formatting there, so an unquoted 19.50 becomes
    "19.50"; arrays and objects lose only the whitespace between tokens.

    A record is rejected as ``malformed`` if it is not exactly one JSON object, ``bad_number`` if a value does not
    fit its numeric column, or ``too_long`` if a string exceeds its byte limit. Rejected records keep their raw text.
    """
    if sorted(paths) != sorted(table.columns):
        raise ValueError(
            f"The mapping must name each column of {table.name} exactly once"
        )
    fields = [table.field(name) for name in paths]
    passthrough_columns = [name for name in records.columns if name != text_column]
    json_schema = _build_json_schema(fields, paths)
    text_keys = {
        split_path(paths[field.name])[0] for field in fields if field.type == "string"
    }
    numeric_keys = [key for key in json_schema.names if key not in text_keys]

    text_df = records.withColumnRenamed(text_column, "_text")
    parsed_df = with_parsed_json_object(
        text_df, "_object", protect_numbers(F.col("_text"), numeric_keys), json_schema
    )
    parsed_df = parsed_df.withColumn(
        "_object", F.col("_object").cast(_to_positional_schema(json_schema))
    )
    raw_df = parsed_df.select(
        *passthrough_columns,
        "_text",
        F.col("_object").isNull().alias("_malformed"),
        *[
            _extract_raw_value(json_schema, paths[field.name], field).alias(
                f"_raw_{field.name}"
            )
            for field in fields
        ],
    )
    typed_df = raw_df.select(
        "*", *[_cast_value(field).alias(field.name) for field in table.fields]
    )
    first_invalid_column = F.coalesce(
        *[F.when(_is_invalid(field), field.name) for field in fields]
    )
    text_columns = [field.name for field in fields if field.type == "string"]
    reject_reason = (
        F.when(F.col("_malformed"), MALFORMED)
        .when(F.col(REJECT_COLUMN).isin(text_columns), TOO_LONG)
        .when(F.col(REJECT_COLUMN).isNotNull(), BAD_NUMBER)
    )
    reject_struct = F.struct(
        reject_reason.alias(REJECT_REASON),
        REJECT_COLUMN,
        F.when(reject_reason.isNotNull(), F.col("_text")).alias(REJECT_SOURCE),
    )
    # Emit the reject columns through a generator so filters on them are not pushed down, which would repeat every cast.
    return typed_df.withColumn(REJECT_COLUMN, first_invalid_column).select(
        *passthrough_columns, *table.columns, F.inline(F.array(reject_struct))
    )


def _build_json_schema(fields: list[Field], paths: PathMapping) -> StructType:
    """Build the read schema for the top-level keys. Keys with nested paths are read as variants for later extraction."""
    is_variant_by_key = {}
    for field in fields:
        key, subpath = split_path(paths[field.name])
        is_variant_by_key[key] = is_variant_by_key.get(key, False) or bool(subpath)
    return StructType(
        [
            StructField(key, VariantType() if is_variant else StringType())
            for key, is_variant in is_variant_by_key.items()
        ]
    )


def _to_positional_schema(json_schema: StructType) -> StructType:
    """Rename fields by position, because Spark cannot distinguish names that differ only in case."""
    data_types = [field.dataType for field in json_schema] + [StringType()]
    return StructType(
        [
            StructField(f"_{index}", data_type)
            for index, data_type in enumerate(data_types)
        ]
    )


def _extract_raw_value(json_schema: StructType, path: str, field: Field) -> Column:
    """Extract the value at ``path`` as a string."""
    key, subpath = split_path(path)
    value = F.col(f"_object._{json_schema.names.index(key)}")
    text = (
        F.try_variant_get(value, f"${subpath}", "string")
        if subpath
        else value.cast("string")
    )
    return restore_numbers(text, nested=field.type == "string")


def _cast_value(field: Field) -> Column:
    raw_value = F.col(f"_raw_{field.name}")
    return raw_value if field.type == "string" else parse_number(raw_value, field.type)


def _is_invalid(field: Field) -> Column:
    raw_value = F.col(f"_raw_{field.name}")
    if field.type != "string":
        return (raw_value != "") & F.col(field.name).isNull()
    return (
        F.lit(False)
        if field.max_bytes is None
        else F.octet_length(raw_value) > field.max_bytes
    )
