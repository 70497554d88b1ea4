"""Strict JSON parsing with Spark's built-in parser."""

import re
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

# Randomized to avoid collisions with input data.
_NUMBER_MARKER = f"m{uuid4().hex[:16]}"
_CORRUPT_RECORD_COLUMN = "playmart_corrupt"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*[,\]}])"
_NEXT_NUMBER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_NUMBER_PATTERN})[\d-][\w.+-]*+)*+)({_NUMBER_PATTERN})'
# Matches after a colon: a nested value, or a number that could lose precision as a double.
_PRECISION_LOSS_PATTERN = r"\s*+(?:[{\[]|-?[\d.]{17}|-?[\d.]++[eE])"
# Matches after a colon: a number that keeps its value as a double but may be formatted differently.
_REFORMATTED_NUMBER_PATTERN = r"\s*+(?:-0|-?\d++\.)"


def with_parsed_json_object(
    df: DataFrame, col_name: str, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse ``text`` with ``schema`` into the column ``col_name``, which is null unless it is exactly one JSON object.

    ``from_json`` stops after the first value and would accept two objects on a line. To detect this, the text is
    parsed as the first element of an array and accepted only if the second element is our sentinel.
    A struct schema gains the sentinel as a trailing field, which is always null.
    """
    if isinstance(schema, StructType):
        schema = StructType([*schema, StructField(_NUMBER_MARKER, StringType())])
    envelope_schema = (
        StructType()
        .add(_NUMBER_MARKER, ArrayType(schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    wrapped = F.concat(
        F.lit(f'{{"{_NUMBER_MARKER}":['), text, F.lit(f',{{"{_NUMBER_MARKER}":""}}]}}')
    )
    parsed = F.from_json(
        F.when(F.is_valid_utf8(text), wrapped), envelope_schema, _STRICT_JSON_OPTIONS
    )

    items = F.col(col_name)[_NUMBER_MARKER]
    is_single_object = (
        F.col(col_name)[_CORRUPT_RECORD_COLUMN].isNull()
        & (F.size(items) == 2)
        & F.get(items, 1)[_NUMBER_MARKER].isNotNull()
    )
    # The explode blocks predicate pushdown, which would otherwise re-parse the text for every filter.
    df = df.withColumn(col_name, F.explode(F.array(parsed)))
    return df.withColumn(col_name, F.when(is_single_object, F.get(items, 0)))


def protect_numbers(text: Column, numeric_keys: Iterable[str] = ()) -> Column:
    """Wrap numeric literals in marked strings so that parsing preserves them; :func:`restore_numbers` reverses this.

    Spark parses fractional numbers as doubles, which turns ``0.0001`` into ``1.0E-4``. That is harmless for
    ``numeric_keys``, so a typical record, which has no other fractional values, is only scanned and not rewritten.
    """
    not_after_numeric_key = "".join(f'(?<!"{re.escape(key)}":)' for key in numeric_keys)
    needs_rewrite = text.rlike(
        f":(?:{_PRECISION_LOSS_PATTERN}|(?={_REFORMATTED_NUMBER_PATTERN}){not_after_numeric_key})"
    ) & F.is_valid_utf8(text)
    return F.when(
        needs_rewrite,
        F.regexp_replace(
            text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
        ),
    ).otherwise(text)


def restore_numbers(value: Column, nested: bool) -> Column:
    """Restore the original literal of a protected number in a parsed string, including nested numbers if ``nested``."""
    for marker in (
        (f'"{_NUMBER_MARKER}', f'{_NUMBER_MARKER}"', _NUMBER_MARKER)
        if nested
        else (_NUMBER_MARKER,)
    ):
        value = F.replace(value, F.lit(marker))
    return value


def tag_strings(text: Column) -> Column:
    """Prefix every JSON key and string value with ``s`` so that "1" and 1 remain distinguishable after parsing."""
    return F.regexp_replace(text, _STRING_TOKEN_PATTERN, '"s$1"')


def untag_string(tagged: Column) -> Column:
    return F.substr(tagged, F.lit(2))


def infer_json_type(value: Column) -> Column:
    """Return the JSON type of a value that was parsed as a string after :func:`tag_strings`."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
