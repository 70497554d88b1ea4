"""Strict numeric parsing and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}

# Stricter than Spark's casts, which also accept hexadecimal, type suffixes, NaN and non-ASCII digits.
_NUMBER_PATTERN = r"\A *[+-]?(?=\.?\d)\d*(\.\d*)?([eE][+-]?\d{1,4})? *\z"
_DIGITS_PATTERN = r"\A\d+\z"
# Matches numbers whose fractional part, if any, is guaranteed to fit in 19 decimal places.
_SHORT_FRACTION_PATTERN = r"\A *[+-]?(?=\.?\d)\d*((\.\d{0,19}0*)?([eE]\+?\d{1,4})?|(\.\d{0,10}0*)?[eE]-0*\d) *\z"
# Suffix of an integer formatted with 19 decimal places. A nonzero fraction is not stripped and fails the cast.
_ZERO_FRACTION = "." + "0" * 19


def integer_range(sql_type: str) -> tuple[int, int]:
    bound = 1 << (INTEGER_BITS[sql_type] - 1)
    return -bound, bound - 1


def round_to_decimal(number: Column, scale: int = 0, digits: int = 18) -> Column:
    """Round half away from zero to ``scale`` places; return null if non-finite or over ``digits`` digits."""
    return number.try_cast(f"decimal({digits},{scale})")


def parse_number(text: Column, sql_type: str) -> Column:
    """Parse ``text`` as ``sql_type``, returning null if it is malformed, non-finite or out of range.

    Decimal types round half away from zero. Integer types accept only integral values, such as ``7.0``.
    """
    if sql_type in INTEGER_BITS:
        integer_text = F.replace(
            text.try_cast("decimal(38,19)").try_cast("string"), F.lit(_ZERO_FRACTION)
        )
        return (
            F.when(text.rlike(_DIGITS_PATTERN), text)
            .when(text.rlike(_SHORT_FRACTION_PATTERN), integer_text)
            .try_cast(sql_type)
        )
    number = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(sql_type))
    return (
        F.when(F.abs(number) < float("inf"), number)
        if sql_type in ("float", "double")
        else number
    )
