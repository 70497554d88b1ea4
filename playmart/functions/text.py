"""Text helpers."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or all whitespace. Typical records start with ``{`` and skip the regex."""
    return ~(text.startswith("{") | text.rlike(r"(?U)\S"))


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join the first and last name with a space, returning null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def normalize_text(text: Column) -> Column:
    """Normalize ``text`` to lowercase Unicode NFC, trimming outer spaces and collapsing repeated ones.

    Spark has no built-in Unicode normalization, so that step runs in a pandas UDF; apply it to distinct values only.
    """

    @F.pandas_udf("string")
    def to_nfc_lowercase(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC").str.lower()

    return F.regexp_replace(F.trim(to_nfc_lowercase(text)), " {2,}", " ")
