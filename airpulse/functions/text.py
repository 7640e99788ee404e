"""Text cleanup used when typing raw columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, spaces around.
PLAIN_DECIMAL = r"^\s*[+-]?\d+(\.\d+)?\s*$"

# Tokens that stand for a missing value in the feed files.
MISSING_TOKENS = ["", "NA", "N/A", "NULL", "NaN", "nan"]


def safe_double(text: Column) -> Column:
    """Text read as a double when it is a plain decimal, else NULL ('unknown', '12d')."""
    return F.when(text.rlike(PLAIN_DECIMAL), F.trim(text).try_cast("double"))


def strip_unicode_space(text: Column) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def null_missing_token(text: Column) -> Column:
    """Feed tokens such as '', 'NA' or 'NaN' become NULL."""
    return F.when(text.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(text)
