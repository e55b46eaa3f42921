"""Strict casts for payload strings. Each returns null if the input is invalid for the target type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

DECIMAL = "decimal(38,9)"

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
# Validate first, because Spark's built-in casts also skip control characters and accept non-ASCII digits.
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_PLAIN_DECIMAL_PATTERN = r"\A\s*+[-+.\d]++\s*+\z"
_SCIENTIFIC_PATTERN = r"\A\s*([+-]?(?:\d+\.?\d*|\.\d+)[eE][+-]?\d+)\s*\z"


def to_integer(text: str) -> Column:
    """Cast optionally signed ASCII digits to a 64-bit integer, ignoring surrounding whitespace."""
    return expr(
        f"if({text} rlike r'{_INTEGER_PATTERN}', try_cast({text} as bigint), null)"
    )


def to_decimal(text: str) -> Column:
    """Cast plain or scientific notation to a decimal, rounded half away from zero to nine places.

    Spark's built-in cast would expand ``1e-999999999`` digit by digit, so values with an exponent are first cast to
    double to check their magnitude.
    """
    magnitude = (
        f"abs(try_cast(regexp_extract({text}, r'{_SCIENTIFIC_PATTERN}', 1) as double))"
    )
    return expr(f"""
        case when {text} rlike r'{_PLAIN_DECIMAL_PATTERN}' then try_cast({text} as {DECIMAL})
             when {magnitude} < 1e-10 then cast(0 as {DECIMAL})
             when {magnitude} < 1e30 then try_cast({text} as {DECIMAL}) end""")


def to_date(text: str) -> Column:
    """Parse a valid calendar date in exactly ``yyyy-MM-dd`` format."""
    return expr(f"if({text} rlike r'{_DATE_PATTERN}', try_cast({text} as date), null)")
