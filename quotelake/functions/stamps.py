"""Parsing, formatting and arithmetic for ingestion timestamps.

Timestamps are ``timestamp_ntz`` values interpreted as UTC, so results do not depend on the machine's time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor

_HOUR = r"(?:[01]\d|2[0-3])"
_MINUTE_OR_SECOND = r"[0-5]\d"
_COMPACT_PATTERN = rf"\A(?!0000)(\d{{4}})(\d\d)(\d\d)T({_HOUR})({_MINUTE_OR_SECOND})({_MINUTE_OR_SECOND})Z\z"
_ISO_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    rf"(?:[T ]{_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND}(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR}:{_MINUTE_OR_SECOND})?)?\z"
)
_UTC_OFFSET_PATTERN = r"[+-]\d\d:\d\d\z"


def compact_time(stamp: str) -> Column:
    """Parse a compact timestamp such as ``20240301T093000Z``. Return null for invalid input."""
    return expr(_parse_compact_time_sql(stamp))


def pull_time(stamp: str = "ingested_at") -> Column:
    """Parse a compact or ISO timestamp. Return null if it matches neither format."""
    return expr(pull_time_sql(stamp))


def pull_time_sql(stamp: str = "ingested_at") -> str:
    """Return :func:`pull_time` as a SQL expression string, for use in a partition column definition."""
    return f"coalesce({_parse_compact_time_sql(stamp)}, {_parse_iso_time_sql(stamp)})"


def format_compact_timestamp(moment: str) -> Column:
    """Format a timestamp as a compact string, truncated to seconds."""
    return expr(
        f"concat(translate(left(cast({moment} as string), 19), ' -:', 'T'), 'Z')"
    )


def instant(moment: datetime) -> Column:
    """Return a UTC timestamp literal. A naive ``moment`` is treated as UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return expr(f"timestamp_ntz '{moment.isoformat()}'")


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return expr(f"({end} - {start}) div interval '0.000001' second")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, rounded down."""
    return floor(micros_between(start, end) / 1e6)


def time_bucket(moment: str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``moment``."""
    return expr(
        f"({moment} - timestamp_ntz '0001-01-01') div interval '{width.total_seconds():f}' second"
    )


def _parse_compact_time_sql(stamp: str) -> str:
    reformatted = f"regexp_replace({stamp}, r'{_COMPACT_PATTERN}', '$1-$2-$3 $4:$5:$6')"
    return f"if({stamp} rlike r'{_COMPACT_PATTERN}', try_cast({reformatted} as timestamp_ntz), null)"


def _parse_iso_time_sql(stamp: str) -> str:
    local_time = f"try_cast(regexp_replace({stamp}, r'Z|{_UTC_OFFSET_PATTERN}', '') as timestamp_ntz)"
    utc_offset = f"try_cast(coalesce(regexp_substr({stamp}, r'{_UTC_OFFSET_PATTERN}'), '0:00') as interval hour to minute)"
    return f"if({stamp} rlike r'{_ISO_PATTERN}', {local_time} - {utc_offset}, null)"
