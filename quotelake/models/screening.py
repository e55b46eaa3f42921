"""Handling of rows that fail type conversion.

Type conversion never drops an invalid row or raises on it. It sets a ``reason`` and keeps the raw text in ``record``,
so one pass over the payloads can feed both a model and its quarantine table. Two modes change this: *lenient* mode
converts unparseable numbers to null and keeps the row, and *strict* mode fails the job on any rejected row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelake.sources.tables import Table


class StrictTypingError(ValueError):
    """Raised in strict mode for a row that would otherwise be quarantined."""


def accepted(validated_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the rows with no rejection reason. In ``strict`` mode, eagerly check all rows and raise if any has one."""
    if strict and (
        invalid_row := validated_df.filter("reason is not null")
        .select("reason", "symbol", "ingested_at")
        .first()
    ):
        raise StrictTypingError(
            "Strict typing refused a row: {} in the pull of {} at {}".format(
                *invalid_row
            )
        )
    return validated_df.filter("reason is null")


def get_rejected_rows(validated_df: DataFrame, quarantine_table: Table) -> DataFrame:
    """Return the rows with a rejection reason, projected to the quarantine table's columns."""
    return validated_df.filter("reason is not null").select(*quarantine_table.columns)
