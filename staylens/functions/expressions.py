"""Scalar column expressions used by the feature builders.

All of them are built-in Spark expressions, so they run inside whole-stage
generated code and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``; a fraction is truncated toward zero.

    Subtracting two ``TIMESTAMP_NTZ`` values gives a day-time interval whose
    cast to BIGINT counts seconds; unlike ``timestampdiff`` it does not depend
    on the session time zone.
    """
    return (end - start).cast("long")


def hours_half_up(seconds: Column) -> Column:
    """``seconds / 3600`` rounded to two decimals, exact halves away from zero.

    ``x / 3600`` rounded to 2 decimals is ``round(x / 36) / 100``; integer
    arithmetic keeps exact halves exact (``(|x| + 18) div 36``) instead of
    rounding a binary approximation of the quotient.
    """
    magnitude = (F.abs(seconds) + F.lit(18)).cast("long") / F.lit(36)
    whole = F.floor(magnitude).cast("long")
    signed = F.when(seconds < 0, -whole).otherwise(whole)
    return signed.cast("double") / F.lit(100.0)


def hours_between(start: Column, end: Column) -> Column:
    """Elapsed hours from ``start`` to ``end`` (``TIMESTAMP_NTZ``), fractions kept.

    The day-time interval is split into its fields in exact decimal
    arithmetic, so microseconds survive and no time zone is involved.
    """
    iv = end - start
    seconds = (
        F.extract(F.lit("DAY"), iv).cast("decimal(20,6)") * 86400
        + F.extract(F.lit("HOUR"), iv).cast("decimal(20,6)") * 3600
        + F.extract(F.lit("MINUTE"), iv).cast("decimal(20,6)") * 60
        + F.extract(F.lit("SECOND"), iv).cast("decimal(20,6)")
    )
    return seconds.cast("double") / F.lit(3600.0)


def year_difference(later: Column, earlier: Column) -> Column:
    """Calendar year of ``later`` minus that of ``earlier`` (birthdays ignored)."""
    return (F.year(later) - F.year(earlier)).cast("long")


def flag_equals(column: Column, value: str) -> Column:
    """1 when ``column`` is exactly ``value``, else 0 (NULL also gives 0)."""
    return F.when(column == F.lit(value), F.lit(1)).otherwise(F.lit(0)).cast("long")


def code_digits(code: Column) -> Column:
    """The integer formed by the ASCII digits of a code string.

    Every character other than 0-9 is removed and the rest is read as a
    base-10 BIGINT; leading zeros vanish.  NULL when the code is NULL, has no
    digit, or does not fit in a signed 64-bit integer.
    """
    return F.regexp_replace(code, "[^0-9]", "").try_cast("long")


def in_closed_range(value: Column, low: int, high: int) -> Column:
    """``low <= value <= high``; false (not NULL) when ``value`` is NULL."""
    return F.coalesce(value.between(low, high), F.lit(False))


def nan_to_null(column: Column) -> Column:
    """Treat floating NaN as a missing value."""
    return F.when(F.isnan(column), F.lit(None)).otherwise(column)
