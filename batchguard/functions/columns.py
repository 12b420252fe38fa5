"""Column expressions shared by rules, metrics and repairs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)

MICROS_PER_HOUR = 3_600_000_000


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING)


def missing(col: str | Column, dtype: T.DataType | None = None) -> Column:
    """A value is missing when NULL, or NaN in a floating column."""
    c = F.col(col) if isinstance(col, str) else col
    if dtype is not None and is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(col: str | Column, dtype: T.DataType | None = None) -> Column:
    return ~missing(col, dtype)


def present_value(col: str | Column, dtype: T.DataType | None = None) -> Column:
    """The value, or NULL where it is missing, so aggregates skip NaN too."""
    c = F.col(col) if isinstance(col, str) else col
    if dtype is not None and is_floating(dtype):
        return F.when(~F.isnan(c), c)
    return c


def ascii_trim(col: str | Column) -> Column:
    """Remove leading and trailing ASCII spaces and tabs only."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def plain_int(col: str | Column) -> Column:
    """Parse text as a 32-bit integer when it is a plain integer, else NULL.

    Plain means: after trimming ASCII blanks, an optional sign and ASCII
    digits 0-9 whose value fits a signed 32-bit int. Leading zeros are fine;
    decimals, separators, words and non-ASCII digits are not.
    """
    s = ascii_trim(col)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def is_plain_int(col: str | Column) -> Column:
    return F.coalesce(plain_int(col).isNotNull(), F.lit(False))


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def at_or_after_age_limit(tested: Column, now: Column, max_age_hours: float) -> Column:
    """``tested >= now - max_age_hours``, compared in whole microseconds."""
    limit = int(round(max_age_hours * MICROS_PER_HOUR))
    return F.unix_micros(tested) >= F.unix_micros(now) - F.lit(limit)


def decimal_text(col: str | Column) -> Column:
    """A double as plain decimal text (no exponent), NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    plain = c.cast("string")
    fixed = F.regexp_replace(F.regexp_replace(F.format_string("%.10f", c), "0+$", ""), r"\.$", ".0")
    tiny = F.regexp_replace(F.regexp_replace(F.format_string("%.345f", c), "0+$", ""), r"\.$", ".0")
    a = F.abs(c)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(c) | (a == F.lit(float("inf"))), plain)
            .when((a == 0) | ((a >= 1e-3) & (a < 1e7)), plain)
            .when(a >= 1e7, fixed)
            .otherwise(tiny))
