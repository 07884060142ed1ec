"""Typed conversions: flags, strict casts that fail the job, lenient casts that give NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")
FRACTIONAL_TYPES = ("float", "double")

# Spark also reads texts such as "1.5d" and "NaN" as numbers; these jobs do not.
PLAIN_NUMBER = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def to_flag(c: Column, true_value: str = "True") -> Column:
    """True only for the exact text ``true_value``; anything else, NULL included, is false."""
    return c.eqNullSafe(F.lit(true_value))


def cast_lenient(c: Column, data_type: str) -> Column:
    """Convert text to ``data_type``; text that is not a valid value becomes NULL."""
    if data_type in FRACTIONAL_TYPES:
        return F.when(c.rlike(PLAIN_NUMBER), c.try_cast(data_type))
    return c.try_cast(data_type)


def cast_lenient_integral(c: Column, data_type: str = "bigint") -> Column:
    """Text to an integer type, accepting a zero fraction such as ``"12.0"``; else NULL."""
    converted = c.try_cast(data_type)
    whole = F.regexp_extract(c, r"^\s*([+-]?\d+)\.0*\s*$", 1)
    return F.coalesce(converted, F.when(whole != "", whole.try_cast(data_type)))


def cast_strict(c: Column, data_type: str, name: str, allow_null: bool = True) -> Column:
    """Convert text to ``data_type`` and fail the job on text that is not a valid value.

    Integer types accept a whole number with a zero fraction such as ``"12.0"``.  With
    ``allow_null=False`` a NULL input fails the job as well.
    """
    converted = cast_lenient_integral(c, data_type) if data_type in INTEGRAL_TYPES else cast_lenient(c, data_type)
    bad = c.isNotNull() & converted.isNull()
    result = F.when(bad, F.raise_error(F.concat(F.lit(f"invalid {data_type} in column {name}: "), c)))
    if not allow_null:
        result = result.when(c.isNull(), F.raise_error(F.lit(f"missing value in column {name}")))
    return result.otherwise(converted).cast(data_type)


def date_strict(c: Column, name: str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse date text with ``fmt`` and fail the job on text that is not a valid date."""
    converted = F.try_to_date(c, fmt)
    bad = c.isNotNull() & converted.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"invalid date in column {name}: "), c))).otherwise(converted).cast("date")


def from_epoch_seconds(c: Column) -> Column:
    """Epoch seconds to a timestamp (shown in the session time zone)."""
    return F.timestamp_seconds(c)
