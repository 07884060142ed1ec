"""Column expressions over VARIANT values of ragged records.

A record value may be a JSON string, a list, a number or JSON null.  JSON null is a
*variant* null, which is not SQL NULL, so each helper maps it to SQL NULL explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_null(v: Column) -> Column:
    """True for JSON null, false for any other value, NULL when the key is absent."""
    return F.call_function("is_variant_null", v)


def json_type(v: Column) -> Column:
    """The value's type name, e.g. ``STRING``, ``BIGINT``, ``ARRAY<STRING>``, ``VOID``."""
    return F.call_function("schema_of_variant", v)


def is_json_string(v: Column) -> Column:
    return json_type(v) == F.lit("STRING")


def present_value(v: Column) -> Column:
    """True when the key is present and holds something other than JSON null."""
    return v.isNotNull() & ~is_json_null(v)


def string_value(v: Column) -> Column:
    """The text of a JSON string; NULL for any other value."""
    return F.when(is_json_string(v), v.cast("string"))


def compact_json(v: Column) -> Column:
    """Compact JSON text of the value; NULL for JSON null or an absent key."""
    return F.when(present_value(v), F.to_json(v))


def text_or_json(v: Column) -> Column:
    """A string as its text, any other value as compact JSON, JSON null as NULL."""
    return F.when(is_json_string(v), v.cast("string")).otherwise(compact_json(v))


def flatten_text(v: Column) -> Column:
    """A list joined with single spaces, a string as it is, a number as its text.

    JSON null and an absent key give NULL.
    """
    as_list = F.array_join(v.try_cast("array<string>"), " ")
    return F.when(present_value(v), F.coalesce(as_list, v.try_cast("string")))


def as_string_list(v: Column) -> Column:
    """A list as ``array<string>``; a lone string or number becomes a one-element list."""
    return F.when(
        present_value(v),
        F.coalesce(v.try_cast("array<string>"), F.array(v.try_cast("string"))),
    )
