"""Row and column cleaning operators with the two-valued comparison rules of the jobs.

A comparison with a missing value counts as false, except "not equal", which counts as
true; the helpers below spell that out with ``coalesce`` so SQL's three-valued logic does
not silently drop rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def where_missing(df: DataFrame, c: str, blank: bool = False) -> DataFrame:
    """Rows whose ``c`` is NULL, or with ``blank`` also an empty text."""
    cond = F.col(c).isNull()
    if blank:
        cond = cond | (F.col(c).cast("string") == F.lit(""))
    return df.filter(cond)


def outside_domain(df: DataFrame, c: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose ``c`` is NULL or not one of ``allowed`` (exact comparison)."""
    return df.filter(~F.coalesce(F.col(c).isin(*allowed), F.lit(False)))


def disagreements(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where ``a`` and ``b`` differ, including rows where either is NULL."""
    return df.filter(F.coalesce(F.col(a) != F.col(b), F.lit(True)))


def drop_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; a NULL predicate keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def where_true(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows where the predicate is true; a NULL predicate drops the row."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def zero_fallback(primary: Column, fallback: Column) -> Column:
    """``fallback`` where ``primary`` is exactly 0, else ``primary`` (NULL stays NULL)."""
    return F.when(primary == 0, fallback).otherwise(primary)


def fill_zero_from(df: DataFrame, pairs: Mapping[str, str]) -> DataFrame:
    """For each ``primary: fallback`` pair, replace zeros of primary, then drop fallback."""
    dropped = set(pairs.values())
    return df.select(
        *[
            zero_fallback(F.col(f"`{c}`"), F.col(f"`{pairs[c]}`")).alias(c) if c in pairs else F.col(f"`{c}`")
            for c in df.columns
            if c not in dropped
        ]
    )


def fill_nulls(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    """Replace NULL in the given columns with a constant."""
    return df.select(
        *[F.coalesce(F.col(f"`{c}`"), F.lit(value)).alias(c) if c in cols else F.col(f"`{c}`") for c in df.columns]
    )


def drop_sparse(df: DataFrame, max_null: float = 0.9) -> DataFrame:
    """Keep columns whose NULL count is strictly below ``max_null`` of the rows.

    One aggregation counts the non-NULL values of every column; the column choice is a
    schema-sized result.
    """
    counts = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).collect()[0]
    n = counts["__n"]
    keep = [c for i, c in enumerate(df.columns) if (n - counts[f"c{i}"]) < max_null * n]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def non_strings(df: DataFrame, c: str) -> DataFrame:
    """Rows whose VARIANT ``c`` holds a value other than a string or JSON null (a list, a
    number, an object)."""
    v = F.col(c)
    present = v.isNotNull() & ~F.call_function("is_variant_null", v)
    return df.filter(present & (F.call_function("schema_of_variant", v) != F.lit("STRING")))


def unmatched(df: DataFrame, c: str, tests: Sequence[Callable[[Column], Column]]) -> DataFrame:
    """Rows whose non-NULL text ``c`` passes none of the format tests."""
    cond = F.col(c).isNotNull()
    for test in tests:
        cond = cond & ~test(F.col(c))
    return df.filter(cond)


def paired_values(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    fill=None,
    where: Column | None = None,
) -> DataFrame:
    """The ``(x, y)`` comparison table of two sources.

    ``where`` sees the values before ``fill`` replaces NULLs (a NULL condition drops the row).
    """
    src = df if where is None else df.filter(F.coalesce(where, F.lit(False)))
    def filled(c: str) -> Column:
        return F.col(c) if fill is None else F.coalesce(F.col(c), F.lit(fill))
    return src.select(*keys, filled(x).alias(x), filled(y).alias(y))
