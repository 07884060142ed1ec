"""Profiling operators: frequencies, null profiles, constant columns, pattern coverage,
summary statistics and equal-width histograms.

Each is one or two aggregations with partial (map-side) aggregation, so a hot value or a
skewed group costs one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_values(df: DataFrame, c: str, name: str = "count") -> DataFrame:
    """One row with the number of non-NULL values of ``c`` (not a distinct count)."""
    return df.agg(F.count(F.col(c)).alias(name))


def value_counts(df: DataFrame, c: str, dropna: bool = True, count_name: str = "count") -> DataFrame:
    """Frequency of each value of ``c``, NULL as its own value unless ``dropna``."""
    src = df.filter(F.col(c).isNotNull()) if dropna else df
    return src.groupBy(c).agg(F.count(F.lit(1)).alias(count_name))


def pattern_coverage(
    df: DataFrame,
    c: str,
    tests: Mapping[str, Callable[[Column], Column]],
    by: Sequence[str] = (),
    name: str = "format",
) -> DataFrame:
    """How many values of ``c`` pass each named test, with the number of values.

    One aggregation computes every test; the result has one row per test (and group).
    NULLs are not counted; a group of NULLs only is reported with zero counts.
    """
    aggs = [F.count_if(fn(F.col(c))).alias(f"m{i}") for i, fn in enumerate(tests.values())]
    agg = (df.groupBy(*by) if by else df).agg(F.count(c).alias("values"), *aggs)
    stack = F.explode(
        F.array(*[F.struct(F.lit(k).alias(name), F.col(f"m{i}").alias("matches")) for i, k in enumerate(tests)])
    ).alias("t")
    # Without groups the aggregate always has one row, so empty input still reports
    # every test with zero counts.
    return agg.select(*by, "values", stack).select(
        *by, F.col(f"t.{name}").alias(name), F.col("t.matches").alias("matches"), "values"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: name, 1-based position, type name, NULL count and non-NULL count."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column"),
                    F.lit(i + 1).alias("position"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    (F.col("__n") - F.col(f"c{i}")).alias("nulls"),
                    F.col(f"c{i}").alias("non_null"),
                )
                for i, f in enumerate(fields)
            ]
        )
    ).alias("p")
    return agg.select(rows).select("p.*")


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns with exactly one distinct value over all rows, NULL counting as a value.

    A column is constant when every row is NULL, or no row is NULL and min equals max.
    ``value`` is the constant as text (NULL for an all-NULL column).  No rows for empty input.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"k{i}"), F.min(c).cast("string").alias(f"lo{i}"), F.max(c).cast("string").alias(f"hi{i}")]
    agg = df.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        n, k, lo, hi = F.col("__n"), F.col(f"k{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")
        constant = (n > 0) & ((k == 0) | ((k == n) & lo.eqNullSafe(hi)))
        entries.append(F.struct(F.lit(f.name).alias("column"), lo.alias("value"), constant.alias("constant")))
    return (
        agg.select(F.explode(F.array(*entries)).alias("e"))
        .filter("e.constant")
        .select(F.col("e.column").alias("column"), F.col("e.value").alias("value"))
    )


CUTS = 200  # parts into which a range of values is cut at each step of the search for quartiles


def _cuts(value: Column, accuracy: int) -> Column:
    shares = F.expr(f"array({', '.join(f'{i / CUTS}D' for i in range(CUTS + 1))})")  # as text, since building each literal by itself takes seconds
    return F.percentile_approx(value, shares, accuracy)


def exact_ranks(df: DataFrame, c: str, ranks: Sequence[int], count: int, cuts: Sequence[float]) -> dict[int, float]:
    """The values of the double column ``c`` at ``ranks`` (from 0) in ascending order.

    ``count`` is the number of values and ``cuts`` their approximate CUTS-quantiles.  Each step
    counts the values around the two cuts beside each rank, which settles ranks that fall on a
    cut, and cuts the range between them anew.  That range holds a fiftieth of the values at most, so
    a few steps do for any number of them, and no step holds more than its cuts in memory.
    """
    v = F.col(c)
    inside = {k: (None, None, 0, count, cuts) for k in ranks}  # range, values up to it, values in it, its cuts
    found = {}
    while inside:
        spans = {}
        for k, (low, high, before, size, cuts) in inside.items():
            place = (k - before) * CUTS // max(1, size - 1)
            span = (cuts[place - 1] if place > 1 else low, cuts[place + 2] if place + 2 < CUTS else high)
            if span[0] is not None and span[0] == span[1]:  # cuts are off by a tenth of a part at most
                found[k] = span[0]
            else:
                spans[k] = span
        if not spans:
            break
        number = {span: i for i, span in enumerate(dict.fromkeys(spans.values()))}
        steps = []
        for (low, high), i in number.items():
            above = F.lit(True) if low is None else v > F.lit(low)
            below = F.lit(True) if high is None else v < F.lit(high)
            steps += [
                F.count_if(F.lit(False) if low is None else v < F.lit(low)).alias(f"under_low{i}"),
                F.count_if(~above & v.isNotNull()).alias(f"to_low{i}"),
                F.count_if(below & v.isNotNull()).alias(f"under_high{i}"),
                F.count_if(F.lit(False) if high is None else v <= F.lit(high)).alias(f"to_high{i}"),
                _cuts(F.when(above & below, v), 10 * CUTS).alias(f"cuts{i}"),
            ]
        counted = df.agg(*steps).first()
        for k, (low, high) in spans.items():
            under_low, to_low, under_high, to_high, cuts = (counted[f"{name}{number[low, high]}"] for name in ("under_low", "to_low", "under_high", "to_high", "cuts"))
            if under_low <= k < to_low:
                found[k] = low
            elif to_low <= k < under_high:
                inside[k] = (low, high, to_low, under_high - to_low, cuts)
                if cuts[0] == cuts[-1]:
                    found[k] = cuts[0]
            elif under_high <= k < to_high:
                found[k] = high
            else:
                raise ArithmeticError(f"The values of {c} changed while they were counted.")
        inside = {k: span for k, span in inside.items() if k not in found}
    return found


def describe(df: DataFrame, c: str, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max of ``c``.

    Exact quartiles interpolate linearly at position q*(n-1) of the sorted values and are
    found by narrowing (``exact_ranks``), which reads the column again where a quartile is no common value.  With
    ``exact=False`` one pass does: quartiles then come from a mergeable quantile summary with
    rank error at most n / ``accuracy``.
    """
    values = df.select(F.col(c).cast("double").alias("v"))
    summary = [
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
        F.max("v").alias("max"),
    ]
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    columns = ["count", "mean", "std", "min", *quartiles, "max"]
    if not exact:
        return values.agg(*summary, *[F.percentile_approx("v", q, accuracy).alias(name) for name, q in quartiles.items()]).select(*columns)
    row = values.agg(*summary, _cuts(F.col("v"), 10 * CUTS).alias("cuts")).first().asDict()
    places = {name: divmod(q * (row["count"] - 1), 1) for name, q in quartiles.items()} if row["count"] else {}
    ranks = sorted({int(k) + more for k, rest in places.values() for more in ((0, 1) if rest else (0,))})
    at = exact_ranks(values, "v", ranks, row["count"], row["cuts"])
    for name, (k, rest) in places.items():
        row[name] = at[int(k)] * (1 - rest) + at[int(k) + 1] * rest if rest else at[int(k)]
    schema = ", ".join(f"{name} {'bigint' if name == 'count' else 'double'}" for name in columns)
    return df.sparkSession.createDataFrame([tuple(row.get(name) for name in columns)], schema)


def min_max_avg(df: DataFrame, c: str, names: Sequence[str] = ("min", "max", "avg")) -> DataFrame:
    """One row: minimum, maximum and mean of ``c`` (NULLs skipped)."""
    v = F.col(c)
    return df.agg(F.min(v).alias(names[0]), F.max(v).alias(names[1]), F.avg(v).alias(names[2]))


def histogram(df: DataFrame, c: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of the non-NULL values of ``c``: ``bin, lower, upper, count``.

    The bins span min to max (widened by 0.5 each way when they are equal); a value v falls
    in bin b when ``lower <= v < upper``, the last bin also taking the maximum.  Empty bins
    are kept.  No rows when there are no values.  The bounds come from one small
    aggregation; the binning is a second aggregation with map-side combining, and the bin
    ids are joined to a ``bins``-row range to keep the empty ones.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    spark = df.sparkSession
    v = F.col(c).cast("double")
    values = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins

    def lower_of(b: Column) -> Column:
        return F.lit(lo) + (b - 1).cast("double") * F.lit(width)

    guess = F.least(F.greatest(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(1)), F.lit(bins))
    # Move a value across a boundary when floating-point division put it on the wrong
    # side of the bounds reported below.
    b = (
        F.when((guess > 1) & (F.col("v") < lower_of(guess)), guess - 1)
        .when((guess < bins) & (F.col("v") >= lower_of(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counts = values.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(F.broadcast(counts), "bin", "left")
        .select(
            F.col("bin"),
            lower_of(F.col("bin")).alias("lower"),
            lower_of(F.col("bin") + 1).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )
