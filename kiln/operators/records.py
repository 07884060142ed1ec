"""Operators on ragged records held as ``(record_id, rec MAP<STRING, VARIANT>)``.

Keys are case-sensitive and carry meaning by presence, so records are kept as a map from
key to VARIANT value rather than a struct: a key holding JSON null is still present, and
keys that differ only by case or a trailing space stay distinct.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions import variant as V

RECORD_MAP = "map<string,variant>"


def parse_records(df: DataFrame, body: str = "body", record_id: str = "record_id") -> DataFrame:
    """Parse one JSON object per row into ``(record_id, rec)``.

    A body that is not a JSON object gives a NULL map, so the record holds no keys.  The
    map comes out of a one-element ``explode``, so filters on ``rec`` stay above the parse
    instead of being pushed below it with the parse copied in: each body is parsed once.
    """
    parsed = F.explode(F.array(F.from_json(F.col(body), RECORD_MAP))).alias("rec")
    return df.select(F.col(record_id).alias("record_id"), parsed)


def has_key(key: str, rec: str = "rec") -> Column:
    return F.coalesce(F.map_contains_key(F.col(rec), F.lit(key)), F.lit(False))


def filter_keys(
    df: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
    rec: str = "rec",
) -> DataFrame:
    """Keep records holding one of ``any_of``, every key of ``all_of`` and none of ``none_of``.

    Presence is what counts: a key holding JSON null is present.
    """
    cond = F.lit(True)
    if any_of:
        cond = cond & _any(has_key(k, rec) for k in any_of)
    for k in all_of:
        cond = cond & has_key(k, rec)
    for k in none_of:
        cond = cond & ~has_key(k, rec)
    return df.filter(cond)


def has_any_key(keys: Iterable[str], rec: str = "rec") -> Column:
    """True when the record holds at least one of the keys."""
    return _any(has_key(k, rec) for k in keys)


def _any(conds: Iterable[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def _key_array(keys: Iterable[str]) -> Column:
    return F.array(*[F.lit(k) for k in keys])


def without_keys(rec: Column, keys: Iterable[str]) -> Column:
    """The map minus the given keys."""
    arr = _key_array(keys)
    return F.map_filter(rec, lambda k, v: ~F.array_contains(arr, k))


def only_keys(rec: Column, keys: Iterable[str]) -> Column:
    """The map restricted to the given keys."""
    arr = _key_array(keys)
    return F.map_filter(rec, lambda k, v: F.array_contains(arr, k))


def fold_keys(rec: Column, keys: Sequence[str]) -> Column:
    """Map of the given keys present in the record, values as text; NULL when none occur.

    A string value is kept as its text; a list or number as compact JSON; JSON null as NULL.
    """
    folded = F.transform_values(only_keys(rec, keys), lambda k, v: V.text_or_json(v))
    return F.when(F.size(folded) > 0, folded)


def sql_text(value: str) -> str:
    """A SQL string literal of ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def winner(rec: Column | str, candidates: Sequence[str]) -> tuple[Column, Column]:
    """(present, value) of the first candidate key present in the record.

    Each is written as one SQL expression over the map column, which builds the same
    ``CASE WHEN`` tree as chained column calls in a single step.
    """
    name = rec if isinstance(rec, str) else "rec"
    tests = [f"map_contains_key(`{name}`, {sql_text(k)})" for k in candidates]
    present = F.expr("coalesce(" + " OR ".join(tests) + ", false)")
    branches = " ".join(f"WHEN {t} THEN `{name}`[{sql_text(k)}]" for t, k in zip(tests, candidates))
    return present, F.expr(f"CASE {branches} END")


def merge_keys(rec: Column, synonyms: Mapping[str, Sequence[str]]) -> Column:
    """Replace synonym keys by their canonical field; the strongest present synonym wins.

    Every source key is removed, and each canonical field with a present candidate holds the
    winning value, even when that value is JSON null.
    """
    sources = {k for cands in synonyms.values() for k in cands}
    entries = []
    for field, cands in synonyms.items():
        present, value = winner(rec, cands)
        entries.append(F.struct(F.lit(field).alias("key"), value.alias("value"), present.alias("present")))
    kept = F.filter(F.array(*entries), lambda e: e["present"])
    merged = F.map_from_entries(F.transform(kept, lambda e: F.struct(e["key"], e["value"])))
    return F.map_concat(without_keys(rec, sources), merged)


def merged_fields(rec: Column, synonyms: Mapping[str, Sequence[str]]) -> Column:
    """Array of ``(field, value)`` for each canonical field with a present candidate."""
    entries = []
    for field, cands in synonyms.items():
        present, value = winner(rec, cands)
        entries.append(F.struct(F.lit(field).alias("field"), value.alias("value"), present.alias("present")))
    return F.transform(
        F.filter(F.array(*entries), lambda e: e["present"]),
        lambda e: F.struct(e["field"].alias("field"), e["value"].alias("value")),
    )


def first_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep the row with the smallest ``order`` for each ``key``; NULL keys form one group.

    One ``min_by`` aggregation with partial (map-side) aggregation: every task reduces each
    key to one candidate row before the shuffle, so a key holding a large share of the rows
    never lands whole in one task, the rows are read once, and the survivor does not depend
    on how the input is split.  ``order`` must be unique.
    """
    others = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.min_by(F.struct(*[F.col(f"`{c}`") for c in others]), F.col(order)).alias("__first"))
    return best.select(*[F.col(f"__first.`{c}`").alias(c) if c != key else F.col(f"`{c}`") for c in df.columns])


def key_presence(df: DataFrame, rec: str = "rec") -> DataFrame:
    """One row per (record, key): ``key`` and whether it holds a value other than JSON null.

    A key written twice in one record counts once, with its first value.
    """
    return df.select(F.explode(F.array_distinct(F.map_keys(F.col(rec)))).alias("key"), F.col(rec).alias("rec")).select(
        "key", V.present_value(F.col("rec")[F.col("key")]).alias("has_value")
    )


def distinct_keys(df: DataFrame, rec: str = "rec") -> list[str]:
    """The distinct keys over all records (a schema-sized result), in sorted order."""
    rows = df.select(F.explode(F.map_keys(F.col(rec))).alias("key")).distinct().collect()
    return sorted(r["key"] for r in rows)


def widen(df: DataFrame, keys: Sequence[str] | None = None, rec: str = "rec", keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """One column per key, NULL where a record lacks the key or holds JSON null.

    Values are strings as text and other values as compact JSON.  Keys that differ only by
    case would clash as Spark column names, so later ones get a ``#2``, ``#3`` suffix.
    """
    keys = distinct_keys(df, rec) if keys is None else list(keys)
    seen: dict[str, int] = {}
    cols = [F.col(c) for c in keep]
    for k in keys:
        n = seen.get(k.lower(), 0) + 1
        seen[k.lower()] = n
        name = k if n == 1 else f"{k}#{n}"
        cols.append(V.text_or_json(F.col(rec)[k]).alias(name))
    return df.select(*cols)
