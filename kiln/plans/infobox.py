"""Infobox records: film selection, key merging, deduplication, parsing and profiling.

The cleaning stages, in order:

1. ``film_records``   keep records with a director key and an IMDb link and no episode count;
2. ``with_imdb_ids``  extract the seven-digit title id from the link;
3. ``survivors``      keep the first record (smallest ``record_id``) per id, NULL ids as one group;
4. ``canonical``      fold alternate titles into one map and resolve synonym keys;
5. ``clean_infobox_table`` widen the surviving fields, drop the sparse ones and parse money,
   dates and running times.

Every stage is a DataFrame transformation of ``(record_id, rec MAP<STRING,VARIANT>)``; the
query functions at the bottom read the ``wiki_films`` table of a folder and run one stage.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import patterns as P
from kiln.functions import text as T
from kiln.functions import variant as V
from kiln.operators import clean, profile
from kiln.operators import records as R
from kiln.sources import sinks, tables

# Record fields kept as plain text; every other list-capable field becomes array<string>.
TEXT_FIELDS = ("url", "title", "imdb_link")
# Parsed fields and the raw fields they replace.
PARSED_FROM = {"box_office": "Box office", "budget": "Budget", "release_date": "Release date", "running_time": "Running time"}
SPARSE_LIMIT = 0.9


# ---------------------------------------------------------------- stages over DataFrames


def records_of(raw: DataFrame) -> DataFrame:
    """``wiki_films`` rows to ``(record_id, rec)``."""
    return R.parse_records(raw, "body", "record_id")


def film_records(records: DataFrame) -> DataFrame:
    """Records that describe a film: a director key, an IMDb link, no episode count."""
    return R.filter_keys(records, any_of=P.DIRECTOR_KEYS, all_of=[P.LINK_KEY], none_of=[P.EPISODE_KEY])


def imdb_id_of(rec: Column) -> Column:
    return T.extract_imdb_id(V.string_value(rec[P.LINK_KEY]))


def with_imdb_ids(films: DataFrame) -> DataFrame:
    return films.withColumn("imdb_id", imdb_id_of(F.col("rec")))


def survivors(records: DataFrame) -> DataFrame:
    """The first film record per IMDb id, in input order: ``(record_id, rec, imdb_id)``."""
    return R.first_per_key(with_imdb_ids(film_records(records)), "imdb_id", "record_id")


def survivor_ids(records: DataFrame) -> DataFrame:
    """``imdb_id, record_id`` of the survivors, found without moving whole records."""
    return with_imdb_ids(film_records(records)).groupBy("imdb_id").agg(F.min("record_id").alias("record_id"))


def merged_rec(rec: Column) -> Column:
    """The record with alternate-title keys removed and synonym keys resolved."""
    return R.merge_keys(R.without_keys(rec, P.ALT_TITLE_KEYS), P.FIELD_SYNONYMS)


def canonical(df: DataFrame) -> DataFrame:
    """Adds ``merged`` (the resolved record map) and ``alt_titles`` (map or NULL)."""
    return df.withColumn("alt_titles", R.fold_keys(F.col("rec"), P.ALT_TITLE_KEYS)).withColumn(
        "merged", merged_rec(F.col("rec"))
    )


@lru_cache(maxsize=None)
def merged_value(field: str) -> Column:
    """The winning value of a canonical field (a VARIANT), straight from ``rec``.

    Column expressions are unresolved and immutable, so this and the other expression
    builders below are built once per process and reused by every plan.
    """
    _, value = R.winner("rec", P.FIELD_SYNONYMS[field])
    return value


@lru_cache(maxsize=None)
def field_text(field: str, merged: bool = False) -> Column:
    """A field's text with lists joined by single spaces; NULL when absent or JSON null."""
    value = merged_value(field) if merged else F.col("rec")[field]
    return V.flatten_text(value)


@lru_cache(maxsize=None)
def _text_columns() -> tuple[Column, ...]:
    return (
        field_text("Box office").alias("_box_office_text"),
        field_text("Budget").alias("_budget_text"),
        field_text("Release date", merged=True).alias("_release_text"),
        field_text("Running time", merged=True).alias("_running_text"),
    )


@lru_cache(maxsize=None)
def _parsed_columns() -> tuple[Column, ...]:
    return (
        T.box_office_dollars(F.col("_box_office_text")).alias("box_office"),
        T.budget_dollars(F.col("_budget_text")).alias("budget"),
        T.parse_release_date(F.col("_release_text")).alias("release_date"),
        T.parse_running_minutes(F.col("_running_text")).alias("running_time"),
    )


def parsed_fields(df: DataFrame) -> DataFrame:
    """Adds the four parsed columns to survivors.

    The free texts are projected first and parsed in a second projection, so each text is
    built once and the regular expressions read a plain column.
    """
    texts = df.select("*", *_text_columns())
    return texts.select(*[F.col(f"`{c}`") for c in df.columns], *_parsed_columns())


def field_profile(surv: DataFrame) -> DataFrame:
    """Per field of the survivors after merging: ``field, non_null, kept`` under the 90% rule.

    Fields are the record keys that are neither synonyms nor alternate titles, the ten
    canonical fields with a present candidate, ``imdb_id``, and ``alt_titles`` when any
    alternate title is present.  One pass over the survivors emits ``(field, present,
    has value)`` entries and one aggregation counts them; ``imdb_id`` is an entry of every
    survivor, so its entry count is the number of survivors.
    """
    counts = (
        surv.select(F.inline(_profile_entries()))
        .filter(F.col("present"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_if("has").alias("non_null"))
    )
    total = F.coalesce(counts.filter(F.col("field") == "imdb_id").select("entries").scalar(), F.lit(0))
    return counts.select(
        "field",
        "non_null",
        ((total - F.col("non_null")) < F.lit(SPARSE_LIMIT) * total).alias("kept"),
    )


@lru_cache(maxsize=None)
def _profile_entries() -> Column:
    """Per survivor, an array of ``(field, present, has)`` entries for the field profile."""
    skip = F.array(*[F.lit(k) for k in sorted({k for c in P.FIELD_SYNONYMS.values() for k in c} | {*P.ALT_TITLE_KEYS, "alt_titles", "imdb_id"})])
    plain = F.transform(
        F.map_entries(F.col("rec")),
        lambda e: F.struct(
            e["key"].alias("field"),
            (~F.array_contains(skip, e["key"])).alias("present"),
            V.present_value(e["value"]).alias("has"),
        ),
    )
    derived = []
    for field, cands in P.FIELD_SYNONYMS.items():
        present, value = R.winner("rec", cands)
        derived.append(F.struct(F.lit(field).alias("field"), present.alias("present"), V.present_value(value).alias("has")))
    alt_present = R.has_any_key(P.ALT_TITLE_KEYS)
    derived.append(F.struct(F.lit("alt_titles").alias("field"), alt_present.alias("present"), alt_present.alias("has")))
    derived.append(F.struct(F.lit("imdb_id").alias("field"), F.lit(True).alias("present"), F.col("imdb_id").isNotNull().alias("has")))
    return F.concat(F.coalesce(plain, F.array().cast(plain_type())), F.array(*derived))


def plain_type() -> str:
    return "array<struct<field:string,present:boolean,has:boolean>>"


def clean_infobox_table(records: DataFrame) -> DataFrame:
    """Typed, deduplicated film table of the infobox records, which are read and parsed once.

    Surviving fields are widened to columns, fields that are at least 90% NULL over the
    survivors are dropped, and box office, budget, release date and running time are
    replaced by parsed ``box_office``, ``budget`` (dollars), ``release_date`` (date) and
    ``running_time`` (minutes) columns, which are always present.  Plain-text fields stay
    strings, ``year`` is a number, ``alt_titles`` a map and every other field an
    ``array<string>`` (a lone string becomes one element).  A field whose name differs from
    an earlier column's only by case gets a suffix: ``starring#2``.
    """
    kept_records = sinks.written_once(survivors(records), "infobox-survivors")
    profile_rows = field_profile(kept_records).filter("kept").select("field").collect()
    kept = sorted(r["field"] for r in profile_rows)
    cols = [F.col("record_id"), F.col("imdb_id")]
    seen = Counter(["record_id", "imdb_id", *PARSED_FROM])
    for field in kept:
        if field in ("imdb_id",) or field in PARSED_FROM.values():
            continue
        seen[field.lower()] += 1
        number = seen[field.lower()]
        cols.append(_typed_field(field).alias(field if number == 1 else f"{field}#{number}"))
    return parsed_fields(kept_records).select(*cols, *PARSED_FROM.keys())


@lru_cache(maxsize=None)
def _typed_field(field: str) -> Column:
    """One surviving field of the typed infobox table, as its output column."""
    value = merged_value(field) if field in P.FIELD_SYNONYMS else F.col("rec")[field]
    if field == "alt_titles":
        return R.fold_keys(F.col("rec"), P.ALT_TITLE_KEYS).alias("alt_titles")
    if field in TEXT_FIELDS:
        return V.text_or_json(value).alias(field)
    if field == "year":
        return F.when(V.present_value(value), value.try_cast("bigint")).alias(field)
    return V.as_string_list(value).alias(field)


def survivor_values(records: DataFrame) -> DataFrame:
    """Per survivor: ids, raw title and language, and the four parsed values."""
    return parsed_fields(survivors(records)).select(
        "record_id",
        "imdb_id",
        V.string_value(F.col("rec")["title"]).alias("title_wiki"),
        V.compact_json(F.col("rec")["Language"]).alias("language"),
        V.compact_json(merged_value("Production company(s)")).alias("companies"),
        "box_office",
        "budget",
        "release_date",
        "running_time",
    )


def _text_values(records: DataFrame, field: str, merged: bool = False) -> DataFrame:
    return survivors(records).select("record_id", field_text(field, merged).alias("value")).filter(F.col("value").isNotNull())


# ---------------------------------------------------------------- queries over a folder


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return records_of(tables.wiki_films(spark, folder))


def infobox_film_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Record ids of the records that describe a film."""
    return film_records(_records(spark, folder)).select("record_id")


def infobox_alt_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each film record's alternate titles folded into one map (NULL when none)."""
    return film_records(_records(spark, folder)).select(
        "record_id", R.fold_keys(F.col("rec"), P.ALT_TITLE_KEYS).alias("alt_titles")
    )


def infobox_field_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One row per film record and canonical field: the winning synonym's JSON text."""
    films = film_records(_records(spark, folder))
    return films.select("record_id", F.explode(R.merged_fields(F.col("rec"), P.FIELD_SYNONYMS)).alias("e")).select(
        "record_id", F.col("e.field").alias("field"), V.compact_json(F.col("e.value")).alias("value")
    )


def infobox_imdb_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The seven-digit IMDb title id of each film record's link."""
    return with_imdb_ids(film_records(_records(spark, folder))).select("record_id", "imdb_id")


def infobox_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The surviving (first) film record per IMDb id."""
    return survivor_ids(_records(spark, folder)).select("record_id", "imdb_id")


def infobox_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per top-level key of the raw records: records holding a value, and all others."""
    raw = tables.wiki_films(spark, folder)
    total = raw.count()
    counts = R.key_presence(records_of(raw)).groupBy("key").agg(F.count_if("has_value").alias("non_null"))
    return counts.select("key", "non_null", (F.lit(total) - F.col("non_null")).alias("nulls"))


def infobox_sparse_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Which canonical survivor fields are kept by the 90% NULL rule."""
    return field_profile(survivors(_records(spark, folder)))


def infobox_funnel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Record counts at the raw, film and unique stages."""
    recs = _records(spark, folder)
    stages = [
        ("raw", recs),
        ("films", film_records(recs)),
        ("unique", survivor_ids(recs)),
    ]
    out = None
    for name, df in stages:
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


def infobox_language_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of the survivors' Language values, lists counted as whole lists."""
    surv = survivors(_records(spark, folder)).select(V.compact_json(F.col("rec")["Language"]).alias("value"))
    return profile.value_counts(surv, "value", dropna=False, count_name="records")


def box_office_list_values(spark: SparkSession, folder: str) -> DataFrame:
    """Survivors whose Box office holds a list or a number rather than a string."""
    surv = survivors(_records(spark, folder)).withColumn("_box_office", F.col("rec")["Box office"])
    return clean.non_strings(surv, "_box_office").select("record_id", F.to_json("_box_office").alias("value"))


def box_office_dollars(spark: SparkSession, folder: str) -> DataFrame:
    """Dollars of each survivor's box office text."""
    vals = _text_values(_records(spark, folder), "Box office")
    return vals.select("record_id", T.box_office_dollars(F.col("value")).alias("box_office"))


def budget_dollars(spark: SparkSession, folder: str) -> DataFrame:
    """Dollars of each survivor's budget text, citation marks removed."""
    vals = _text_values(_records(spark, folder), "Budget")
    return vals.select("record_id", T.budget_dollars(F.col("value")).alias("budget"))


def release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar date of each survivor's merged release-date text."""
    vals = _text_values(_records(spark, folder), "Release date", merged=True)
    return vals.select("record_id", T.parse_release_date(F.col("value")).alias("release_date"))


def running_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes of each survivor's merged running-time text (0 when unparseable)."""
    vals = _text_values(_records(spark, folder), "Running time", merged=True)
    return vals.select("record_id", T.parse_running_minutes(F.col("value")).alias("running_time"))


MONEY_FIELDS = ("Box office", "Budget")


def _money_values(spark: SparkSession, folder: str) -> DataFrame:
    recs = survivors(_records(spark, folder))
    parts = [
        recs.select("record_id", F.lit(field).alias("field"), field_text(field).alias("value"))
        for field in MONEY_FIELDS
    ]
    return parts[0].unionByName(parts[1]).filter(F.col("value").isNotNull())


def money_format_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per money field: how many texts contain each money form; zero for a field without texts."""
    fields = spark.createDataFrame([(None, f, None) for f in MONEY_FIELDS], "record_id bigint, field string, value string")
    vals = _money_values(spark, folder).unionByName(fields)
    return profile.pattern_coverage(
        vals,
        "value",
        {"form_one": T.money_form_one, "form_two": T.money_form_two},
        by=["field"],
    )


def money_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Money texts matching neither money form."""
    vals = _money_values(spark, folder)
    return clean.unmatched(vals, "value", [T.money_form_one, T.money_form_two]).select("record_id", "field", "value")


def date_format_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many release-date texts contain each of the four date forms."""
    vals = _text_values(_records(spark, folder), "Release date", merged=True)
    tests = {f"form_{i}": (lambda c, i=i: T.date_form_matches(c, i)) for i in range(1, 5)}
    return profile.pattern_coverage(vals, "value", tests)


def date_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Release-date texts containing none of the four date forms."""
    vals = _text_values(_records(spark, folder), "Release date", merged=True)
    tests = [lambda c, i=i: T.date_form_matches(c, i) for i in range(1, 5)]
    return clean.unmatched(vals, "value", tests).select("record_id", "value")


def duration_format_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many running-time texts are plain minutes, and how many start with a number and m."""
    vals = _text_values(_records(spark, folder), "Running time", merged=True)
    return profile.pattern_coverage(
        vals, "value", {"minutes_only": T.duration_minutes_only, "starts_minutes": T.duration_starts_minutes}
    )


def duration_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Running-time texts that do not begin with a number of minutes."""
    vals = _text_values(_records(spark, folder), "Running time", merged=True)
    return clean.unmatched(vals, "value", [T.duration_starts_minutes]).select("record_id", "value")


def widen_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record spread into one column per key present anywhere."""
    return R.widen(_records(spark, folder))


def clean_infoboxes(spark: SparkSession, folder: str) -> DataFrame:
    """The typed, deduplicated infobox film table."""
    return clean_infobox_table(_records(spark, folder))
