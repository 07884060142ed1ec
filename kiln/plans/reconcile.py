"""Reconciling infobox films with the catalogue, and the comparisons between the sources.

Matching is on the IMDb id with NULL equal to NULL, so the one surviving record without an
id pairs with every catalogue row without one; repeated catalogue rows and ids each give
their own pair, since only the infobox side is deduplicated.  The infobox side holds one
row per id, so no key can fan out beyond the catalogue rows that share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions import casts, text
from kiln.functions import patterns as P
from kiln.functions import variant as V
from kiln.operators import clean, pivot, profile
from kiln.plans import catalogue as cat
from kiln.plans import infobox as ib
from kiln.sources import tables

# The reconciled film table: output name and its source column after the merge, in order.
FILM_COLUMNS = (
    ("imdb_id", "imdb_id"), ("kaggle_id", "id"), ("title", "title_kaggle"),
    ("original_title", "original_title"), ("tagline", "tagline"),
    ("belongs_to_collection", "belongs_to_collection"), ("wikipedia_url", "url"),
    ("imdb_link", "imdb_link"), ("runtime", "runtime"), ("budget", "budget_kaggle"),
    ("revenue", "revenue"), ("release_date", "release_date_kaggle"), ("popularity", "popularity"),
    ("vote_average", "vote_average"), ("vote_count", "vote_count"), ("genres", "genres"),
    ("original_language", "original_language"), ("overview", "overview"),
    ("spoken_languages", "spoken_languages"), ("country", "Country"),
    ("production_companies", "production_companies"), ("production_countries", "production_countries"),
    ("distributor", "Distributor"), ("producers", "Producer(s)"), ("director", "Director"),
    ("starring", "Starring"), ("cinematography", "Cinematography"), ("editors", "Editor(s)"),
    ("writers", "Writer(s)"), ("composers", "Composer(s)"), ("based_on", "Based on"),
)
# Infobox columns the film table needs; a column pruned as sparse is supplied as NULL.
WIKI_NEEDED = {
    "url": "string", "imdb_link": "string", "Country": "array<string>", "Distributor": "array<string>",
    "Producer(s)": "array<string>", "Director": "array<string>", "Starring": "array<string>",
    "Cinematography": "array<string>", "Editor(s)": "array<string>", "Writer(s)": "array<string>",
    "Composer(s)": "array<string>", "Based on": "array<string>",
}
# Catalogue value, infobox fallback: a catalogue 0 means unknown and takes the infobox value.
FALLBACKS = {"runtime": "running_time", "budget_kaggle": "budget_wiki", "revenue": "box_office"}


SALTS = 64


def match_sources(wiki: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Inner join on ``imdb_id`` with NULL matching NULL; clashing names get suffixes.

    ``title``, ``budget`` and ``release_date`` exist on both sides and become
    ``<name>_wiki`` and ``<name>_kaggle``; the id column of the catalogue stays ``id``.

    ``wiki`` holds at most one row per id, NULL included (it is deduplicated first).  The
    catalogue rows without an id, which can be a large share, are dealt over SALTS keys, each
    with a copy of the one record without an id, so that one join does for all rows.
    """
    clash = (set(wiki.columns) & set(catalogue.columns)) - {"imdb_id"}
    w = wiki.select(*[F.col(f"`{c}`").alias(f"{c}_wiki" if c in clash else c) for c in wiki.columns])
    k = catalogue.select(*[F.col(f"`{c}`").alias(f"{c}_kaggle" if c in clash else c) for c in catalogue.columns if c != "imdb_id"], F.col("imdb_id").alias("_id"))
    no_id = F.col("imdb_id").isNull()
    keyed = w.withColumn("_salt", F.explode(F.when(no_id, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(-1)))))
    dealt = F.when(F.col("_id").isNull(), F.pmod(F.xxhash64(*[f"`{c}`" for c in k.columns]), F.lit(SALTS)).cast("int")).otherwise(-1)
    same_id = F.coalesce("imdb_id", F.lit("")) == F.coalesce("_id", F.lit(""))
    return keyed.join(k.withColumn("_dealt", dealt), same_id & (F.col("_salt") == F.col("_dealt"))).drop("_salt", "_dealt", "_id")


def build_films(wiki_clean: DataFrame, catalogue: DataFrame, drop_outliers: bool = False) -> DataFrame:
    """The 31-column reconciled film table.

    Title, release date, language and companies come from the catalogue; runtime, budget
    and revenue take the infobox value where the catalogue holds 0.  With
    ``drop_outliers``, pairs with an infobox date after 1996-01-01 and a catalogue date
    before 1965-01-01 are removed as mismatches.
    """
    missing = [F.lit(None).cast(dtype).alias(name) for name, dtype in WIKI_NEEDED.items() if name not in wiki_clean.columns]
    wiki = wiki_clean.select("*", *missing) if missing else wiki_clean
    merged = match_sources(wiki, catalogue)
    if drop_outliers:
        merged = clean.drop_where(merged, outlier_predicate("release_date_wiki", "release_date_kaggle"))

    def output(src: str):
        if src in FALLBACKS:
            primary = F.col(f"`{src}`").cast("double")
            return clean.zero_fallback(primary, F.col(f"`{FALLBACKS[src]}`").cast("double"))
        return F.col(f"`{src}`")

    return merged.select(*[output(src).alias(out) for out, src in FILM_COLUMNS])


def outlier_predicate(wiki_date: str, kaggle_date: str):
    return (F.col(wiki_date) > F.lit("1996-01-01").cast("date")) & (F.col(kaggle_date) < F.lit("1965-01-01").cast("date"))


def films_with_rating_counts(films: DataFrame, ratings: DataFrame, values=None) -> DataFrame:
    """The film table with one ``rating_<value>`` count per rating value, 0 for unrated films.

    Ratings are aggregated per film before the join, so the join sees one row per film.
    """
    counts = pivot.pivot_counts(ratings, "movieId", "rating", "userId", prefix="rating_", values=values)
    return pivot.attach_counts(films, counts, "kaggle_id", "movieId")


def source_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Matched (survivor, clean catalogue row) pairs with the values both sides offer."""
    wiki = ib.survivor_values(ib.records_of(tables.wiki_films(spark, folder)))
    catalogue = cat.clean_catalogue(spark, folder).select(
        "id", "imdb_id", F.col("title").alias("title_kaggle"), "runtime", "budget", "revenue", "release_date",
        "original_language", "production_companies",
    )
    return match_sources(wiki, catalogue).withColumnRenamed("id", "kaggle_id")


def match_by_title(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Catalogue films for infobox records without a usable IMDb link, by title and year.

    ``records`` are (record_id, rec), ``catalogue`` is the raw table.  Returns ``record_id,
    kaggle_id, candidates``: a row for each film with the record's title (``title_key``) and
    year; ``candidates`` counts them, so above 1 a match is ambiguous.
    """
    films = ib.R.filter_keys(records, any_of=P.DIRECTOR_KEYS, none_of=[P.EPISODE_KEY])
    rec = F.col("rec")
    unlinked = films.where(ib.imdb_id_of(rec).isNull()).select(
        "record_id", text.title_key(V.string_value(rec["title"])).alias("name"), rec["year"].try_cast("bigint").alias("year")
    )
    released = F.year(F.try_to_date("release_date", "yyyy-MM-dd")).cast("bigint")
    known = catalogue.where("adult = 'False'").select(
        casts.cast_lenient_integral(F.col("id")).alias("kaggle_id"), text.title_key(F.col("title")).alias("name"), released.alias("year")
    )
    found = unlinked.join(known.where("kaggle_id is not null").distinct(), ["name", "year"])
    return found.select("record_id", "kaggle_id", F.count("*").over(Window.partitionBy("record_id")).alias("candidates"))


# ---------------------------------------------------------------- queries over a folder


def unlinked_film_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue films for infobox records that carry no usable IMDb id."""
    return match_by_title(ib.records_of(tables.wiki_films(spark, folder)), tables.film_catalog(spark, folder))


def film_source_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Each surviving infobox record paired with the catalogue rows sharing its IMDb id."""
    return source_pairs(spark, folder).select("record_id", "kaggle_id", "imdb_id")


def title_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs whose titles differ, or where either title is missing."""
    pairs = source_pairs(spark, folder)
    return clean.disagreements(pairs, "title_wiki", "title_kaggle").select(
        "record_id", "kaggle_id", "title_wiki", "title_kaggle"
    )


def films_missing_title(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs without a catalogue title, with the infobox title that could replace it."""
    records = ib.survivors(ib.records_of(tables.wiki_films(spark, folder)))
    wiki = records.select("record_id", "imdb_id", V.string_value(F.col("rec")["title"]).alias("title_wiki"))
    catalogue = clean.where_missing(tables.film_catalog(spark, folder).filter("adult = 'False'"), "title", blank=True)
    untitled = catalogue.select("imdb_id", casts.cast_lenient_integral(F.col("id")).alias("kaggle_id"))
    return match_sources(wiki, untitled).select("record_id", "kaggle_id", "imdb_id", "title_wiki")


def release_date_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs with a recent infobox date against an old catalogue date."""
    pairs = source_pairs(spark, folder)
    return clean.where_true(pairs, outlier_predicate("release_date_wiki", "release_date_kaggle")).select(
        "record_id", "kaggle_id", "release_date_wiki", "release_date_kaggle"
    )


def runtime_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Infobox running time against catalogue runtime, missing values as 0."""
    pairs = source_pairs(spark, folder).withColumn("running_time", F.col("running_time").cast("double"))
    return clean.paired_values(pairs, ["record_id", "kaggle_id"], "running_time", "runtime", fill=0.0)


def budget_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Infobox budget against catalogue budget, missing values as 0."""
    pairs = source_pairs(spark, folder).withColumn("budget_kaggle", F.col("budget_kaggle").cast("double"))
    return clean.paired_values(pairs, ["record_id", "kaggle_id"], "budget_wiki", "budget_kaggle", fill=0.0)


def revenue_pairs(spark: SparkSession, folder: str, ceiling: float | None = None) -> DataFrame:
    """Infobox box office against catalogue revenue, optionally below a box-office ceiling."""
    pairs = source_pairs(spark, folder)
    where = None if ceiling is None else F.col("box_office") < F.lit(float(ceiling))
    return clean.paired_values(pairs, ["record_id", "kaggle_id"], "box_office", "revenue", fill=0.0, where=where)


def film_value_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue runtime, budget and revenue with zeros filled from the infobox values."""
    pairs = source_pairs(spark, folder)
    return pairs.select(
        "record_id",
        "kaggle_id",
        clean.zero_fallback(F.col("runtime"), F.col("running_time").cast("double")).alias("runtime"),
        clean.zero_fallback(F.col("budget_kaggle").cast("double"), F.col("budget_wiki")).alias("budget"),
        clean.zero_fallback(F.col("revenue"), F.col("box_office")).alias("revenue"),
    )


def language_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of infobox languages and catalogue original languages over matched pairs."""
    pairs = source_pairs(spark, folder)
    sides = [F.struct(F.lit(source).alias("source"), F.col(c).alias("value")) for source, c in (("wiki", "language"), ("kaggle", "original_language"))]
    return pairs.select(F.inline(F.array(*sides))).groupBy("source", "value").agg(F.count("*").alias("pairs"))


def reconcile_films(spark: SparkSession, folder: str) -> DataFrame:
    """The 31-column film table built from both sources."""
    wiki = ib.clean_infobox_table(ib.records_of(tables.wiki_films(spark, folder)))
    return build_films(wiki, cat.clean_catalogue(spark, folder))


def films_without_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """The reconciled film table without pairs of a recent infobox and an old catalogue date."""
    wiki = ib.clean_infobox_table(ib.records_of(tables.wiki_films(spark, folder)))
    return build_films(wiki, cat.clean_catalogue(spark, folder), drop_outliers=True)


def films_with_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The reconciled film table with each film's count of ratings per rating value."""
    return films_with_rating_counts(reconcile_films(spark, folder), tables.ratings(spark, folder))


def release_date_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Infobox release date against catalogue release date for every matched pair.

    Dates are not filled: a pair where either side has no date keeps NULL there.
    """
    pairs = source_pairs(spark, folder)
    return clean.paired_values(pairs, ["record_id", "kaggle_id"], "release_date_wiki", "release_date_kaggle")


def films_missing_wiki_date(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs whose infobox has no usable release date (absent, JSON null or
    unparseable), with the catalogue's date, for deciding which source to trust."""
    pairs = source_pairs(spark, folder)
    return pairs.filter(F.col("release_date_wiki").isNull()).select("record_id", "kaggle_id", "release_date_kaggle")


def company_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Infobox production companies (compact JSON of the merged field) against the
    catalogue's production companies text, for every matched pair."""
    pairs = source_pairs(spark, folder)
    return pairs.select(
        "record_id",
        "kaggle_id",
        F.col("companies").alias("companies_wiki"),
        F.col("production_companies").alias("companies_kaggle"),
    )


def film_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the reconciled film table that hold one value in every row (NULL
    counting as a value), candidates for dropping from the table."""
    return profile.constant_columns(reconcile_films(spark, folder))
