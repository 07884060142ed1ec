"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest
from kiln.plans import browse, catalogue, climate, film_etl, infobox, ratings, reconcile
from kiln.streaming import jobs as streams

QUERIES = {
    **{n: getattr(infobox, n) for n in ("infobox_film_filter", "infobox_imdb_ids", "infobox_dedup",
                                        "infobox_funnel_counts", "infobox_key_profile", "infobox_language_counts",
                                        "box_office_list_values", "infobox_field_merge", "release_dates",
                                        "running_minutes", "date_format_coverage", "date_unmatched",
                                        "duration_format_coverage", "duration_unmatched", "infobox_alt_titles",
                                        "infobox_sparse_keys")},
    **{n: getattr(browse, n) for n in ("records_head", "records_tail", "records_slice")},
    **{n: getattr(catalogue, n) for n in ("clean_catalogue", "catalogue_bad_adult", "catalogue_video_counts",
                                          "catalogue_column_profile", "catalogue_duplicate_ids",
                                          "catalogue_constant_columns")},
    **{n: getattr(reconcile, n) for n in ("film_source_matches", "title_disagreements", "release_date_pairs",
                                          "release_date_outliers", "films_missing_wiki_date", "language_comparison",
                                          "company_pairs", "runtime_pairs", "unlinked_film_matches")},
    **{n: getattr(ratings, n) for n in ("rating_counts", "rating_count_pivot", "catalogue_rating_distribution",
                                        "rating_timestamps", "ratings_describe", "rating_histogram",
                                        "film_rating_summary", "ratings_per_year", "top_rated_films",
                                        "user_activity", "unrated_and_orphan_films", "heavy_films_approx",
                                        "genre_ratings")},
    **{n: getattr(streams, n) for n in ("ratings_stream_distribution", "ratings_daily_stream", "measurement_stream_daily")},
    "ratings_bulk_load": film_etl.ratings_bulk_load,
    **{n: getattr(climate, n) for n in ("precipitation_last_year", "precipitation_summary", "station_count",
                                        "station_activity", "top_station_temperatures", "top_station_tobs_histogram",
                                        "temperature_range_between", "station_monthly_climate",
                                        "measurement_duplicates", "station_coverage", "station_dry_spells")},
}
# Jobs built on the typed catalogue: the odd tables keep a row with adult 'False' and no
# budget, which the strict typing must reject.
NEEDS_CLEAN_CATALOGUE = {
    "clean_catalogue", "catalogue_rating_distribution", "film_source_matches", "title_disagreements",
    "top_rated_films", "unrated_and_orphan_films", "release_date_pairs", "release_date_outliers",
    "films_missing_wiki_date", "language_comparison", "company_pairs", "runtime_pairs",
    "catalogue_constant_columns",
}


@pytest.mark.parametrize("name", sorted(NEEDS_CLEAN_CATALOGUE))
def test_missing_budget_in_kept_row_fails(spark, odd, name):
    with pytest.raises(Exception, match="budget"):
        QUERIES[name](spark, odd).collect()
