"""Tests that each query returns exactly the same result as its reference SQL in DuckDB."""

import pytest

from shelfscan.queries import (
    catalogue,
    catalogue_sql,
    cleaning,
    cleaning_sql,
    files,
    files_sql,
    history,
    history_sql,
    jobs,
    jobs_sql,
    loading,
    loading_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_table, run_sql

STATEMENTS = {
    jobs.readback_and_compare: jobs_sql.READBACK_AND_COMPARE,
    jobs.reprocess_raw_stage: jobs_sql.RELOAD_DIFFERENCES,
    files.csv_sink: files_sql.CSV_SINK,
    cleaning.clean_items: cleaning_sql.CLEAN_ITEMS,
    cleaning.clean_each_scrape: cleaning_sql.CLEAN_EACH_SCRAPE,
    cleaning.parse_fields: cleaning_sql.PARSE_FIELDS,
    cleaning.parse_price: cleaning_sql.PARSE_PRICE,
    cleaning.parse_rating: cleaning_sql.PARSE_RATING,
    cleaning.parse_availability: cleaning_sql.PARSE_AVAILABILITY,
    cleaning.impute_median: cleaning_sql.IMPUTE_MEDIAN,
    cleaning.drop_invalid_rows: cleaning_sql.DROP_INVALID_ROWS,
    cleaning.quarantine_invalid_rows: cleaning_sql.QUARANTINE_INVALID_ROWS,
    loading.load_tables: loading_sql.BUILD_FACT,
    loading.build_dimension: loading_sql.BUILD_DIMENSION,
    loading.build_fact: loading_sql.BUILD_FACT,
    loading.extend_dimension: loading_sql.EXTEND_DIMENSION,
    loading.upsert_books: loading_sql.UPSERT_BOOKS,
    catalogue.top_priced_in_stock: catalogue_sql.TOP_PRICED_IN_STOCK,
    catalogue.distinct_categories: catalogue_sql.DISTINCT_CATEGORIES,
    catalogue.price_range: catalogue_sql.PRICE_RANGE,
    catalogue.rating_in: catalogue_sql.RATING_IN,
    catalogue.top_n_per_category: catalogue_sql.TOP_N_PER_CATEGORY,
    catalogue.top_n_per_category_sql: catalogue_sql.TOP_N_PER_CATEGORY,
    catalogue.read_back: catalogue_sql.STORED_BOOKS,
    catalogue.join_categories: catalogue_sql.JOIN_CATEGORIES,
    catalogue.convert_currency: catalogue_sql.CONVERT_CURRENCY,
    catalogue.category_profile: catalogue_sql.CATEGORY_PROFILE,
    catalogue.price_band_ratings: catalogue_sql.PRICE_BAND_RATINGS,
    catalogue.validate_tables: catalogue_sql.VALIDATE_TABLES,
    quality.cleaning_summary: quality_sql.CLEANING_SUMMARY,
    quality.stage_counts: quality_sql.STAGE_COUNTS,
    quality.scrape_quality_trend: quality_sql.SCRAPE_QUALITY_TREND,
    quality.parse_failure_values: quality_sql.PARSE_FAILURE_VALUES,
    quality.suspect_prices: quality_sql.SUSPECT_PRICES,
    quality.duplicate_listings: quality_sql.DUPLICATE_LISTINGS,
    history.compare_results: history_sql.COMPARE_RESULTS,
    history.scrape_changes: history_sql.SCRAPE_CHANGES,
    history.listing_history: history_sql.LISTING_HISTORY,
    history.category_price_index: history_sql.CATEGORY_PRICE_INDEX,
    history.top_n_per_shop_category: history_sql.TOP_N_PER_SHOP_CATEGORY,
    history.cheapest_offers: history_sql.CHEAPEST_OFFERS,
    streams.stream_fetch_health: streams_sql.FETCH_HEALTH,
    streams.stream_clean_items: streams_sql.CLEAN_WITH_STORED_MEDIANS,
    streams.stream_refresh_shops: streams_sql.LATEST_CLEAN_SCRAPES,
    streams.stream_upsert_listings: streams_sql.LAST_KNOWN_LISTINGS,
    streams.stream_top_n_per_category: streams_sql.TOP_TITLES,
    streams.stream_cleaning_summary: streams_sql.HOURLY_CLEANING_SUMMARY,
    streams.stream_quota_progress: streams_sql.QUOTA_PROGRESS,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_table(query(spark, data_dir), run_sql(STATEMENTS[query], data_dir))
