"""Streaming jobs that run until caught up. Rerun a job with the same ``out_dir`` to process new files."""

from pyspark.sql import DataFrame, SparkSession

from shelfscan.operators.analytics import DEFAULT_TOP_K
from shelfscan.operators.cleaning import compute_median_fill_values
from shelfscan.plans.outputs import Outputs
from shelfscan.settings import (
    DEFAULT_LAYOUT,
    DEFAULT_QUOTA,
    DEFAULT_RULES,
    CleaningRules,
    Quota,
    SiteLayout,
)
from shelfscan.sources.raw_files import has_raw_files_table
from shelfscan.sources.tables import read_table
from shelfscan.streaming.arrivals import stream_csv_paths, stream_fetches, stream_table
from shelfscan.streaming.catalogue import (
    CleanItems,
    RefreshShops,
    TopTitles,
    UpsertListings,
)
from shelfscan.streaming.files import IngestCsvFolder, IngestRawFiles
from shelfscan.streaming.monitors import HourlyCleaningSummary, QuotaProgress
from shelfscan.streaming.pages import ExtractItems, FetchHealth, ScrapeCatalogue


def stream_extract_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Append product cards from incoming pages to a table, processing each fetch exactly once."""
    return ExtractItems(
        spark, _resolve_output_folder(spark, data_dir, out_dir), layout
    ).catch_up(stream_fetches(spark, data_dir))


def stream_scrape_catalogue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quota: Quota = DEFAULT_QUOTA,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Keep each crawl's raw rows up to date, handling late, duplicate and out-of-order pages."""
    crawls = read_table(spark, data_dir, "crawls")
    job = ScrapeCatalogue(
        spark, _resolve_output_folder(spark, data_dir, out_dir), crawls, quota, layout
    )
    return job.catch_up(stream_fetches(spark, data_dir))


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count successful, failed and timed-out fetches per shop and hour."""
    job = FetchHealth(spark, _resolve_output_folder(spark, data_dir, out_dir))
    return job.catch_up(stream_table(spark, data_dir, "fetched_pages"))


def stream_ingest_raw_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append records from incoming raw CSV files to the raw table exactly once and return the ingest log."""
    output_folder = _resolve_output_folder(spark, data_dir, out_dir)
    if has_raw_files_table(spark, data_dir):
        return IngestRawFiles(spark, output_folder).catch_up(
            stream_table(spark, data_dir, "raw_files")
        )
    return IngestCsvFolder(spark, output_folder, data_dir).catch_up(
        stream_csv_paths(spark, data_dir)
    )


def stream_clean_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean incoming raw rows, imputing unparseable values with the medians of the stored books."""
    fill_values = compute_median_fill_values(
        read_table(spark, data_dir, "books"), rules
    )
    return CleanItems(
        spark, _resolve_output_folder(spark, data_dir, out_dir), fill_values, rules
    ).catch_up(_stream_raw_items(spark, data_dir))


def stream_refresh_shops(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain a live catalogue in which a shop's newer scrape replaces all of its older rows."""
    return RefreshShops(
        spark, _resolve_output_folder(spark, data_dir, out_dir), rules
    ).catch_up(_stream_raw_items(spark, data_dir))


def stream_upsert_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the latest price, rating and stock status of every listing."""
    return UpsertListings(
        spark, _resolve_output_folder(spark, data_dir, out_dir), rules
    ).catch_up(_stream_raw_items(spark, data_dir))


def stream_top_n_per_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n: int = DEFAULT_TOP_K,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain the top ``n`` titles by rating seen so far in each category."""
    return TopTitles(
        spark, _resolve_output_folder(spark, data_dir, out_dir), n, rules
    ).catch_up(_stream_raw_items(spark, data_dir))


def stream_cleaning_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Count parse failures and dropped rows per hour of scraping."""
    return HourlyCleaningSummary(
        spark, _resolve_output_folder(spark, data_dir, out_dir), rules
    ).catch_up(_stream_raw_items(spark, data_dir))


def stream_quota_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quota: Quota = DEFAULT_QUOTA,
) -> DataFrame:
    """Track each running scrape against the quota and report when it met the category and row minimums."""
    return QuotaProgress(
        spark, _resolve_output_folder(spark, data_dir, out_dir), quota
    ).catch_up(_stream_raw_items(spark, data_dir))


def _resolve_output_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> str:
    return Outputs.of(spark, data_dir, out_dir).folder


def _stream_raw_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "raw_items")
