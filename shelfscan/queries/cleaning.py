"""Entry points for the full cleaning pipeline and its individual steps."""

from pyspark.sql import DataFrame, SparkSession

from shelfscan.operators import cleaning
from shelfscan.plans.clean import save_clean_stage
from shelfscan.plans.outputs import Outputs
from shelfscan.schemas import CLEAN_FIELDS, RAW_FIELDS, SCRAPE_KEY
from shelfscan.settings import DEFAULT_RULES, CleaningRules
from shelfscan.sources.tables import read_table


def clean_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Parse, impute and filter the raw rows, convert prices, and save the clean stage with its summary."""
    raw_df = read_table(spark, data_dir, "raw_items")
    return save_clean_stage(raw_df, Outputs.of(spark, data_dir, out_dir), rules).saved


def clean_each_scrape(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean the raw rows using per-scrape medians, to backfill multiple runs at once."""
    clean_df = cleaning.clean_by_group(
        read_table(spark, data_dir, "raw_items"), SCRAPE_KEY, rules
    )
    return clean_df.select("row_id", *SCRAPE_KEY, *CLEAN_FIELDS)


def parse_fields(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse price, rating and availability into typed columns, with null for unparseable values."""
    return _read_parsed_items(spark, data_dir, rules).select(
        "row_id", "price_gbp", "rating", "in_stock"
    )


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price string with its parsed numeric value."""
    return _read_parsed_items(spark, data_dir).select("row_id", "price", "price_gbp")


def parse_rating(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each raw rating word with its parsed numeric rating."""
    return _read_parsed_items(spark, data_dir, rules).select(
        "row_id", "star_rating", "rating"
    )


def parse_availability(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each raw availability string with its parsed ``in_stock`` flag."""
    return _read_parsed_items(spark, data_dir, rules).select(
        "row_id", "availability", "in_stock"
    )


def impute_median(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Impute missing or unparseable prices and ratings with the exact medians and flag the imputed values."""
    parsed_df = _read_parsed_items(spark, data_dir, rules)
    imputed_df = cleaning.impute(
        parsed_df, cleaning.compute_median_fill_values(parsed_df, rules)
    )
    return imputed_df.select(
        "row_id", "price_gbp", "rating", "price_imputed", "rating_imputed"
    )


def drop_invalid_rows(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the unmodified raw rows that have a recognized availability, a title and a category."""
    return cleaning.drop_invalid_rows(
        _read_parsed_items(spark, data_dir, rules)
    ).select("row_id", *RAW_FIELDS)


def quarantine_invalid_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Save the invalid raw rows to the quarantine table with all applicable rejection reasons."""
    raw_df = read_table(spark, data_dir, "raw_items").select(
        "row_id", "shop_id", *RAW_FIELDS
    )
    return Outputs.of(spark, data_dir, out_dir).save_table(
        "quarantine", cleaning.get_invalid_rows(raw_df, rules)
    )


def _read_parsed_items(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    return cleaning.parse_fields(read_table(spark, data_dir, "raw_items"))
