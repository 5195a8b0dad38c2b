"""Queries that compare scrapes over time and across shops."""

from pyspark.sql import DataFrame, SparkSession

from shelfscan.operators import comparison, history, titles
from shelfscan.operators.analytics import DEFAULT_TOP_K
from shelfscan.plans.outputs import Outputs
from shelfscan.settings import DEFAULT_RULES, CleaningRules
from shelfscan.sources.tables import read_table


def compare_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each scrape matches the shop's previous scrape in both values and row order."""
    return comparison.compare_consecutive_scrapes(
        read_table(spark, data_dir, "raw_items")
    )


def scrape_changes(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the books added, removed or changed between each shop's consecutive scrapes."""
    return history.scrape_changes(read_table(spark, data_dir, "raw_items"), rules)


def listing_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Save the price and stock history (SCD Type 2) of each shop's books, which a full refresh would lose."""
    history_df = history.listing_history(
        read_table(spark, data_dir, "raw_items"), rules
    )
    return Outputs.of(spark, data_dir, out_dir).save_table(
        "listing_history", history_df
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained like-for-like price index (base 100) per category across weekly scrapes."""
    return history.category_price_index(read_table(spark, data_dir, "raw_items"))


def top_n_per_shop_category(
    spark: SparkSession,
    data_dir: str,
    n: int = DEFAULT_TOP_K,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top ``n`` books per category in each shop's latest scrape, flagging rows with imputed values."""
    return history.top_n_per_shop_category(
        read_table(spark, data_dir, "raw_items"), n, rules
    )


def cheapest_offers(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the cheapest in-stock offer for each title across the shops' latest scrapes."""
    return history.get_cheapest_offers(
        history.get_current_offers(read_table(spark, data_dir, "raw_items"), rules)
    )


def cheapest_offers_across_variants(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the cheapest in-stock offer per normalized title, grouping spelling and edition variants together."""
    offers = history.get_current_offers(read_table(spark, data_dir, "raw_items"), rules)
    return history.get_cheapest_offers(
        offers.withColumn("title_key", titles.title_key(offers["title"])), "title_key"
    )
