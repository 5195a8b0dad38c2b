"""Queries over the stored ``books`` and ``categories`` tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfscan.operators import analytics, quality
from shelfscan.operators.analytics import (
    DEFAULT_TOP_K,
    MID_PRICE_HIGH,
    MID_PRICE_LOW,
    TOP_RATINGS,
)
from shelfscan.plans.query_set import STANDARD_QUERIES
from shelfscan.settings import DEFAULT_RULES, CleaningRules
from shelfscan.sources.catalogue import Catalogue
from shelfscan.sources.tables import read_table


def top_priced_in_stock(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``n`` most expensive in-stock books rated 4 or higher."""
    return analytics.top_priced_in_stock(read_table(spark, data_dir, "books"), n)


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct category names in ascending order."""
    return analytics.distinct_categories(read_table(spark, data_dir, "categories"))


def price_range(
    spark: SparkSession,
    data_dir: str,
    low: float = MID_PRICE_LOW,
    high: float = MID_PRICE_HIGH,
) -> DataFrame:
    """Return the books within a price range, ranked by ascending price."""
    return analytics.price_range(read_table(spark, data_dir, "books"), low, high)


def rating_in(
    spark: SparkSession, data_dir: str, ratings: Sequence[int] = TOP_RATINGS
) -> DataFrame:
    """Return the books with a rating in ``ratings``, ranked by descending rating, then ascending price."""
    return analytics.rating_in(read_table(spark, data_dir, "books"), ratings)


def top_n_per_category(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``n`` highest-rated books per category, breaking ties by lowest price."""
    return analytics.top_n_per_category(Catalogue.read(spark, data_dir), n)


def top_n_per_category_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated books per category using the SQL from the standard query set."""
    return STANDARD_QUERIES["top_n_per_category"].run(Catalogue.read(spark, data_dir))


def read_back(
    spark: SparkSession, data_dir: str, sql: str = "SELECT * FROM books"
) -> DataFrame:
    """Run a SQL query against the stored tables. By default, return the whole ``books`` table."""
    return Catalogue.read(spark, data_dir).sql(sql)


def join_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the catalogue by joining each book to its category name."""
    return analytics.join_categories(Catalogue.read(spark, data_dir))


def convert_currency(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Recompute INR prices at the configured exchange rate and return them alongside the stored prices."""
    repriced = analytics.reprice(read_table(spark, data_dir, "books"), rules.rate)
    return repriced.select("book_id", "price_gbp", "old_price_inr", "price_inr")


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book count, in-stock count, price statistics and mean rating per category."""
    return analytics.profile_categories(Catalogue.read(spark, data_dir))


def price_band_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate books by price band and rating, with subtotals and a grand total."""
    return analytics.summarize_price_band_ratings(read_table(spark, data_dir, "books"))


def validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored tables against the primary key, foreign key and range constraints that a load guarantees."""
    return quality.validate_tables(Catalogue.read(spark, data_dir))
