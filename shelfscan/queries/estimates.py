"""Approximate queries using sketches, ML models and title matching, with error bounds rather than exact results."""

from pyspark.sql import DataFrame, SparkSession

from shelfscan.operators import categorizing, estimation, sketches, titles
from shelfscan.operators.cleaning import parse_fields
from shelfscan.settings import DEFAULT_RULES, CleaningRules
from shelfscan.sources.catalogue import Catalogue
from shelfscan.sources.tables import read_table, repartition_if_few_splits


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's parsed price, imputing nulls with an approximate median."""
    imputed_df = sketches.approx_impute_median(read_table(spark, data_dir, "raw_items"))
    return imputed_df.select("row_id", "price_gbp", "price_imputed")


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of titles and shops per scraped category."""
    return sketches.approx_category_counts(read_table(spark, data_dir, "raw_items"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper tail of the scraped price distribution per category."""
    return sketches.approx_price_quantiles(read_table(spark, data_dir, "raw_items"))


def estimate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's parsed price, imputing nulls with a model trained on the stored catalogue."""
    predictions = estimation.estimate_prices(
        *_read_training_and_raw(spark, data_dir, DEFAULT_RULES, "price_gbp")
    )
    return predictions.selectExpr(
        "row_id",
        "price_gbp AS parsed_price",
        "estimate",
        "coalesce(price_gbp, estimate) AS price_gbp",
    )


def estimate_ratings(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each raw row's parsed rating, imputing nulls with a model trained on the stored catalogue."""
    predictions = estimation.estimate_ratings(
        *_read_training_and_raw(spark, data_dir, rules, "rating"), rules
    )
    return predictions.selectExpr(
        "row_id",
        "rating AS parsed_rating",
        "estimate",
        "coalesce(rating, estimate) AS rating",
    )


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an existing category for each scraped title, so that uncategorized rows can be recovered."""
    return categorizing.predict_categories(
        Catalogue.read(spark, data_dir), read_table(spark, data_dir, "raw_items")
    )


def match_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each scraped title to its book, ignoring case, encoding errors and edition notes."""
    return titles.match_title_variants(read_table(spark, data_dir, "raw_items"))


def _read_training_and_raw(
    spark: SparkSession, data_dir: str, rules: CleaningRules, field: str
) -> tuple[Catalogue, DataFrame]:
    """Read the training catalogue and the parsed raw rows, keeping only the columns needed to predict ``field``.

    Rows with a frequent text value are distributed by all their columns, so Spark cannot prune unused fields.
    Without the explicit projection, they would be read and parsed too.
    """
    books, raw_df = (
        repartition_if_few_splits(read_table(spark, data_dir, name))
        for name in ("books", "raw_items")
    )
    parsed_df = parse_fields(raw_df, rules).select("row_id", "title", "category", field)
    return Catalogue(books, read_table(spark, data_dir, "categories")), parsed_df
