"""Data quality reports on the raw rows."""

from pyspark.sql import DataFrame, SparkSession

from shelfscan.operators import quality
from shelfscan.settings import DEFAULT_RULES, CleaningRules
from shelfscan.sources.tables import read_table


def cleaning_summary(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count parse failures per field and the rows dropped by cleaning."""
    return quality.cleaning_summary(read_table(spark, data_dir, "raw_items"), rules)


def stage_counts(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the scraped rows and categories, and the rows remaining after cleaning."""
    return quality.stage_counts(read_table(spark, data_dir, "raw_items"), rules)


def scrape_quality_trend(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each scrape's cleaning summary, with its row failure rate and that of the previous scrape."""
    return quality.scrape_quality_trend(read_table(spark, data_dir, "raw_items"), rules)


def parse_failure_values(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct unparseable values with their row and shop counts, to guide new parsing rules."""
    return quality.parse_failure_values(read_table(spark, data_dir, "raw_items"), rules)


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that parse but are probably wrong: digits or a sign were ignored, or the value is an outlier."""
    return quality.suspect_prices(read_table(spark, data_dir, "raw_items"))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles listed more than once in a scrape, distinguishing exact duplicates from conflicts."""
    return quality.duplicate_listings(read_table(spark, data_dir, "raw_items"))


def repair_misdecoded_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scraped values whose UTF-8 was decoded as Latin-1 (mojibake), with the repaired text."""
    return quality.misdecoded_values(read_table(spark, data_dir, "raw_items"))
