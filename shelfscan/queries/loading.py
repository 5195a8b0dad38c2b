"""Full and incremental loads of the normalized tables from the raw rows."""

from pyspark.sql import DataFrame, SparkSession

from shelfscan.operators import cleaning, modeling
from shelfscan.plans.outputs import Outputs
from shelfscan.settings import DEFAULT_RULES, CleaningRules
from shelfscan.sources.catalogue import Catalogue
from shelfscan.sources.scratch import scratch_scope
from shelfscan.sources.tables import read_table


def load_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Fully refresh the ``categories`` and ``books`` tables from the cleaned rows and return the saved books.

    Unique keys, unique category names and referential integrity are guaranteed by construction.
    """
    outputs = Outputs.of(spark, data_dir, out_dir)
    with scratch_scope(spark):
        return (
            modeling.normalize(_read_clean_items(spark, data_dir, rules))
            .save(outputs.folder)
            .books
        )


def build_dimension(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build the category dimension from the valid rows, assigning surrogate keys in name order."""
    return modeling.build_dimension(_read_valid_items(spark, data_dir, rules))


def build_fact(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build the books fact table without saving it, assigning surrogate keys in input order."""
    return modeling.normalize(_read_clean_items(spark, data_dir, rules)).books


def extend_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Add newly scraped categories to the dimension and save the result, preserving existing keys."""
    outputs = Outputs.of(spark, data_dir, out_dir)
    with scratch_scope(spark):
        existing_categories = read_table(spark, data_dir, "categories")
        extended_categories = modeling.extend_dimension(
            existing_categories, _read_valid_items(spark, data_dir, rules)
        )
        return outputs.save_table("categories", extended_categories)


def upsert_books(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the cleaned rows into the catalogue and save the result, preserving existing keys.

    The input tables are never modified, so rerunning after an interruption is idempotent and inserts no duplicates.
    """
    outputs = Outputs.of(spark, data_dir, out_dir)
    with scratch_scope(spark):
        merged = modeling.upsert_catalogue(
            Catalogue.read(spark, data_dir), _read_clean_items(spark, data_dir, rules)
        )
        return merged.save(outputs.folder, declared_only=False).books


def _read_clean_items(
    spark: SparkSession, data_dir: str, rules: CleaningRules
) -> DataFrame:
    return cleaning.clean_items(read_table(spark, data_dir, "raw_items"), rules)


def _read_valid_items(
    spark: SparkSession, data_dir: str, rules: CleaningRules
) -> DataFrame:
    return cleaning.drop_invalid_rows(
        cleaning.parse_fields(read_table(spark, data_dir, "raw_items"), rules)
    )
