"""Full and incremental loads of the normalized model: a category dimension and a book fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.concurrency import run_concurrently
from shelfscan.operators.lookup import Lookup
from shelfscan.operators.numbering import add_row_numbers_by_id, add_row_numbers
from shelfscan.schemas import BOOK_COLUMNS, CLEAN_FIELDS
from shelfscan.sources.catalogue import Catalogue

_UPDATED_COLUMNS = ("price_gbp", "price_inr", "rating", "in_stock")
_MIN_HOT_BOOKS = 1000


def build_dimension(clean_df: DataFrame) -> DataFrame:
    """Build the dimension of distinct categories, with surrogate keys from 1 in code point order of name."""
    return add_row_numbers(_category_names(clean_df), ["category_name"], "category_id")


def normalize(
    clean_df: DataFrame, order_cols: Sequence[str] = ("row_id",)
) -> Catalogue:
    """Build the dimension and one book per clean row, keyed from 1 by the unique integer ids in ``order_cols``.

    Key assignment scans the ids and the categories separately, so the input must be deterministic.
    """
    keyed_df, dimension = run_concurrently(
        lambda: add_row_numbers_by_id(
            clean_df.select(*order_cols, *CLEAN_FIELDS), order_cols, "book_id"
        ),
        lambda: build_dimension(clean_df),
    )
    return to_catalogue(keyed_df, dimension)


def to_catalogue(keyed_df: DataFrame, dimension: DataFrame) -> Catalogue:
    """Build a catalogue from clean rows that already have a ``book_id``."""
    return Catalogue(_to_books(keyed_df, dimension).select(*BOOK_COLUMNS), dimension)


def extend_dimension(categories: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Append new categories, flagged ``is_new``, with the next surrogate keys. Existing ones are unchanged."""
    new_names = _category_names(clean_df).join(categories, "category_name", "left_anti")
    inserted = add_row_numbers(
        new_names,
        ["category_name"],
        "category_id",
        _get_next_surrogate_key(categories, "category_id"),
    )
    existing = categories.select(
        "category_id", "category_name", F.lit(False).alias("is_new")
    )
    return existing.unionByName(inserted.withColumn("is_new", F.lit(True)))


def upsert_catalogue(target: Catalogue, clean_df: DataFrame) -> Catalogue:
    """Upsert the latest clean row for each title and category, preserving all existing surrogate keys.

    The ``merge_action`` column records whether each book was ``updated``, ``inserted`` or ``kept``.
    """
    dimension = extend_dimension(target.categories, clean_df)
    merge_keys = ["title", "category_id"]
    new_values = (F.col(name).alias(f"new_{name}") for name in _UPDATED_COLUMNS)
    latest_record = F.max(F.struct("scraped_at", "row_id", *new_values)).alias("newest")
    latest_df = (
        clean_df.groupBy("title", "category")
        .agg(latest_record)
        .select("title", "category", "newest.*")
    )
    # A single count of the target keys identifies both the inserts and the hot keys, even those without an update.
    target_counts = target.books.groupBy(*merge_keys).agg(
        F.count("*").alias("n_stored")
    )
    with_counts = _to_books(latest_df, dimension, "new_in_stock").join(
        target_counts, merge_keys, "full"
    )
    incoming_or_hot = with_counts.filter(
        F.isnotnull("row_id") | (F.col("n_stored") >= _MIN_HOT_BOOKS)
    )
    updates = Lookup(
        incoming_or_hot.drop("category", "scraped_at"), merge_keys, weight="n_stored"
    )

    existing = updates.join_to(
        target.books.select(*BOOK_COLUMNS), ["book_id"], "left"
    ).withColumns(
        {name: F.coalesce(f"new_{name}", name) for name in _UPDATED_COLUMNS}
        | {"merge_action": F.when(F.isnull("row_id"), "kept").otherwise("updated")}
    )
    unmatched = updates.table.filter("n_stored IS NULL")
    inserted = add_row_numbers(
        unmatched,
        ["row_id"],
        "book_id",
        _get_next_surrogate_key(target.books, "book_id"),
    ).withColumns(
        {name: F.col(f"new_{name}") for name in _UPDATED_COLUMNS}
        | {"merge_action": F.lit("inserted")}
    )
    return Catalogue(
        existing.unionByName(inserted).select(*BOOK_COLUMNS, "merge_action"), dimension
    )


def _category_names(clean_df: DataFrame) -> DataFrame:
    return clean_df.select(F.col("category").alias("category_name")).distinct()


def _to_books(
    clean_df: DataFrame, dimension: DataFrame, stock_col: str = "in_stock"
) -> DataFrame:
    """Add ``category_id``, using the lowest for duplicate category names, and cast the stock flag to 1 or 0."""
    category_ids = dimension.groupBy(F.col("category_name").alias("category")).agg(
        F.min("category_id").alias("category_id")
    )
    with_category_id = Lookup(category_ids, ["category"]).join_to(
        clean_df, clean_df.columns
    )
    return with_category_id.withColumn(stock_col, F.col(stock_col).cast("int"))


def _get_next_surrogate_key(df: DataFrame, key_col: str) -> int:
    return df.agg(F.zeroifnull(F.max(key_col))).first()[0] + 1
