"""Analytical queries on the stored catalogue. Ordered results have a ``place`` column; ``book_id`` breaks ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.functions.money import convert_currency
from shelfscan.operators.lookup import Lookup
from shelfscan.operators.medians import exact_medians
from shelfscan.operators.numbering import add_row_numbers, top_n
from shelfscan.schemas import BOOK_COLUMNS
from shelfscan.sources.catalogue import Catalogue

MID_PRICE_LOW = 20.0
MID_PRICE_HIGH = 40.0
TOP_RATINGS = (4, 5)
DEFAULT_TOP_K = 10

RANKING_COLUMNS = (
    "category_id",
    "category_name",
    "place",
    "book_id",
    "title",
    "rating",
    "price_gbp",
)


def top_priced_in_stock(
    books: DataFrame, k: int = DEFAULT_TOP_K, min_rating: int = min(TOP_RATINGS)
) -> DataFrame:
    """Return the ``k`` most expensive in-stock books rated at least ``min_rating``."""
    order = (F.desc("price_gbp"), "book_id")
    top_priced = (
        books.filter((books["rating"] >= min_rating) & (books["in_stock"] == 1))
        .orderBy(*order)
        .limit(k)
    )
    # All k rows have the same in_stock value, so they form a single window partition.
    row_number = (
        F.row_number()
        .over(Window.partitionBy("in_stock").orderBy(*order))
        .cast("bigint")
    )
    return top_priced.select(
        row_number.alias("place"),
        "book_id",
        "title",
        "rating",
        "price_gbp",
        "price_inr",
    )


def distinct_categories(categories: DataFrame) -> DataFrame:
    """Return the distinct category names in code point order, nulls first."""
    return add_row_numbers(
        categories.select("category_name").distinct(), ["category_name"], "place"
    )


def price_range(
    books: DataFrame, low: float = MID_PRICE_LOW, high: float = MID_PRICE_HIGH
) -> DataFrame:
    """Return books priced from ``low`` to ``high`` inclusive, cheapest first."""
    matches = books.filter(books["price_gbp"].between(low, high)).select(
        "book_id", "title", "price_gbp"
    )
    return add_row_numbers(matches, ["price_gbp", "book_id"], "place")


def rating_in(books: DataFrame, ratings: Sequence[int] = TOP_RATINGS) -> DataFrame:
    """Return books with a rating in ``ratings``, ranked by rating descending, then price ascending."""
    matches = books.filter(books["rating"].isin(*ratings)).select(
        "book_id", "title", "rating", "price_gbp"
    )
    return add_row_numbers(matches, ranking_order("book_id"), "place")


def ranking_order(tie_breaker: str) -> list[Column | str]:
    """Return the sort order for all rankings: rating descending, then price ascending. Nulls compare lowest."""
    return [F.desc("rating"), "price_gbp", tie_breaker]


def top_n_per_category(catalogue: Catalogue, n: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``n`` books per known category. Ranking runs first, so only the top rows are joined."""
    top_books = top_n(catalogue.books, ["category_id"], ranking_order("book_id"), n)
    return top_books.join(catalogue.categories, "category_id").select(*RANKING_COLUMNS)


def join_categories(catalogue: Catalogue) -> DataFrame:
    """Join books to their category names, dropping books without a matching category."""
    category_lookup = Lookup(catalogue.categories, ["category_id"])
    return category_lookup.join_to(catalogue.books, ["book_id"]).select(
        *BOOK_COLUMNS, "category_name"
    )


def reprice(books: DataFrame, rate: float) -> DataFrame:
    """Recompute ``price_inr`` at the given exchange rate, keeping the previous value as ``old_price_inr``."""
    new_price = convert_currency(books["price_gbp"], rate)
    return books.withColumns(
        {"old_price_inr": books["price_inr"], "price_inr": new_price}
    )


def profile_categories(catalogue: Catalogue) -> DataFrame:
    """Compute book and stock counts, price statistics and mean rating per category, including empty categories."""
    count_columns = ("n_books", "n_in_stock", "n_top_rated")
    category_stats = catalogue.books.groupBy("category_id").agg(
        F.count("*").alias("n_books"),
        F.count_if(F.col("in_stock") == 1).alias("n_in_stock"),
        F.count_if(F.col("rating").isin(*TOP_RATINGS)).alias("n_top_rated"),
        F.min("price_gbp").alias("min_price"),
        F.avg("price_gbp").alias("mean_price"),
        F.max("price_gbp").alias("max_price"),
        F.avg("rating").alias("mean_rating"),
    )
    medians = exact_medians(catalogue.books, ["price_gbp"], ["category_id"]).toDF(
        "category_id", "median_price"
    )
    price_columns = ("min_price", "median_price", "mean_price", "max_price")
    return (
        catalogue.categories.join(category_stats, "category_id", "left")
        .join(medians, "category_id", "left")
        .fillna(0, count_columns)
        .select(
            "category_id",
            "category_name",
            *count_columns,
            *price_columns,
            "mean_rating"
        )
    )


def summarize_price_band_ratings(
    books: DataFrame, low: float = MID_PRICE_LOW, high: float = MID_PRICE_HIGH
) -> DataFrame:
    """Aggregate books by price band and rating. Subtotals, labelled ``all``, are summed from the group aggregates."""
    price = books["price_gbp"]
    rating = books["rating"]
    price_band = (
        F.when(price < low, "low")
        .when(price <= high, "mid")
        .when(price > high, "high")
        .otherwise("unknown")
    )
    rating_group = F.when(rating.between(1, 5), rating.cast("string")).otherwise(
        "unknown"
    )
    group_stats = books.groupBy(
        price_band.alias("price_band"), rating_group.alias("rating_group")
    ).agg(
        F.count("*").alias("n_books"),
        F.count_if(books["in_stock"] == 1).alias("n_in_stock"),
        F.sum(price).alias("price_sum"),
        F.count(price).alias("n_prices"),
    )
    totals = group_stats.cube("price_band", "rating_group").agg(
        F.sum("n_books").alias("n_books"),
        F.sum("n_in_stock").alias("n_in_stock"),
        F.try_divide(F.sum("price_sum"), F.sum("n_prices")).alias("mean_price"),
    )
    return totals.fillna("all")
