"""Data quality reports for raw rows and stored tables. They never modify data or block the pipeline."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.functions.fields import has_digits_after_price, has_minus_before_price
from shelfscan.functions.text import has_text, repair_misdecoded
from shelfscan.operators.cleaning import is_valid_row, parse_fields
from shelfscan.operators.lookup import Lookup
from shelfscan.operators.medians import exact_medians
from shelfscan.schemas import RAW_FIELDS, SCRAPE_KEY
from shelfscan.settings import DEFAULT_RULES, CleaningRules
from shelfscan.sources.catalogue import Catalogue

OUTLIER_FACTOR = 4.0

_RAW_TO_PARSED_COLUMNS = {
    "price": "price_gbp",
    "star_rating": "rating",
    "availability": "in_stock",
}


def failure_counts() -> list[Column]:
    """Build aggregates over parsed rows that count failures per field (including in dropped rows) and dropped rows."""
    return [
        F.count_if(F.isnull("price_gbp")).alias("price_failures"),
        F.count_if(F.isnull("rating")).alias("rating_failures"),
        F.count_if(F.isnull("in_stock")).alias("availability_failures"),
        F.count_if(~is_valid_row()).alias("dropped_rows"),
    ]


def cleaning_summary(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return a single row of :func:`failure_counts` over all raw rows."""
    return parse_fields(raw_df, rules).agg(*failure_counts())


def stage_counts(raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return a single row counting raw rows, distinct raw categories and rows remaining after cleaning."""
    return parse_fields(raw_df, rules).agg(
        F.count("*").alias("raw_rows"),
        F.count_distinct("category").alias("raw_categories"),
        F.count_if(is_valid_row()).alias("clean_rows"),
    )


def scrape_quality_trend(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Report failure counts and the row error rate per scrape, alongside the rate of the shop's previous scrape."""
    has_error = F.isnull("price_gbp") | F.isnull("rating") | ~is_valid_row()
    error_rate = (F.count_if(has_error) / F.count("*")).alias("faulty_share")
    previous_error_rate = F.lag("faulty_share").over(
        Window.partitionBy("shop_id").orderBy("scrape_no")
    )
    return (
        parse_fields(raw_df, rules)
        .groupBy(*SCRAPE_KEY)
        .agg(F.count("*").alias("n_rows"), *failure_counts(), error_rate)
        .drop("availability_failures")
        .withColumn("previous_share", previous_error_rate)
    )


def parse_failure_values(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each distinct raw value that fails to parse, with the number of affected rows and shops."""
    fields = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(name).alias("raw_value"),
            F.isnull(parsed_col).alias("failed"),
        )
        for name, parsed_col in _RAW_TO_PARSED_COLUMNS.items()
    )
    failures = (
        parse_fields(raw_df, rules)
        .select("row_id", "shop_id", F.inline(F.array(*fields)))
        .filter("failed")
    )
    return failures.groupBy("field_name", "raw_value").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("shop_id").alias("n_shops"),
        F.min("row_id").alias("first_row_id"),
    )


def suspect_prices(raw_df: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Find prices that lost digits or a sign in parsing, or are not within a ``factor`` of their category median."""
    priced = parse_fields(raw_df).filter("price_gbp IS NOT NULL")
    medians = exact_medians(
        priced.filter(has_text("category")), ["price_gbp"], ["category"]
    )
    with_median = Lookup(
        medians.toDF("category", "category_median"), ["category"]
    ).join_to(priced, ["row_id"], "left")
    raw_price = F.col("price")
    price = F.col("price_gbp")
    median = F.col("category_median")
    flagged = with_median.select(
        "row_id",
        raw_price,
        price,
        median,
        has_digits_after_price(raw_price).alias("more_digits"),
        has_minus_before_price(raw_price).alias("minus_sign"),
        (median.isNotNull() & ~price.between(median / factor, median * factor)).alias(
            "outlier"
        ),
    )
    return flagged.filter("outlier OR more_digits OR minus_sign")


def duplicate_listings(raw_df: DataFrame) -> DataFrame:
    """Find duplicate titles within each scrape. ``n_versions`` exceeds 1 if the rows have conflicting values."""
    versions = (
        raw_df.filter(has_text("title"))
        .groupBy(*SCRAPE_KEY, *RAW_FIELDS)
        .agg(F.count("*").alias("n_rows"), F.min("row_id").alias("row_id"))
    )
    title_counts = versions.groupBy(*SCRAPE_KEY, "title").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min("row_id").alias("first_row_id"),
    )
    return title_counts.filter("n_rows > 1")


def misdecoded_values(raw_df: DataFrame) -> DataFrame:
    """Return titles, prices and categories containing mojibake (UTF-8 decoded as Latin-1), with the repaired text."""
    values = raw_df.unpivot(
        "row_id", ["title", "price", "category"], "field_name", "raw_value"
    )
    return values.withColumn("repaired", repair_misdecoded(values["raw_value"])).filter(
        "repaired IS NOT NULL"
    )


def validate_tables(catalogue: Catalogue) -> DataFrame:
    """Count the rows violating each primary key, foreign key and range constraint that a load guarantees."""
    books = catalogue.books
    categories = catalogue.categories

    def is_valid_price(name: str) -> Column:
        return (books[name] >= 0) & (books[name] < float("inf"))

    constraints = {
        "title": has_text("title"),
        "price_gbp": is_valid_price("price_gbp"),
        "price_inr": is_valid_price("price_inr"),
        "rating": books["rating"].between(1, 5),
        "in_stock": books["in_stock"].isin(0, 1),
    }
    value_checks = books.agg(
        *(
            (F.count("*") - F.count_if(is_valid)).alias(name)
            for name, is_valid in constraints.items()
        )
    )
    is_duplicate = F.col("count") > 1
    key_violations = {
        "category_key": categories.groupBy("category_id")
        .count()
        .filter(is_duplicate | F.isnull("category_id")),
        "category_name": categories.groupBy("category_name")
        .count()
        .filter(is_duplicate | ~has_text("category_name")),
        "book_key": books.groupBy("book_id")
        .count()
        .filter(is_duplicate | F.isnull("book_id")),
        "book_category": books.groupBy("category_id")
        .count()
        .join(categories, "category_id", "left_anti"),
    }
    key_checks = (
        df.agg(F.lit(name), F.zeroifnull(F.sum("count")))
        for name, df in key_violations.items()
    )
    checks = reduce(
        DataFrame.union,
        key_checks,
        value_checks.unpivot([], None, "check_name", "n_violations"),
    )
    return checks.withColumn("passed", F.col("n_violations") == 0)
