"""Clean raw text rows into typed rows: parse fields, impute missing values, drop invalid rows, convert currency.

An unparseable price or rating is imputed with the median, since the rest of the row is still usable.
Availability, title and category have no meaningful average, so rows missing any of them are dropped. Medians are
computed before any rows are dropped. Columns other than the five raw fields pass through unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.fields import parse_availability, parse_price, parse_rating
from shelfscan.functions.money import convert_currency
from shelfscan.functions.text import has_text
from shelfscan.operators.lookup import Lookup
from shelfscan.operators.medians import exact_medians, exact_medians_for_small_groups
from shelfscan.settings import DEFAULT_RULES, CleaningRules

_MEDIAN_COLUMNS = {"price_gbp": "median_price", "rating": "median_rating"}


@dataclass(frozen=True)
class FillValues:
    """Values used to impute prices and ratings that fail to parse."""

    price: float
    rating: int


def parse_fields(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add ``price_gbp``, ``rating`` and ``in_stock``, each null where the raw text fails to parse."""
    return raw.withColumns(
        {
            "price_gbp": parse_price(raw["price"]),
            "rating": parse_rating(raw["star_rating"], rules),
            "in_stock": parse_availability(raw["availability"], rules),
        }
    )


def is_valid_row() -> Column:
    """Return whether a parsed row has all required fields. Never null."""
    return F.isnotnull("in_stock") & has_text("title") & has_text("category")


def drop_invalid_rows(parsed: DataFrame) -> DataFrame:
    """Drop parsed rows with a missing availability, title or category."""
    return parsed.filter(is_valid_row())


def get_invalid_rows(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the raw rows that fail validation, unchanged, with a flag for each rejection reason."""
    return (
        parse_fields(raw, rules)
        .filter(~is_valid_row())
        .select(
            *raw.columns,
            F.isnull("in_stock").alias("bad_availability"),
            (~has_text("title")).alias("no_title"),
            (~has_text("category")).alias("no_category"),
        )
    )


def compute_median_fill_values(
    df: DataFrame, rules: CleaningRules = DEFAULT_RULES, copies: str | None = None
) -> FillValues:
    """Compute the median ``price_gbp`` and ``rating`` of parsed rows or stored books.

    For pre-aggregated input, ``copies`` names the row count column.
    """
    medians = exact_medians(
        df, list(_MEDIAN_COLUMNS), copies=copies
    ).withColumnsRenamed(_MEDIAN_COLUMNS)
    return FillValues(*medians.select(*_build_fill_expressions(rules)).first())


def impute(parsed: DataFrame, fill_values: FillValues) -> DataFrame:
    """Fill null prices and ratings, flagging them in ``price_imputed`` and ``rating_imputed``."""
    return _impute(parsed, F.lit(float(fill_values.price)), F.lit(fill_values.rating))


def clean_items(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    fill_values: FillValues | None = None,
) -> DataFrame:
    """Parse and clean raw rows, imputing with their medians unless ``fill_values`` is provided."""
    parsed = parse_fields(raw, rules)
    return clean_parsed(
        parsed, fill_values or compute_median_fill_values(parsed, rules), rules
    )


def clean_parsed(
    parsed: DataFrame, fill_values: FillValues, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean parsed rows with the given fill values. Stateless, so it also works on streaming DataFrames."""
    return _with_price_inr(impute(drop_invalid_rows(parsed), fill_values), rules)


def clean_by_group(
    raw: DataFrame, group_cols: Sequence[str], rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean each group independently, imputing with per-group medians. Requires a ``row_id`` column."""
    parsed = parse_fields(raw, rules)
    return clean_with_medians(
        parsed,
        exact_medians_for_small_groups(parsed, list(_MEDIAN_COLUMNS), group_cols),
        group_cols,
        rules,
    )


def clean_with_medians(
    parsed: DataFrame,
    medians: DataFrame,
    group_cols: Sequence[str],
    rules: CleaningRules = DEFAULT_RULES,
    how: str = "left",
) -> DataFrame:
    """Clean parsed rows using their group's median ``price_gbp`` and ``rating``. ``how`` sets the join type."""
    median_lookup = Lookup(medians.withColumnsRenamed(_MEDIAN_COLUMNS), group_cols)
    with_medians = median_lookup.join_to(drop_invalid_rows(parsed), ["row_id"], how)
    return _with_price_inr(
        _impute(with_medians, *_build_fill_expressions(rules)).drop(
            *_MEDIAN_COLUMNS.values()
        ),
        rules,
    )


def _build_fill_expressions(rules: CleaningRules) -> tuple[Column, Column]:
    """Return the median price and rating, falling back to the defaults. The rating is rounded half to even."""
    return (
        F.coalesce("median_price", F.lit(float(rules.default_price))),
        F.coalesce(F.rint("median_rating").cast("int"), F.lit(rules.default_rating)),
    )


def _impute(parsed: DataFrame, price: Column, rating: Column) -> DataFrame:
    flagged = parsed.withColumns(
        {"price_imputed": F.isnull("price_gbp"), "rating_imputed": F.isnull("rating")}
    )
    return flagged.withColumns(
        {
            "price_gbp": F.coalesce("price_gbp", price),
            "rating": F.coalesce("rating", rating),
        }
    )


def _with_price_inr(imputed: DataFrame, rules: CleaningRules) -> DataFrame:
    converted = imputed.withColumn(
        "price_inr", convert_currency(imputed["price_gbp"], rules.rate)
    )
    return converted.drop("price", "star_rating", "availability")
