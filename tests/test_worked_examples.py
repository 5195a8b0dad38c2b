"""Query tests against hand-calculated results for a small shop and catalogue."""

import pytest

from shelfscan.queries import catalogue, cleaning, history, quality
from tests.support import assert_rows, timestamp_at, rows_of, write_tables

# Fields: row ID, scrape number, title, price, rating text, availability. Scrape 4 duplicates scrape 2.
CARDS = [
    (1, 1, "A", "£10", "One", "In stock"),
    (2, 1, "B", "£20", "Two", "In stock"),
    (3, 1, "B", "£1,000", "Two", "In stock"),
    (4, 1, "C", "Free", "Five", "Out of stock"),
    (5, 2, "A", "£40", "One", "In stock"),
    (6, 2, "B", "£20", "Two", "In stock"),
    (7, 2, "D", "£-30", "Six", "In stock"),
    (8, 4, "A", "£40", "One", "In stock"),
    (9, 4, "B", "£20", "Two", "In stock"),
    (10, 4, "D", "£-30", "Six", "In stock"),
]
BOOKS = [
    (1, "A", 40.0, 1.0, 4, 1, 1),
    (2, "B", 20.0, 1.0, 5, 0, 1),
    (3, "C", 40.0, 1.0, 5, 1, 1),
    (4, "D", 60.0, 1.0, 4, 1, 1),
    (5, "", -1.0, None, 6, 2, 9),
]
CATEGORIES = [(1, "maps"), (2, "Zines"), (3, "Zines")]

EXPECTED = {
    history.scrape_changes: (
        "scrape_no title change_type old_price_gbp new_price_gbp",
        [
            (2, "A", "changed", 10.0, 40.0),
            (2, "C", "removed", None, None),
            (2, "D", "added", None, 30.0),
        ],
    ),
    history.listing_history: (
        "title version_no price_gbp valid_from valid_to n_scrapes",
        [
            ("A", 1, 10.0, timestamp_at(1), timestamp_at(2), 1),
            ("A", 2, 40.0, timestamp_at(2), None, 2),
            ("B", 1, 20.0, timestamp_at(1), None, 3),
            ("D", 1, 30.0, timestamp_at(2), None, 2),
        ],
    ),
    history.compare_results: (
        "scrape_no previous_no only_previous only_current identical",
        [(2, 1, 3, 2, False), (4, 2, 0, 0, True)],
    ),
    history.top_n_per_shop_category: (
        "place row_id rating imputed",
        [(1, 9, 2, False), (2, 10, 2, True), (3, 8, 1, False)],
    ),
    quality.suspect_prices: (
        "row_id category_median more_digits minus_sign outlier",
        [
            (3, 20.0, True, False, True),
            (7, 20.0, False, True, False),
            (10, 20.0, False, True, False),
        ],
    ),
    quality.duplicate_listings: (
        "scrape_no title n_rows n_versions first_row_id",
        [(1, "B", 2, 2, 2)],
    ),
    quality.parse_failure_values: (
        "field_name raw_value n_rows n_shops first_row_id",
        [("price", "Free", 1, 1, 4), ("star_rating", "Six", 2, 1, 7)],
    ),
    quality.scrape_quality_trend: (
        "scrape_no price_failures rating_failures faulty_share previous_share",
        [(1, 1, 0, 1 / 4, None), (2, 0, 1, 1 / 3, 1 / 4), (4, 0, 1, 1 / 3, 1 / 3)],
    ),
    catalogue.top_priced_in_stock: ("place title", [(1, "D"), (2, "A"), (3, "C")]),
    catalogue.distinct_categories: ("place category_name", [(1, "Zines"), (2, "maps")]),
    catalogue.price_range: ("place title", [(1, "B"), (2, "A"), (3, "C")]),
    catalogue.rating_in: ("place title", [(1, "B"), (2, "C"), (3, "A"), (4, "D")]),
    catalogue.top_n_per_category: (
        "place title",
        [(1, "B"), (2, "C"), (3, "A"), (4, "D")],
    ),
    catalogue.category_profile: (
        "category_id n_books n_in_stock min_price median_price max_price mean_rating",
        [
            (1, 4, 3, 20.0, 40.0, 60.0, 4.5),
            (2, 0, 0, None, None, None, None),
            (3, 0, 0, None, None, None, None),
        ],
    ),
    catalogue.price_band_ratings: (
        "price_band rating_group n_books",
        [
            *[
                ("low", "unknown", 1),
                ("mid", "4", 1),
                ("mid", "5", 2),
                ("high", "4", 1),
            ],
            *[("low", "all", 1), ("mid", "all", 3), ("high", "all", 1)],
            *[
                ("all", "unknown", 1),
                ("all", "4", 2),
                ("all", "5", 2),
                ("all", "all", 5),
            ],
        ],
    ),
    catalogue.validate_tables: (
        "check_name n_violations passed",
        [
            *[
                (name, 1, False)
                for name in (
                    "title",
                    "price_gbp",
                    "price_inr",
                    "rating",
                    "in_stock",
                    "book_category",
                )
            ],
            *[
                ("category_name", 2, False),
                ("category_key", 0, True),
                ("book_key", 0, True),
            ],
        ],
    ),
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    raw = [
        (row_id, 1, scrape_no, timestamp_at(scrape_no), *fields, "Maps")
        for row_id, scrape_no, *fields in CARDS
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        raw_items=raw,
        books=BOOKS,
        categories=CATEGORIES,
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, shop_dir, query):
    columns, expected_rows = EXPECTED[query]
    assert_rows(query(spark, shop_dir).select(columns.split()), expected_rows)


def test_imputes_missing_values_with_per_scrape_medians(spark, shop_dir):
    imputed_df = cleaning.clean_each_scrape(spark, shop_dir).filter("title > 'B'")
    assert_rows(
        imputed_df.select("row_id", "price_gbp", "rating"),
        [(4, 10.0, 5), (7, 30.0, 2), (10, 30.0, 2)],
    )


def test_price_index_uses_matched_listings_and_carries_forward_across_gaps(
    spark, shop_dir
):
    actual = sorted(
        rows_of(history.category_price_index(spark, shop_dir).drop("category"))
    )
    assert actual == [
        (1, 2, 0, None, 100),
        pytest.approx((2, 3, 2, 2, 200)),
        pytest.approx((4, 3, 0, None, 200)),
    ]
