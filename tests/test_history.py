"""Scrapes are compared in one shuffle that no shop or listing can crowd. The raw rows are made up for the tests."""

from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F

from shelfscan.operators.history import listing_history, scrape_changes
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_rows,
    timestamp_at,
    bytes_shuffled,
    session_settings,
    table,
)

N_ROWS = 40_000

# (row_id, shop_id, scrape_no, title, price). Scrape 5 of shop 1 has only null or empty titles.
EDGE_CASE_CARDS = [
    (1, 1, 1, "A", "1"),
    (1, 1, 1, "A", "1"),
    (1, 1, 1, "B", "2"),
    (None, 1, 3, "A", "9"),
    (3, 1, 3, "A", "4"),
    (2, 1, 3, "A", None),
    (None, 1, 3, "B", "2"),
    (4, 1, 5, None, "1"),
    (5, 1, 5, "", "1"),
    (6, 1, 8, "A", "4"),
    (7, 1, None, "A", "7"),
    (8, None, 1, "A", "1"),
    (9, None, 3, "A", "2"),
    (10, 2, 3, "A", "1"),
]


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    with (
        session_settings(spark, LARGE_INPUT_SETTINGS)
        if request.param == "shuffled"
        else nullcontext()
    ):
        yield


def cards(spark, shop_id="id % 100", title="md5(string(id))", price="'1.00'"):
    """Generate raw items for four equally sized scrapes."""
    return spark.range(N_ROWS).selectExpr(
        "id AS row_id",
        f"bigint({shop_id}) AS shop_id",
        f"int(1 + id * 4 DIV {N_ROWS}) AS scrape_no",
        "timestamp_seconds(id DIV 20) AS scraped_at",
        f"{title} AS title",
        f"{price} AS price",
        "'Two' AS star_rating",
        "'In stock' AS availability",
        "'Maps' AS category",
    )


@pytest.fixture(params=["hot", "rare"])
def odd_cards(request, spark):
    """Return edge-case listings, which are all hot keys unless the single large scrape of shop 99 is added."""
    rows = [
        (
            *ids,
            scrape_no,
            timestamp_at(scrape_no or 0),
            title,
            price,
            "Two",
            "In stock",
            "Maps",
        )
        for *ids, scrape_no, title, price in EDGE_CASE_CARDS
    ]
    edge_cases_df = table(spark, "raw_items", rows)
    return (
        edge_cases_df
        if request.param == "hot"
        else edge_cases_df.unionByName(
            cards(spark, shop_id="99").where("scrape_no = 1")
        )
    )


@pytest.mark.parametrize("operator", [scrape_changes, listing_history])
def test_titles_are_shuffled_once(spark, either_join, operator):
    raw_df = cards(spark)
    single_shuffle_bytes = bytes_shuffled(
        spark, lambda: raw_df.repartition("title").toArrow()
    )
    assert (
        bytes_shuffled(spark, lambda: operator(raw_df).toArrow())
        < 1.3 * single_shuffle_bytes
    )


@pytest.mark.parametrize("operator", [scrape_changes, listing_history])
def test_skewed_shop_is_distributed_across_partitions(spark, as_if_large, operator):
    result_pdf = (
        operator(cards(spark, shop_id="1"))
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert result_pdf["task"].value_counts(normalize=True).max() < 0.3


def test_scrape_changes_deduplicates_hot_keys_before_shuffle(spark, either_join):
    raw_df = cards(spark, shop_id="1", title="'A'", price="string(id)")

    def check_changes():
        changes_df = scrape_changes(raw_df).select(
            "scrape_no", "old_price_gbp", "new_price_gbp"
        )
        assert_rows(
            changes_df, [(2, 0, 10_000), (3, 10_000, 20_000), (4, 20_000, 30_000)]
        )

    assert bytes_shuffled(spark, check_changes) < N_ROWS


def test_scrape_changes_handles_null_keys_duplicate_ids_and_missing_titles(
    odd_cards, either_join
):
    columns = (
        "shop_id",
        "scrape_no",
        "title",
        "change_type",
        "old_price_gbp",
        "new_price_gbp",
        "new_rating",
    )
    assert_rows(
        scrape_changes(odd_cards).select(*columns),
        [
            (1, 3, "A", "changed", 1, None, 2),
            (1, 3, "B", "changed", 2, None, None),
            (1, 5, "A", "removed", None, None, None),
            (1, 5, "B", "removed", None, None, None),
            (1, 8, "A", "added", None, 4, 2),
        ],
    )


def test_listing_history_deduplicates_hot_keys_before_shuffle(spark):
    raw_df = cards(spark, shop_id="1", title="'A'", price="string(id DIV 15000)")

    def check_history():
        history_df = listing_history(raw_df).select(
            "version_no", "price_gbp", "n_scrapes"
        )
        assert_rows(history_df, [(1, 0, 2), (2, 1, 1), (3, 2, 1)])

    assert bytes_shuffled(spark, check_history) < N_ROWS


def test_listing_history_handles_null_keys_duplicate_ids_and_missing_titles(odd_cards):
    assert_rows(
        listing_history(odd_cards).where("NOT shop_id <=> 99").drop("in_stock"),
        [
            (1, "A", 1, 7, timestamp_at(0), timestamp_at(1), 1),
            (1, "A", 2, 1, timestamp_at(1), timestamp_at(3), 1),
            (1, "A", 3, 4, timestamp_at(3), None, 2),
            (1, "B", 1, None, None, timestamp_at(1), 1),
            (1, "B", 2, 2, timestamp_at(1), None, 1),
            (None, "A", 1, 1, timestamp_at(1), timestamp_at(3), 1),
            (None, "A", 2, 2, timestamp_at(3), None, 1),
            (2, "A", 1, 1, timestamp_at(3), None, 1),
        ],
    )
