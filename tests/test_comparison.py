"""Consecutive scrapes are compared exactly, in one shuffle of their text. The raw rows are made up for the tests."""

from shelfscan.operators.comparison import compare_consecutive_scrapes
from tests.support import assert_rows, bytes_shuffled, table


def test_text_of_differing_scrapes_is_shuffled_once(spark, as_if_large):
    raw_df = spark.range(80_000).selectExpr(
        "id AS row_id",
        "1L AS shop_id",
        "int(id DIV 10000) AS scrape_no",
        "sha2(string(id), 512) AS title",
        *(
            f"'' AS {column}"
            for column in ("price", "star_rating", "availability", "category")
        ),
    )
    baseline_bytes = bytes_shuffled(spark, raw_df.repartition("title").toArrow)
    expected = [(1, n + 1, n, 10_000, 10_000, False) for n in range(7)]
    assert (
        bytes_shuffled(
            spark, lambda: assert_rows(compare_consecutive_scrapes(raw_df), expected)
        )
        < 1.5 * baseline_bytes
    )


def test_rows_are_matched_only_against_previous_scrape(spark):
    scrapes = {
        1: ["a", "a", "a", None],
        2: ["a", ""],
        4: ["a", None],
        5: [None, "a"],
        7: [None, "a"],
        8: ["b"],
    }
    rows = [
        {"shop_id": 1, "scrape_no": n, "title": title}
        for n, titles in scrapes.items()
        for title in titles
    ]
    raw_df = table(
        spark, "raw_items", [row | {"row_id": n} for n, row in enumerate(rows)]
    )
    assert_rows(
        compare_consecutive_scrapes(raw_df).drop("shop_id"),
        [
            (2, 1, 3, 1, False),
            (4, 2, 1, 1, False),
            (5, 4, 0, 0, False),
            (7, 5, 0, 0, True),
            (8, 7, 2, 1, False),
        ],
    )
