"""Matching the spellings of a title. The mis-decoded titles are made up for the tests."""

from collections import defaultdict

from shelfscan.queries import estimates, history
from tests.brute_force import repair_mojibake
from tests.support import assert_rows, timestamp_at, read_dicts, rows_of, write_tables

BOOKS = [
    [
        "The Café’s Cat",
        "THE CAFÉ’S CAT",
        "The CafÃ©â\x80\x99s Cat",
        "The Cafe\N{COMBINING ACUTE ACCENT}'s Cat",
        " The\nCafé’s\xa0Cat ",
        "The Café’s Cat (Pocket Edition)",
        "The Café’s Cat (Boxed Set) (réédition)",
        "The Café’s Cat [2nd edition]",
        'The Café’s Cat \\"signed\\"',
        "The Café’s Cat <ages 8 -> 12>",
        "The Café’s Cat; with appendix 1 on cats" + "; with more" * 500,
        "#1 The Café’s Cat",
    ],
    ["The Café’s Cat, Vol. 2", "the café’s cat, vol. 2 (pocket edition)"],
    ["The Café’s Cat, Vol. 3"],
    ["The Café’s Cat (Alley Cycle #1)"],
    ["The Café’s Cat (Alley Cycle #2)"],
    ["The Café’s Cats"],
    ["Swords (The Dark Ages #1)"],
    ["Swords (The Dark Ages #2)"],
    [
        "Atlas (Vol. 1, Revised Edition)",
        "Atlas, Vol. 1",
        "Atlas (Vol. 1 Second Edition)",
    ],
    ["Atlas (Vol. 2, Revised Edition)"],
    ["Tides", "Tides, 2nd Edition", "Tides: Revised Edition", "Tides - Paperback"],
    ["Tides: An Illustrated History"],
    ["Straße & Platz", "STRASSE and PLATZ"],
    ["(Boxed Set)", "(BOXED SET)"],
    ["(Pocket Edition)"],
    ["Мой дом"],
    ["Мои дом"],
    ["C++"],
    ["C#"],
    ["???"],
    [" "],
]


def raw_rows(offers):
    return [
        (n, n, 1, timestamp_at(0), title, price, "One", "In stock", "C")
        for n, (title, price) in enumerate(offers)
    ]


def test_matches_title_variants_without_merging_distinct_books(spark, tmp_path):
    titles = [
        None,
        "",
        *(title for variants in BOOKS for title in [variants[0], *variants]),
    ]
    data_dir = write_tables(
        tmp_path, raw_items=raw_rows((title, "£1") for title in titles)
    )
    matched_df = estimates.match_title_variants(spark, data_dir).select(
        "title", "canonical_title", "n_variants"
    )
    assert_rows(
        matched_df,
        [
            (title, variants[0], len(variants))
            for variants in BOOKS
            for title in variants
        ],
    )


def test_title_matching_ignores_case_whitespace_and_mojibake(spark, data_dir):
    matched_df = estimates.match_title_variants(spark, data_dir)
    assert_rows(
        matched_df.select("title"),
        {(row["title"],) for row in read_dicts(data_dir, "raw_items") if row["title"]},
    )
    keys_by_normalized_title = defaultdict(set)
    for title, key in rows_of(matched_df.select("title", "title_key")):
        keys_by_normalized_title[
            tuple((repair_mojibake(title) or title).casefold().split())
        ].add(key)
    assert all(len(keys) == 1 for keys in keys_by_normalized_title.values())


def test_offers_are_compared_across_title_variants(spark, tmp_path):
    offers = [
        ("Tides", "£5"),
        ("TIDES (Pocket Edition)", "£3"),
        ("tides", "Free"),
        ("Tides, Vol. 2", "£1"),
    ]
    cheapest_df = history.cheapest_offers_across_variants(
        spark, write_tables(tmp_path, raw_items=raw_rows(offers))
    )
    assert_rows(
        cheapest_df, [("tides", 1, 1, 3.0, 2, 5.0), ("tides vol 2", 3, 3, 1.0, 1, 1.0)]
    )


def test_different_volumes_are_priced_separately(spark, tmp_path):
    offers = [
        ("Atlas (Vol. 1, Revised Edition)", "£1"),
        ("Atlas (Vol. 2, Revised Edition)", "£9"),
    ]
    cheapest_df = history.cheapest_offers_across_variants(
        spark, write_tables(tmp_path, raw_items=raw_rows(offers))
    )
    assert_rows(
        cheapest_df.select("title_key", "price_gbp"),
        [("atlas vol 1", 1.0), ("atlas vol 2", 9.0)],
    )
