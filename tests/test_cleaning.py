"""Cleaning and loading tests with hand-computed expected results. The dirty input is synthetic."""

import pytest

from shelfscan import CleaningRules
from shelfscan.operators.cleaning import (
    FillValues,
    clean_items,
    get_invalid_rows,
    compute_median_fill_values,
    parse_fields,
)
from shelfscan.operators.modeling import normalize
from shelfscan.plans.outputs import Outputs
from shelfscan.queries import catalogue, cleaning, loading, quality
from shelfscan.sources.catalogue import Catalogue
from tests.brute_force import repair_mojibake
from tests.support import (
    assert_rows,
    timestamp_at,
    read_dicts,
    rows_of,
    table,
    write_tables,
)

DIRTY_ROWS = [
    ("Alpha", "Â£10.00", "One", "In stock (3 available)", "Maps"),
    ("Beta", "£20.50", "Two", "Out of stock", "Maps"),
    ("Gamma", "free", "Three", "IN STOCK", "atlas"),
    ("Delta", "£1.2.3", "five", "In stock", "Zines"),
    ("Epsilon", "£1,234.50", None, "Not in stock", "Zines"),
    ("Zeta", "£90.00", "Five", "Pre-order", "Maps"),
    ("", "£80.00", "Four", "In stock", "Only dropped"),
    ("Theta", "Rs. 40", "Two", "In stock", ""),
    (" ", "-30.25", "Zero", "In stock", "Maps"),
]


def make_raw_rows(fields):
    return [
        (row_id, 1, 1, timestamp_at(0), *row) for row_id, row in enumerate(fields, 1)
    ]


def test_medians_are_computed_before_dropping_invalid_rows(spark):
    model = normalize(clean_items(table(spark, "raw_items", make_raw_rows(DIRTY_ROWS))))
    assert_rows(model.categories, [(1, "Maps"), (2, "Zines"), (3, "atlas")])
    expected_books = [
        (1, "Alpha", 10.0, 1055.0, 1, 1, 1),
        (2, "Beta", 20.5, 2162.75, 2, 0, 1),
        (3, "Gamma", 25.375, 2677.06, 3, 1, 3),
        (4, "Delta", 25.375, 2677.06, 2, 1, 2),
        (5, "Epsilon", 1.0, 105.5, 2, 1, 2),
        (6, " ", 30.25, 3191.38, 2, 1, 1),
    ]
    assert_rows(model.books, expected_books)


@pytest.mark.parametrize(
    ("words", "rating"),
    [
        (["Two", "Three"], 2),
        (["Three", "Four"], 4),
        (["One", "Two"], 2),
        (["Zero", None], 3),
    ],
)
def test_rating_fill_value_rounds_half_to_even_or_uses_default(spark, words, rating):
    raw_df = table(
        spark,
        "raw_items",
        make_raw_rows(("T", "Free", word, "In stock", "C") for word in words),
    )
    assert compute_median_fill_values(parse_fields(raw_df)) == FillValues(0.0, rating)


def test_clean_stage_applies_exchange_rate_and_saves_summary(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", raw_items=make_raw_rows(DIRTY_ROWS))
    out_dir = str(tmp_path / "out")
    clean_df = cleaning.clean_items(spark, data_dir, out_dir, CleaningRules(rate=2))
    assert_rows(
        clean_df.filter("row_id < 4").select("row_id", "price_inr"),
        [(1, 20.0), (2, 41.0), (3, 50.75)],
    )
    assert_rows(Outputs(out_dir).reports(spark)["cleaning_summary"], [(3, 3, 1, 3)])


def test_clean_stage_preserves_extreme_prices(spark, tmp_path):
    prices = ["9" * 400, "1" + "0" * 30, "0." + "0" * 30 + "1", "0.30000000000000004"]
    data_dir = write_tables(
        tmp_path,
        raw_items=make_raw_rows(
            ("T", price, "One", "In stock", "C") for price in prices
        ),
    )
    assert_rows(
        cleaning.clean_items(spark, data_dir).select("price_gbp"),
        [(float(price),) for price in prices],
    )


def test_every_row_is_either_clean_or_invalid(spark, awkward_dir):
    raw_df = spark.read.parquet(f"{awkward_dir}/raw_items.parquet")
    combined_df = (
        clean_items(raw_df)
        .select("row_id")
        .union(get_invalid_rows(raw_df).select("row_id"))
    )
    assert_rows(combined_df, rows_of(raw_df.select("row_id")))


def test_load_fully_overwrites_previous_output(spark, awkward_dir, empty_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    loading.load_tables(spark, awkward_dir, out_dir)
    assert_rows(catalogue.validate_tables(spark, out_dir).filter("NOT passed"), [])

    (tmp_path / "out/books.parquet/part-stopped.parquet").write_text(
        "half a file, made up for the test"
    )
    loading.load_tables(
        spark,
        write_tables(tmp_path / "in", raw_items=make_raw_rows(DIRTY_ROWS[:1])),
        out_dir,
    )
    assert_rows(
        catalogue.join_categories(spark, out_dir),
        [(1, "Alpha", 10.0, 1055.0, 1, 1, 1, "Maps")],
    )

    loading.load_tables(spark, empty_dir, out_dir)
    tables = Catalogue.read(spark, out_dir)
    assert (tables.books.count(), tables.categories.count()) == (0, 0)


def test_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    merged_df = loading.upsert_books(spark, awkward_dir, str(tmp_path))
    assert {action for (action,) in rows_of(merged_df.select("merge_action"))} == {
        "kept",
        "updated",
        "inserted",
    }
    spark.read.parquet(f"{awkward_dir}/raw_items.parquet").write.parquet(
        f"{tmp_path}/raw_items.parquet"
    )

    rerun_df = loading.upsert_books(spark, str(tmp_path))
    assert_rows(rerun_df.drop("merge_action"), rows_of(merged_df.drop("merge_action")))
    assert_rows(loading.extend_dimension(spark, str(tmp_path)).filter("is_new"), [])


def test_mojibake_is_detected_and_repaired(spark, data_dir):
    expected = [
        (row["row_id"], column, row[column], repair_mojibake(row[column]))
        for row in read_dicts(data_dir, "raw_items")
        for column in ("title", "price", "category")
        if repair_mojibake(row[column])
    ]
    assert_rows(quality.repair_misdecoded_text(spark, data_dir), expected)
