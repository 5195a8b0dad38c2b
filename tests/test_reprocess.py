"""A reload finds every difference without shuffling the unchanged rows. The raw rows are made up for the tests."""

import pytest

from shelfscan import CleaningRules
from shelfscan.operators.numbering import add_row_numbers_by_id
from shelfscan.plans.outputs import Outputs
from shelfscan.plans.reprocess import reprocess
from shelfscan.sources.catalogue import Catalogue
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_rows,
    timestamp_at,
    bytes_shuffled,
    final_plan,
    rows_of,
    session_settings,
    table,
)

LOW_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "1k"}
EXTENDED_RULES = CleaningRules(
    more_rating_words=("one",), more_out_of_stock_phrases=("sold out",)
)


def test_unchanged_rows_are_not_shuffled(spark, tmp_path):
    raw_df = spark.range(100_000).selectExpr(
        "id AS row_id",
        "md5(string(id)) AS title",
        "'1.00' AS price",
        "'Two' AS star_rating",
        "if(id = 70, 'Sold out', 'In stock') AS availability",
        "'Maps' AS category",
    )

    def check_reprocess():
        diff_df = reprocess(
            raw_df, Outputs(str(tmp_path)), CleaningRules(), EXTENDED_RULES
        )
        assert_rows(
            diff_df.select("row_id", "change_type", "new_book_id"), [(70, "gained", 71)]
        )

    with session_settings(spark, LOW_BROADCAST_SETTINGS):
        assert bytes_shuffled(spark, check_reprocess) < 10 * 100_000


def test_rating_imputed_in_both_loads_changes_with_median(spark, tmp_path):
    book = {"title": "A", "price": "1", "availability": "In stock", "category": "Maps"}
    rating_words = enumerate(["Five", "one", "one", None])
    raw_df = table(
        spark,
        "raw_items",
        [book | {"row_id": n, "star_rating": word} for n, word in rating_words],
    )
    diff_df = reprocess(raw_df, Outputs(str(tmp_path)), CleaningRules(), EXTENDED_RULES)
    assert_rows(
        diff_df.select("row_id", "old_rating", "new_rating"),
        [(1, 5, 1), (2, 5, 1), (3, 5, 1)],
    )


def test_raw_rows_are_scanned_four_times(spark, tmp_path):
    book = {
        "title": "A",
        "price": "1",
        "star_rating": "one",
        "availability": "In stock",
        "category": "Maps",
    }
    raw_df = table(spark, "raw_items", [book | {"row_id": n} for n in range(200)])
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    diff_df = reprocess(
        raw_df.mapInArrow(count_rows, raw_df.schema),
        Outputs(str(tmp_path)),
        CleaningRules(),
        EXTENDED_RULES,
    )
    assert diff_df.count() == 200
    assert n_read.value == 4 * 200


@pytest.mark.parametrize(
    "settings", [{}, LARGE_INPUT_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_assigns_surrogate_keys_per_load_with_nulls_and_duplicate_ids(
    spark, tmp_path, settings
):
    cards = [
        (None, "No id", "1", "Two", "In stock", "Atlases"),
        (1, "Lost", "2", "Two", "On hand", "Globes"),
        (2, "Gained", None, "Two", "Sold out", "Zines"),
        (3, None, "30", "Five", "Sold out", "Charts"),
        (4, "No category", "40", "Five", "In stock", ""),
        (5, None, None, None, None, None),
        (70, "Twice", "5", "one", "In stock", "Maps"),
        (70, "Twice", "5", "one", "In stock", "Maps"),
        (130, "Lost alone", "6", None, "On hand", "Maps"),
        (200, "Kept", "7", "Two", "In stock", "Maps"),
        (201, "Last", "8", "one", "In stock", "Maps"),
    ]
    raw_df = table(
        spark,
        "raw_items",
        [(row_id, 1, 1, timestamp_at(0), *fields) for row_id, *fields in cards],
    )
    old_rules = CleaningRules(more_in_stock_phrases=("on hand",))
    with session_settings(spark, settings):
        diff_df = reprocess(raw_df, Outputs(str(tmp_path)), old_rules, EXTENDED_RULES)
    assert_rows(
        diff_df.select(
            "row_id",
            "change_type",
            "price_gbp",
            "old_book_id",
            "new_book_id",
            "old_rating",
        ),
        [
            (1, "lost", 2, 2, None, 2),
            (2, "gained", 6, None, 2, None),
            *[(70, "changed", 5, 3, 3, 2)] * 4,
            (130, "lost", 6, 5, None, 2),
            (201, "changed", 8, 7, 6, 2),
        ],
    )
    catalogue = Catalogue.read(spark, str(tmp_path))
    assert_rows(catalogue.categories, [(1, "Atlases"), (2, "Maps"), (3, "Zines")])
    assert_rows(
        catalogue.books.select("book_id", "title", "category_id"),
        [
            (2, "Gained", 3),
            (3, "Twice", 2),
            (3, "Twice", 2),
            (5, "Kept", 2),
            (6, "Last", 2),
        ],
    )


@pytest.mark.parametrize("ids", [["id"], ["key", "id"]])
def test_row_numbering_avoids_hash_partitioning_above_broadcast_threshold(
    spark, capsys, ids
):
    df = (
        spark.range(-20_000, 20_000)
        .filter("id % 7 != 0 AND id % 1000 < 700")
        .selectExpr("id % 2 AS key", "id")
    )
    df = df.select(ids)
    with session_settings(spark, LOW_BROADCAST_SETTINGS):
        numbered_df = add_row_numbers_by_id(df, ids, "n")
        assert "hashpartitioning" not in final_plan(numbered_df, capsys)
        assert_rows(
            numbered_df, [(n, *row) for n, row in enumerate(sorted(rows_of(df)), 1)]
        )
