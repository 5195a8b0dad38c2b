"""Sketches stay within their error bounds, and models outperform a constant baseline on held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscan.operators import categorizing, estimation, sketches
from shelfscan.operators.lookup import Lookup
from shelfscan.queries import estimates
from shelfscan.queries.cleaning_sql import PARSED_CTE
from shelfscan.sources.catalogue import Catalogue
from tests.support import assert_rows, rows_of, run_sql, table, arrow_to_tuples


def parsed(data_dir, columns):
    return arrow_to_tuples(
        run_sql(f"WITH {PARSED_CTE} SELECT {columns} FROM parsed", data_dir)
    )


def is_near_quantile(value, sorted_values, quantile, rank_error):
    min_rank = bisect_left(sorted_values, value)
    max_rank = bisect_right(sorted_values, value)
    return min_rank <= (quantile + rank_error) * len(sorted_values) and max_rank >= (
        quantile - rank_error
    ) * len(sorted_values)


def test_approx_median_is_within_rank_error_bound(spark, data_dir):
    prices = dict(parsed(data_dir, "row_id, price_gbp"))
    imputed_df = estimates.approx_impute_median(spark, data_dir)
    median = imputed_df.filter("price_imputed").agg(F.max("price_gbp")).first()[0]
    assert_rows(
        imputed_df,
        [
            (row_id, median if price is None else price, price is None)
            for row_id, price in prices.items()
        ],
    )
    assert is_near_quantile(
        median,
        sorted(price for price in prices.values() if price is not None),
        0.5,
        0.001,
    )


def test_price_quantiles_are_within_rank_error_bound(spark, data_dir):
    prices = defaultdict(list)
    for category, price in parsed(data_dir, "category, price_gbp"):
        if category and price is not None:
            prices[category].append(price)
    result_df = estimates.approx_price_quantiles(spark, data_dir)
    assert_rows(
        result_df.select("category", "n_prices"),
        [(category, len(values)) for category, values in prices.items()],
    )
    for category, _, *quantile_values in rows_of(result_df):
        assert quantile_values == sorted(quantile_values)
        for value, quantile in zip(
            quantile_values, (0.25, 0.5, 0.75, 0.95), strict=True
        ):
            assert is_near_quantile(value, sorted(prices[category]), quantile, 0.01)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """SELECT category, count(*), count(DISTINCT nullif(title, '')), count(DISTINCT shop_id)
             FROM raw_items WHERE category <> '' GROUP BY category"""
    approx_counts = sorted(rows_of(estimates.approx_category_counts(spark, data_dir)))
    for estimated, exact in zip(
        approx_counts, sorted(arrow_to_tuples(run_sql(sql, data_dir))), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_distinct_counts_stay_accurate_beyond_sketch_capacity(spark):
    raw_df = spark.range(2_000_000).selectExpr(
        "'all' AS category", "string(id DIV 2) AS title", "id % 300000 AS shop_id"
    )
    assert sketches.approx_category_counts(raw_df).first()[2:] == pytest.approx(
        (1_000_000, 300_000), rel=0.03
    )


def test_quantile_ranks_stay_accurate_beyond_sketch_capacity(spark):
    n_prices = 2_000_000
    price_expr = f"if(id = {n_prices}, 'Free', string(id * 7919 % {n_prices})) AS price"
    raw_df = spark.range(n_prices + 1, numPartitions=40).selectExpr(
        "'all' AS category", price_expr
    )
    median = (
        sketches.approx_impute_median(raw_df)
        .filter("price_imputed")
        .first()["price_gbp"]
    )
    assert median / n_prices == pytest.approx(0.5, abs=0.001)
    ranks = [
        value / n_prices
        for value in sketches.approx_price_quantiles(raw_df).first()[2:]
    ]
    assert ranks == pytest.approx([0.25, 0.5, 0.75, 0.95], abs=0.01)


@pytest.fixture(scope="module")
def held_out(spark, sample_dir):
    """Return a training catalogue and held-out books, split so that no title appears in both."""
    catalogue = Catalogue.read(spark, sample_dir)
    is_held_out = F.pmod(F.xxhash64("title"), 4) == 0
    test_df = catalogue.books.filter(is_held_out).join(
        catalogue.categories, "category_id"
    )
    train_catalogue = Catalogue(
        catalogue.books.filter(~is_held_out), catalogue.categories
    )
    return train_catalogue, test_df.withColumnRenamed("category_name", "category")


def test_price_model_beats_median_baseline_on_held_out_titles(held_out):
    predictions_df = estimation.estimate_prices(*held_out).filter("price_gbp > 0")
    predicted, actual = np.array(
        rows_of(predictions_df.select("estimate", "price_gbp"))
    ).T
    assert np.median(abs(predicted - actual)) < 0.6 * np.median(
        abs(np.median(actual) - actual)
    )


def test_rating_model_beats_median_baseline_on_held_out_titles(held_out):
    predictions_df = estimation.estimate_ratings(*held_out).filter(
        "rating BETWEEN 1 AND 5"
    )
    predicted, actual = np.array(rows_of(predictions_df.select("estimate", "rating"))).T
    assert np.mean(abs(predicted - actual)) < 0.9 * np.mean(
        abs(np.median(actual) - actual)
    )


@pytest.mark.parametrize("label", ["ln(price_gbp)", "rating"])
def test_training_converges(held_out, label):
    books_df = held_out[1].filter("price_gbp > 0 AND rating IS NOT NULL")
    losses = estimation.TextRegression.fit(
        books_df, F.expr(label), 0.0
    ).model.summary.objectiveHistory
    assert losses[-2] - losses[-1] < 1e-5 * losses[0]


def test_word_weights_include_minority_classes(spark):
    titles = (
        [("sea", 1)] * 96
        + [("land", 1)] * 900
        + [("sea salt", 2)] * 4
        + [("salt", 3)] * 96
        + [("land", 3)] * 900
    )
    books_df = table(
        spark,
        "books",
        [(n, title, 1.0, 1.0, 1, 1, label) for n, (title, label) in enumerate(titles)],
    )
    classes = Lookup(
        categorizing._classes(
            books_df, table(spark, "categories", enumerate("ABC", 1))
        ),
        ["category_id"],
    )
    weights = dict(categorizing._compute_word_weights(books_df, classes).collect())[
        "sea"
    ]
    assert set(weights) == {1, 2} and weights[2].weight > weights[1].weight


def test_category_model_beats_majority_class_baseline_on_held_out_titles(held_out):
    train_catalogue, test_df = held_out
    predicted = dict(
        rows_of(
            categorizing.predict_categories(train_catalogue, test_df).select(
                "title", "category_id"
            )
        )
    )
    titles, labels = zip(
        *rows_of(test_df.filter("title != ''").select("title", "category_id")),
        strict=True,
    )
    n_correct = sum(
        predicted[title] == category_id
        for title, category_id in zip(titles, labels, strict=True)
    )
    assert n_correct > 4 * max(map(labels.count, set(labels)))


@pytest.mark.parametrize(
    ("query", "field", "is_valid"),
    [
        (
            estimates.estimate_prices,
            "price_gbp",
            lambda estimate: 0 < estimate < math.inf,
        ),
        (
            estimates.estimate_ratings,
            "rating",
            lambda estimate: estimate in range(1, 6),
        ),
    ],
    ids=["prices", "ratings"],
)
def test_every_row_gets_estimate_based_only_on_text_features(
    spark, data_dir, query, field, is_valid
):
    estimate_by_text = {}
    parsed_rows = sorted(parsed(data_dir, f"row_id, {field}, title, category"))
    for row, (row_id, value, *text) in zip(
        sorted(rows_of(query(spark, data_dir))), parsed_rows, strict=True
    ):
        estimate = estimate_by_text.setdefault(tuple(text), row[2])
        assert is_valid(estimate)
        assert row == (row_id, value, estimate, estimate if value is None else value)


def test_every_title_gets_category_seen_in_training(spark, data_dir):
    sql = "SELECT c.* FROM books JOIN categories c USING (category_id) WHERE title <> '' AND category_name IS NOT NULL"
    predictions_df = estimates.suggest_categories(spark, data_dir)
    assert_rows(
        predictions_df.select("title"),
        {row for row in parsed(data_dir, "title") if row[0]},
    )
    assert set(rows_of(predictions_df.drop("title"))) <= set(
        arrow_to_tuples(run_sql(sql, data_dir))
    )


@pytest.mark.parametrize(
    ("books", "price", "rating", "category"),
    [([], 1.0, 3, None), ([(1, "Only", 8.0, 0.0, 5, 1, 1)], 8.0, 5, "Maps")],
    ids=["no book", "one book"],
)
def test_models_handle_empty_or_single_row_training_set(
    spark, books, price, rating, category
):
    catalogue = Catalogue(
        table(spark, "books", books), table(spark, "categories", [(1, "Maps")])
    )
    df = spark.sql("SELECT '1984' AS title, string(NULL) AS category")
    assert estimation.estimate_prices(catalogue, df).first()[
        "estimate"
    ] == pytest.approx(price)
    assert estimation.estimate_ratings(catalogue, df).first()["estimate"] == rating
    assert (
        categorizing.predict_categories(catalogue, df).first()["category_name"]
        == category
    )
