"""Suggestions follow the whole model, and weights are not copied per title. The titles are made up for the tests."""

import math
import random
from collections import Counter

import pytest

from shelfscan.operators import categorizing
from shelfscan.sources.catalogue import Catalogue
from tests.support import assert_rows, bytes_shuffled, rows_of, table


@pytest.mark.parametrize("at_once", [1, 2**18])
def test_predictions_match_naive_bayes(spark, monkeypatch, at_once):
    monkeypatch.setattr(categorizing, "WEIGHTS_AT_ONCE", at_once)
    rng = random.Random(2)
    titles = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 4))) for _ in range(400)
    ]
    books = [(title, n % 6 - 2) for n, title in enumerate(titles[:121])] + [
        ("tie", 1),
        ("tie", 2),
    ]
    class_counts = Counter(label for _, label in books)
    word_counts = Counter(
        (word, label) for title, label in books for word in title.split()
    )

    def score(title, label):
        prior = class_counts[label] / len(books)
        factors = [
            prior,
            *(
                1 + word_counts[word, label] / (categorizing.PRIOR_TITLES * prior)
                for word in title.split()
            ),
        ]
        return sum(round(math.log(factor) * 1e6) for factor in factors), label

    books_df = table(
        spark,
        "books",
        [(n, title, 1.0, 1.0, 1, 1, label) for n, (title, label) in enumerate(books)],
    )
    catalogue = Catalogue(
        books_df,
        table(spark, "categories", [(label, str(label)) for label in class_counts]),
    )
    inputs = {*titles, "tie", "unseen", "1984"}
    result_df = categorizing.predict_categories(
        catalogue, table(spark, "raw_items", [{"title": text} for text in inputs])
    )
    assert_rows(
        result_df.drop("category_name"),
        [
            (title, max(score(title, label) for label in class_counts)[1])
            for title in inputs
        ],
    )


def test_common_word_weights_are_not_shuffled_per_title(spark, as_if_large):
    books_df = spark.range(20_000).selectExpr(
        "'the tale of' AS title", "bigint(sqrt(id)) AS category_id"
    )
    catalogue = Catalogue(
        books_df,
        spark.range(150).selectExpr("id AS category_id", "string(id) AS category_name"),
    )
    titles_df = spark.range(10_000).selectExpr("'the tale of ' || id AS title")
    assert (
        bytes_shuffled(
            spark,
            lambda: rows_of(categorizing.predict_categories(catalogue, titles_df)),
        )
        < 300 * 10_000
    )
