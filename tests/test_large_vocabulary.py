"""Regressions on more words than one machine should hold weights for. The titles are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscan.operators import estimation, word_weights
from shelfscan.sources.catalogue import Catalogue
from tests.support import assert_rows, bytes_shuffled, rows_of, session_settings, table


@pytest.fixture
def many_words(spark):
    """Return a catalogue where each title has a unique word that fully determines its rating and price."""
    books_df = spark.range(200_000).selectExpr(
        "id AS book_id",
        "'The ' || translate(string(id % 10000), '0123456789', 'abcdefghij') AS title",
        "int(id % 5 + 1) AS rating",
        "double(10 * rating) AS price_gbp",
        "1L AS category_id",
    )
    return Catalogue(books_df, table(spark, "categories", [(1, "Maps")]))


def test_estimate_ratings_learns_all_words_with_distributed_weights(
    many_words, monkeypatch
):
    monkeypatch.setattr(
        estimation.LinearRegression,
        "fit",
        lambda *_: pytest.fail("all weights are in one vector"),
    )
    input_df = many_words.books.filter("book_id < 10000").withColumn(
        "category", F.lit("Maps")
    )
    predictions_df = estimation.estimate_ratings(many_words, input_df)
    assert predictions_df.columns == [*input_df.columns, "estimate"]
    assert_rows(
        predictions_df.select("book_id", "estimate"),
        [(n, n % 5 + 1) for n in range(10_000)],
    )


@pytest.mark.parametrize("n_common", [4, 100])
def test_word_weights_match_closed_form_ridge_solution(
    spark, as_if_large, tmp_path, monkeypatch, n_common
):
    monkeypatch.setattr(word_weights, "COMMON_WORDS", n_common)
    rng = random.Random(1)
    vocabulary = list("abcdefghijkl")
    books = [
        (rng.choices(vocabulary, k=rng.randrange(5)), rng.uniform(1, 5))
        for _ in range(200)
    ]
    train_df = spark.createDataFrame(books, "words array<string>, label double")
    model = word_weights.WordWeights.fit(
        train_df, 2.0, 1e-10, str(tmp_path / "weights")
    )

    def build_features(word_lists):
        return np.array(
            [[1.0, *(word in words for word in vocabulary)] for words in word_lists]
        )

    features = build_features(words for words, _ in books)
    weights = np.linalg.solve(
        features.T @ features + np.diag([0] + [2] * 12),
        features.T @ [label for _, label in books],
    )
    titles = [None, "", "unseen", "a a b unseen", *vocabulary, *vocabulary]
    input_df = spark.createDataFrame(list(enumerate(titles)), "n int, title string")
    predictions_df = model.predict(
        input_df, ["title"], lambda _: F.split(F.concat_ws(" ", "title"), " ")
    )
    expected = build_features((title or "").split() for title in titles) @ weights
    assert [row[-1] for row in sorted(rows_of(predictions_df))] == pytest.approx(
        expected, abs=1e-4
    )


def test_estimate_prices_converges_in_few_passes(many_words, monkeypatch):
    passes = []
    original_summarize = word_weights._summarize
    monkeypatch.setattr(
        word_weights,
        "_summarize",
        lambda words: passes.append(words) or original_summarize(words),
    )
    input_df = many_words.books.filter("book_id < 10000").withColumn(
        "category", F.lit("Maps")
    )
    predictions_df = estimation.estimate_prices(many_words, input_df)
    predicted_prices, actual_prices = np.array(
        rows_of(predictions_df.select("estimate", "price_gbp"))
    ).T
    labels = np.log(actual_prices)
    shrinkage_factor = 20 / (20 + estimation.PRIOR_BOOKS / labels.std())
    assert predicted_prices == pytest.approx(
        np.exp(labels.mean() + shrinkage_factor * (labels - labels.mean())), rel=1e-4
    )
    assert 0 < len(passes) <= 5


def test_training_pass_does_not_shuffle_per_document_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(word_weights, "COMMON_WORDS", 4)
    passes = []
    original_summarize = word_weights._summarize
    monkeypatch.setattr(
        word_weights,
        "_summarize",
        lambda words: passes.append(words) or original_summarize(words),
    )
    n_documents = 200_000
    train_df = spark.range(n_documents, numPartitions=4).selectExpr(
        "transform(sequence(1, 4), n -> string(pmod(xxhash64(id, n), 200))) AS words",
        "double(words[0]) AS label",
    )

    def measure_fit_cost(tolerance):
        passes.clear()
        path = str(tmp_path / str(tolerance))
        return bytes_shuffled(
            spark, lambda: word_weights.WordWeights.fit(train_df, 2.0, tolerance, path)
        ), len(passes)

    extra_bytes, extra_passes = np.subtract(
        measure_fit_cost(1e-6), measure_fit_cost(1.0)
    )
    assert extra_passes > 0
    assert extra_bytes / extra_passes < n_documents


def test_weights_shared_across_blocks_match_ridge_solution(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(word_weights, "COMMON_WORDS", 6)
    monkeypatch.setattr("shelfscan.operators.word_blocks.WORDS_PER_BLOCK", 20)
    rng = random.Random(2)
    vocabulary = list("abcdefghijklmnopqrstuvwxyz")
    word_lists = (
        [[]] * 60
        + [rng.choices(vocabulary, k=rng.randrange(6)) for _ in range(600)]
        + [vocabulary]
    )
    books = [
        (n, " ".join(words), words, rng.uniform(1, 5))
        for n, words in enumerate(word_lists)
    ]
    train_df = spark.createDataFrame(
        books, "n int, title string, words array<string>, label double"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        model = word_weights.WordWeights.fit(
            train_df, 2.0, 1e-11, str(tmp_path / "weights")
        )
        predictions = rows_of(
            model.predict(
                train_df.select("n", "title"),
                ["title"],
                lambda _: F.split("title", " "),
            )
        )

    features = np.array(
        [[1.0, *(word in words for word in vocabulary)] for words in word_lists]
    )
    weights = np.linalg.solve(
        features.T @ features + np.diag([0] + [2] * 26),
        features.T @ [book[-1] for book in books],
    )
    assert [row[-1] for row in sorted(predictions)] == pytest.approx(
        features @ weights, abs=1e-4
    )


def test_predict_counts_word_once_for_title_with_null_and_empty_categories(spark):
    rare_weights_df = spark.sql("SELECT xxhash64('atlas') AS word, 2D AS weight")
    model = word_weights.WordWeights(np.array([0]), np.array([1.0]), rare_weights_df)
    rows = [("atlas", None), ("atlas", ""), ("atlas", "Maps")]
    input_df = spark.createDataFrame(rows, "title string, category string")
    predictions_df = model.predict(
        input_df, ["title", "category"], lambda _: F.array("title")
    )
    assert_rows(predictions_df, [(*row, 3.0) for row in rows])
