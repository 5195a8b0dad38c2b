"""Estimate prices and ratings from the stored catalogue, to impute missing values better than a single median."""

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.text import fix_mojibake, words
from shelfscan.operators.lookup import Lookup
from shelfscan.operators.word_weights import WordWeights, most_common_words
from shelfscan.settings import DEFAULT_RULES, CleaningRules
from shelfscan.sources.catalogue import Catalogue
from shelfscan.sources.scratch import materialize, create_scratch_folder, scratch_scope

# Hashed features per vocabulary word, which keeps hash collisions rare at any vocabulary size.
WEIGHTS_PER_WORD = 32
# MLlib holds dozens of copies of its weights in one process. Larger vocabularies use a table-backed model instead.
MAX_HASHED_WEIGHTS = 2**18
# L2 regularization: shrinks each weight as if its word appeared in this many extra books with an average label.
PRIOR_BOOKS = 2.0
# Relative convergence tolerance for the loss or its gradient. Training has no iteration limit.
TOLERANCE = 1e-6
_NO_LIMIT = 2**31 - 1


@dataclass(frozen=True)
class TextRegression:
    """Ridge regression on ``title`` and ``category`` words, with predictions clipped to the training label range."""

    model: LinearRegressionModel | WordWeights | None
    low: float
    high: float

    @classmethod
    def fit(cls, books: DataFrame, label: Column, default: float) -> "TextRegression":
        """Fit the model. It predicts the label itself if that is constant, or ``default`` if ``books`` is empty."""
        folder = create_scratch_folder(books.sparkSession)
        with scratch_scope(books.sparkSession):
            training = materialize(
                books.select(
                    _build_feature_tokens(books).alias("words"),
                    label.cast("double").alias("label"),
                )
            )
            label_stats = training.agg(
                F.count("*"), F.min("label"), F.max("label"), F.stddev("label")
            )
            count, low, high, stddev = label_stats.first()
            if count == 0:
                return cls(None, default, default)
            if low == high:
                return cls(None, low, high)
            # Either the full vocabulary, or enough of it to show that it is too large for feature hashing.
            top_words = most_common_words(
                training, MAX_HASHED_WEIGHTS // WEIGHTS_PER_WORD
            )
            n_features = 2 ** (WEIGHTS_PER_WORD * len(top_words)).bit_length()
            if n_features > MAX_HASHED_WEIGHTS:
                # Divide the penalty by the label's standard deviation, as MLlib does, to minimize the same loss.
                penalty = PRIOR_BOOKS / stddev
                return cls(
                    WordWeights.fit(
                        training, penalty, TOLERANCE, f"{folder}/weights", top_words
                    ),
                    low,
                    high,
                )
            featurized = _build_hashing_tf(n_features).transform(training)
            ridge = LinearRegression(
                solver="l-bfgs",
                regParam=PRIOR_BOOKS / count,
                standardization=False,
                tol=TOLERANCE,
                maxIter=_NO_LIMIT,
            )
            return cls(ridge.fit(featurized), low, high)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the predicted label as ``estimate``. Only the table-backed model requires a shuffle."""
        if self.model is None:
            return rows.withColumn("estimate", F.lit(self.low))
        clipped = F.greatest(
            F.lit(self.low), F.least(F.lit(self.high), F.col("prediction"))
        )
        if isinstance(self.model, WordWeights):
            predictions = self.model.predict(
                rows, ["title", "category"], _build_feature_tokens
            )
            return predictions.select(*rows.columns, clipped.alias("estimate"))
        featurized = _build_hashing_tf(self.model.numFeatures).transform(
            rows.withColumn("words", _build_feature_tokens(rows))
        )
        return self.model.transform(featurized).select(
            *rows.columns, clipped.alias("estimate")
        )


def estimate_prices(catalogue: Catalogue, rows: DataFrame) -> DataFrame:
    """Add a positive price ``estimate`` based only on title and category, defaulting to 1 without training data.

    Words such as "collectible" have a multiplicative effect on price, so the model is fitted to log prices.
    """
    price = F.col("price_gbp")
    priced = _with_category(catalogue).filter((price > 0) & (price < float("inf")))
    return (
        TextRegression.fit(priced, F.ln(price), 0.0)
        .predict(rows)
        .withColumn("estimate", F.exp("estimate"))
    )


def estimate_ratings(
    catalogue: Catalogue, rows: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add an integer rating ``estimate`` based only on title and category."""
    rated = _with_category(catalogue).filter(
        F.col("rating").between(1, len(rules.rating_words))
    )
    regression = TextRegression.fit(rated, F.col("rating"), float(rules.default_rating))
    return regression.predict(rows).withColumn(
        "estimate", F.rint("estimate").cast("int")
    )


def _with_category(catalogue: Catalogue) -> DataFrame:
    category_lookup = Lookup(
        catalogue.categories.selectExpr("category_id", "category_name AS category"),
        ["category_id"],
    )
    return category_lookup.join_to(catalogue.books, ["book_id"], "left")


def _build_feature_tokens(rows: DataFrame) -> Column:
    """Tokenize the title in lower case and the category in upper case, so their words get separate weights."""
    return words(
        F.concat_ws(
            " ",
            F.lower(fix_mojibake(rows["title"])),
            F.upper(fix_mojibake(rows["category"])),
        )
    )


def _build_hashing_tf(n_features: int) -> HashingTF:
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=n_features, binary=True
    )
