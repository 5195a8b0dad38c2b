"""Predict categories from stored titles, so scraped rows with a missing category need not be dropped.

The model is a naive Bayes classifier over title words. It is stored as a table with one row of weights per word and
applied with a join, so both the vocabulary and the category set can scale with the catalogue. Frequent words have a
weight for nearly every category, so titles are scored in blocks, and each word's weights are joined once per block.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.text import has_text, fix_mojibake, words
from shelfscan.operators.lookup import Lookup
from shelfscan.sources.catalogue import Catalogue
from shelfscan.sources.scratch import materialize

# Smoothing strength: the number of pseudo-titles added to each word's counts, split by overall category share.
PRIOR_TITLES = 10.0
# Approximate bytes of title text per block, and approximate number of weights summed per batch within a block.
BLOCK_BYTES = 2**21
WEIGHTS_AT_ONCE = 2**18


def predict_categories(catalogue: Catalogue, df: DataFrame) -> DataFrame:
    """Predict the most likely stored category for each distinct title.

    Titles with no known words get the most frequent category. Without training data, the prediction is null.
    """
    books = catalogue.books.filter(has_text("title"))
    classes = Lookup(_classes(books, catalogue.categories), ["category_id"])
    # Among categories that match none of a title's words, only the most frequent can score highest.
    majority_class = (
        classes.table.orderBy(F.desc("share"), F.desc("category_id"))
        .select("category_id", "prior")
        .first()
    )
    titles = df.filter(has_text("title")).select("title").distinct()
    if majority_class is None:
        predictions = titles.withColumn("category_id", F.lit(None).cast("bigint"))
    else:
        predictions = _score_in_blocks(
            materialize(titles), _compute_word_weights(books, classes), *majority_class
        )
    return classes.join_to(predictions, ["title"], "left").select(
        "title", "category_id", "category_name"
    )


def _classes(books: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each named, non-empty category with its ``share`` of their books and the log share as ``prior``."""
    counts = (
        books.groupBy("category_id")
        .count()
        .join(categories.filter("category_name IS NOT NULL"), "category_id")
    )
    share = F.col("count") / counts.agg(F.sum("count")).scalar()
    return counts.select(
        "category_id",
        "category_name",
        share.alias("share"),
        _fixed_point_log(share).alias("prior"),
    )


def _compute_word_weights(books: DataFrame, classes: Lookup) -> DataFrame:
    """Compute each word's log-odds gain for the categories that contain it, relative to those that do not."""
    counts = (
        books.select("category_id", F.explode(_title_words()).alias("word"))
        .groupBy("word", "category_id")
        .count()
    )
    weight = _fixed_point_log(
        1 + F.col("count") / (PRIOR_TITLES * F.col("share"))
    ).alias("weight")
    weights = F.map_from_entries(
        F.collect_list(F.struct("category_id", F.struct("prior", weight)))
    )
    return (
        classes.join_to(counts, ["word"]).groupBy("word").agg(weights.alias("weights"))
    )


def _score_in_blocks(
    titles: DataFrame, word_weights: DataFrame, majority_id: int, majority_prior: int
) -> DataFrame:
    """Return each title with its highest-scoring ``category_id``. Each word is joined at most once per block."""
    n_bytes = titles.agg(F.zeroifnull(F.sum(F.octet_length("title")))).first()[0]
    n_blocks = max(
        titles.sparkSession.sparkContext.defaultParallelism, n_bytes // BLOCK_BYTES + 1
    )

    def select_with_block_id(*columns: Column | str) -> DataFrame:
        return titles.select(
            F.pmod(F.xxhash64("title"), n_blocks).alias("block"), *columns
        )

    def score_block(block: pa.Table, block_weights: pa.Table) -> pa.Table:
        best_ids = _select_best_categories(
            block["words"].combine_chunks(), block_weights, majority_id, majority_prior
        )
        return pa.table({"title": block["title"], "category_id": best_ids})

    block_words = select_with_block_id(
        F.explode(_title_words()).alias("word")
    ).distinct()
    weights = block_words.join(word_weights.hint("merge"), "word").repartition(
        n_blocks, "block"
    )
    blocks = (
        select_with_block_id("title")
        .repartition(n_blocks, "block")
        .withColumn("words", _title_words())
    )
    cogrouped = blocks.groupBy("block").cogroup(weights.groupBy("block"))
    return cogrouped.applyInArrow(score_block, "title string, category_id bigint")


def _select_best_categories(
    titles: pa.ListArray, word_weights: pa.Table, majority_id: int, majority_prior: int
) -> np.ndarray:
    """Return the category maximizing prior plus weights for each tokenized title, breaking ties by highest id."""
    best_ids = np.full(len(titles), majority_id, np.int64)
    if word_weights.num_rows == 0:
        return best_ids
    weight_maps = word_weights["weights"].combine_chunks()
    offsets = weight_maps.offsets.to_numpy().astype(np.int64)
    weights = weight_maps.items.field("weight").to_numpy()
    ids, category_idx = np.unique(
        np.append(weight_maps.keys.to_numpy(), majority_id), return_inverse=True
    )
    priors = np.zeros(len(ids))
    priors[category_idx] = np.append(
        weight_maps.items.field("prior").to_numpy(), majority_prior
    )

    word_idx = (
        pc.index_in(titles.flatten(), word_weights["word"]).fill_null(-1).to_numpy()
    )
    title_idx = np.repeat(np.arange(len(titles)), titles.value_lengths().to_numpy())[
        word_idx >= 0
    ]
    starts = offsets[word_idx[word_idx >= 0]]
    sizes = np.diff(offsets)[word_idx[word_idx >= 0]]
    batch_ids = (
        np.cumsum(np.bincount(title_idx, sizes, len(titles)) + len(ids))
        // WEIGHTS_AT_ONCE
    )
    for batch in np.split(
        np.arange(len(titles)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        word_slice = slice(*np.searchsorted(title_idx, [batch[0], batch[-1] + 1]))
        counts = sizes[word_slice]
        entry_idx = np.repeat(
            starts[word_slice] - np.cumsum(counts) + counts, counts
        ) + np.arange(counts.sum())
        flat_idx = (
            np.repeat((title_idx[word_slice] - batch[0]) * len(ids), counts)
            + category_idx[entry_idx]
        )
        sums = np.bincount(flat_idx, weights[entry_idx], len(batch) * len(ids)).reshape(
            len(batch), len(ids)
        )
        scores = np.where((sums > 0) | (ids == majority_id), sums + priors, -np.inf)
        best_ids[batch] = ids[::-1][scores[:, ::-1].argmax(axis=1)]
    return best_ids


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log scaled by 1e6 as an integer, so sums do not depend on the order of addition."""
    return F.rint(F.ln(value) * 1e6).cast("bigint")


def _title_words() -> Column:
    return F.array_distinct(words(F.lower(fix_mojibake(F.col("title")))))
