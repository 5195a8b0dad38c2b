"""Bag-of-words ridge regression with weights stored in a table, for vocabularies too large for one machine.

The solver is preconditioned conjugate gradient. The most common words couple all texts, which makes plain gradient
descent take hundreds of iterations, so the inverse of their co-occurrence matrix is used as a preconditioner. Only
their part of each vector is held on the driver. The other words are hash-partitioned into shards, and all weights are
fitted jointly. In each iteration, a shard sends one array to every text block that uses its words and gets one back.
Words and texts are identified by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.concurrency import run_concurrently
from shelfscan.operators.lookup import Lookup
from shelfscan.operators.word_blocks import (
    WORDS_PER_BLOCK,
    cut,
    iter_rows,
    flat,
    build_text_blocks,
    to_single_row,
    sum_by_index,
    sum_by_text,
    sum_by_word,
)
from shelfscan.sources.scratch import materialize
from shelfscan.sources.tables import save_table

# A higher value uses more memory and needs fewer iterations. It does not change the solution.
COMMON_WORDS = 1024
# The intercept is the weight of a dummy word added to every text, and is not regularized.
_INTERCEPT = 0
# Each vector in a shard has one value per ``word``: ``scale`` is the diagonal preconditioner, ``step`` the search
# direction and ``effect`` the matrix-vector product. For each of the shard's ``blocks``, ``sizes`` holds the number of
# words the block uses and ``places`` their indices.
# The arrays are stored as binary, which Spark copies in bulk, whereas it encodes a list element by element.
_VECTORS = ("scale", "residual", "weight", "step", "effect")
_SHARD_ARRAYS = {
    "word": np.int64,
    "blocks": np.int64,
    "sizes": np.int32,
    "places": np.int32,
}
_SHARD_ARRAYS |= dict.fromkeys(_VECTORS, np.float64)
_SHARD_SCHEMA = "shard bigint, " + ", ".join(f"{name} binary" for name in _SHARD_ARRAYS)


@dataclass(frozen=True)
class WordWeights:
    """A fitted model: ``weights`` for the sorted ``common`` words, and a table of each ``rare`` word's ``weight``."""

    common: np.ndarray
    weights: np.ndarray
    rare: DataFrame

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        penalty: float,
        tolerance: float,
        path: str,
        top_words: Sequence[int] | None = None,
    ) -> "WordWeights":
        """Regress ``label`` on ``words``, minimizing the squared errors plus ``penalty`` times the squared weights.

        Training stops when an iteration reduces the loss by at most ``tolerance`` times the initial loss. The table of
        rare word weights is saved at ``path``. Pass a precomputed :func:`most_common_words` result as ``top_words``.
        """
        stats = texts.agg(
            F.avg("label"),
            F.var_pop("label") * F.count("*"),
            F.sum(F.array_size("words")),
        )
        mean, initial_loss, n_tokens = stats.first()
        n_shards = max(
            texts.sparkSession.sparkContext.defaultParallelism,
            n_tokens // WORDS_PER_BLOCK + 1,
        )
        top_words = (
            most_common_words(texts, COMMON_WORDS) if top_words is None else top_words
        )
        common = np.unique([_INTERCEPT, *top_words][:COMMON_WORDS])

        errors = F.zeroifnull(F.col("label") - mean).alias("residual")
        blocks = materialize(
            build_text_blocks(
                texts.select(_hash_words(F.col("words")).alias("words"), errors), common
            )
        )
        (cooccurrence, residual), rare = run_concurrently(
            lambda: _aggregate_common_words(blocks, len(common)),
            lambda: materialize(_init_shards(blocks, len(common), n_shards, penalty)),
        )
        penalties = np.where(common == _INTERCEPT, 0.0, penalty)
        preconditioner = np.linalg.inv(cooccurrence + np.diag(penalties))

        with _matvec_operator(blocks, n_shards, penalty) as matvec:
            weights, direction, alpha, beta = (
                np.zeros(len(common)),
                preconditioner @ residual,
                0.0,
                0.0,
            )
            while True:
                # A full step along the search direction would reduce the residual by the matrix-vector product.
                rare = materialize(matvec(direction, rare, alpha, beta))
                product, rare_rho, rare_curvature, cross_term, quad_term = _summarize(
                    rare
                )
                product += penalties * direction
                rho = rare_rho + residual @ preconditioner @ residual
                alpha = (
                    float(rho / (rare_curvature + direction @ product))
                    if rho > 0
                    else 0.0
                )
                weights, residual = (
                    weights + alpha * direction,
                    residual - alpha * product,
                )
                if not alpha * rho > tolerance * initial_loss:
                    weights[common == _INTERCEPT] += mean
                    return cls(
                        common, weights, save_table(_final_weights(rare, alpha), path)
                    )
                next_rho = (
                    rare_rho
                    - 2 * alpha * cross_term
                    + alpha**2 * quad_term
                    + residual @ preconditioner @ residual
                )
                beta = float(next_rho / rho)
                direction = preconditioner @ residual + beta * direction

    def predict(
        self, df: DataFrame, text: Sequence[str], words: Callable[[DataFrame], Column]
    ) -> DataFrame:
        """Add a ``prediction`` column from the ``words`` of the ``text`` columns. Each distinct text is scored once."""
        text_key = F.xxhash64(*(F.coalesce(name, F.lit("")) for name in text))
        common_weights = self.weights
        texts = df.groupBy(*text).agg(F.count("*").alias("_n"))
        texts = texts.select(
            text_key.alias("_text"), "_n", _hash_words(words(texts)).alias("words")
        )
        blocks = materialize(build_text_blocks(texts, self.common))

        def score_block(block: pa.Table, known_words: pa.Table) -> pa.Table:
            rare_weights = np.zeros(block["n_rare"][0].as_py())
            rare_weights[known_words["place"].to_numpy()] = known_words[
                "weight"
            ].to_numpy()
            predictions = sum_by_text(
                block, np.concatenate([common_weights, rare_weights])
            )
            return pa.table(
                {
                    "_text": flat(block["_text"]),
                    "_n": flat(block["_n"]),
                    "prediction": predictions,
                }
            )

        block_words = blocks.select(
            F.col("block").alias("asker"), F.posexplode("rare").alias("place", "word")
        )
        weights_by_block = (
            block_words.join(self.rare.hint("merge"), "word")
            .drop("word")
            .groupBy("asker")
        )
        cogrouped = (
            blocks.withColumn("n_rare", F.size("rare"))
            .drop("rare")
            .groupBy("block")
            .cogroup(weights_by_block)
        )
        # Null and empty texts hash to the same key, so aggregate to keep the join key unique.
        scores_by_key = cogrouped.applyInArrow(
            score_block, "_text bigint, _n bigint, prediction double"
        ).groupBy("_text")
        scores = scores_by_key.agg(
            F.sum("_n").alias("_n"), F.max("prediction").alias("prediction")
        )
        keyed_df = df.withColumn("_text", text_key)
        return (
            Lookup(scores, ["_text"], weight="_n")
            .join_to(keyed_df, df.columns, "left")
            .drop("_text", "_n")
        )


def most_common_words(texts: DataFrame, limit: int) -> list[int]:
    """Return the hashes of up to ``limit`` words, in descending order of document frequency."""
    occurrences = texts.select(F.explode(F.array_distinct("words")).alias("word"))
    counts = occurrences.groupBy(F.xxhash64("word").alias("word")).count()
    return [
        word
        for word, _ in counts.orderBy(F.desc("count"), "word").limit(limit).collect()
    ]


def _hash_words(words: Column) -> Column:
    return F.array_union(
        F.array(F.lit(_INTERCEPT).cast("bigint")),
        F.transform(words, lambda word: F.xxhash64(word)),
    )


def _assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map hashes to shards by equal-width ranges, so that sorted words are also sorted by shard."""
    return ((hashes >> 32) + 2**31) * n_shards >> 32


def _aggregate_common_words(
    blocks: DataFrame, n_common: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the co-occurrence matrix of the common words, and each word's sum of ``residual`` over its texts."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((n_common + 1) * n_common)
        for block in iter_rows(batches):
            cells[-n_common:] += sum_by_word(block, flat(block["residual"]), n_common)[
                :n_common
            ]
            sizes = flat(block["sizes"])
            indices = flat(block["places"])
            text_ids = np.append(
                np.repeat(np.arange(len(sizes)), sizes)[indices < n_common], -1
            )
            indices = indices[indices < n_common].astype(np.int64)
            positions, offset = np.arange(len(indices)), 0
            while len(positions):
                left = indices[positions]
                right = indices[positions + offset]
                np.add.at(
                    cells,
                    np.minimum(left, right) * n_common + np.maximum(left, right),
                    1.0,
                )
                offset += 1
                positions = positions[
                    text_ids[positions] == text_ids[positions + offset]
                ]
        yield pa.record_batch(
            {"cell": np.flatnonzero(cells), "total": cells[cells != 0]}
        )

    partials = blocks.select("sizes", "places", "residual").mapInArrow(
        aggregate_partition, "cell bigint, total double"
    )
    totals = partials.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    matrix = np.zeros((n_common + 1, n_common))
    matrix.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return np.maximum(matrix[:-1], matrix[:-1].T), matrix[-1]


def _init_shards(
    blocks: DataFrame, n_common: int, n_shards: int, penalty: float
) -> DataFrame:
    """Build the initial solver state for the rare words, with one row per shard."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            words = flat(block["rare"])
            shards, sizes = np.unique(
                _assign_shards(words, n_shards), return_counts=True
            )
            counts = np.bincount(flat(block["places"]))[n_common:]
            residual = sum_by_word(
                block, flat(block["residual"]), n_common + len(words)
            )[n_common:]
            arrays = {
                "word": cut(words, sizes),
                "n": cut(counts, sizes),
                "residual": cut(residual, sizes),
            }
            yield pa.record_batch(
                {
                    "shard": shards,
                    "block": block["block"].to_numpy().repeat(len(shards)),
                }
                | arrays
            )

    def gather(key: tuple[pa.Scalar], partials: pa.Table) -> pa.Table:
        partials = partials.sort_by("block")
        words, indices = np.unique(flat(partials["word"]), return_inverse=True)
        counts, residual = (
            sum_by_index(indices, flat(partials[name]), len(words))
            for name in ("n", "residual")
        )
        sizes = pc.list_value_length(partials["word"]).to_numpy()
        shard = {
            "word": words,
            "blocks": partials["block"].to_numpy(),
            "sizes": sizes,
            "places": indices,
        }
        shard |= dict.fromkeys(_VECTORS, np.zeros(len(words))) | {
            "scale": counts + penalty,
            "residual": residual,
        }
        return pa.table(_serialize_shard(key, shard))

    schema = "shard bigint, block bigint, word array<bigint>, n array<bigint>, residual array<double>"
    return (
        blocks.mapInArrow(scatter, schema)
        .repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(gather, _SHARD_SCHEMA)
    )


def _serialize_shard(
    key: tuple[pa.Scalar], shard: dict[str, np.ndarray]
) -> dict[str, list]:
    arrays = {
        name: [shard[name].astype(dtype, copy=False).tobytes()]
        for name, dtype in _SHARD_ARRAYS.items()
    }
    return {"shard": [key[0].as_py()]} | arrays


def _advance_shard(
    row: pa.Table | pa.RecordBatch, alpha: float, beta: float
) -> dict[str, np.ndarray]:
    """Deserialize a shard, apply its pending update with step size ``alpha`` and compute its next search direction."""
    shard = {
        name: np.frombuffer(b"".join(row[name].to_pylist()), dtype)
        for name, dtype in _SHARD_ARRAYS.items()
    }
    weight = shard["weight"] + alpha * shard["step"]
    residual = shard["residual"] - alpha * shard["effect"]
    direction = residual / shard["scale"] + beta * shard["step"]
    return shard | {"residual": residual, "weight": weight, "step": direction}


def _final_weights(rare: DataFrame, alpha: float) -> DataFrame:
    """Apply the final update with step size ``alpha`` and return one row per rare word."""

    def unpack_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            shard = _advance_shard(row, alpha, 0.0)
            yield pa.record_batch({"word": shard["word"], "weight": shard["weight"]})

    return rare.mapInArrow(unpack_weights, "word bigint, weight double")


@contextmanager
def _matvec_operator(
    blocks: DataFrame, n_shards: int, penalty: float
) -> Iterator[Callable[[np.ndarray, DataFrame, float, float], DataFrame]]:
    """Yield a function that advances the shards and computes the matrix-vector product for the next search direction.

    The texts do not change between iterations, so they are shuffled once and persisted.
    """
    texts = (
        blocks.select("block", "sizes", "places")
        .repartition(n_shards, "block")
        .sortWithinPartitions("block")
    )
    texts.persist()

    def matvec(
        direction: np.ndarray, rare: DataFrame, alpha: float, beta: float
    ) -> DataFrame:
        def scatter_directions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                shard = _advance_shard(row, alpha, beta)
                rare_directions = cut(shard["step"][shard["places"]], shard["sizes"])
                shard_ids = row["shard"].to_numpy().repeat(len(rare_directions))
                yield pa.record_batch(
                    {
                        "shard": shard_ids,
                        "block": shard["blocks"],
                        "rare": rare_directions,
                    }
                )

        def multiply_block(block: pa.Table, rare_directions: pa.Table) -> pa.Table:
            rare_directions = rare_directions.sort_by("shard")
            block_id = block["block"].to_numpy()
            vector = np.concatenate([direction, flat(rare_directions["rare"])])
            common_part, rare_part = np.split(
                sum_by_word(block, sum_by_text(block, vector), len(vector)),
                [len(direction)],
            )
            # An extra row sends the common words' part of the product to an arbitrary shard for partial aggregation.
            shard_ids = np.append(
                rare_directions["shard"].to_numpy(), _assign_shards(block_id, n_shards)
            )
            sizes = pc.list_value_length(rare_directions["rare"]).to_numpy()
            arrays = {
                "rare": cut(rare_part, [*sizes, 0]),
                "common": cut(common_part, [0] * len(sizes) + [len(direction)]),
            }
            return pa.table(
                {"shard": shard_ids, "block": block_id.repeat(len(shard_ids))} | arrays
            )

        def gather_products(
            key: tuple[pa.Scalar], row: pa.Table, partials: pa.Table
        ) -> pa.Table:
            shard = _advance_shard(row, alpha, beta)
            partials = partials.sort_by("block")
            residual = shard["residual"]
            scale = shard["scale"]
            product = (
                sum_by_index(shard["places"], flat(partials["rare"]), len(scale))
                + penalty * shard["step"]
            )
            terms = (
                residual**2 / scale,
                shard["step"] * product,
                residual * product / scale,
                product**2 / scale,
            )
            sums = np.append(
                flat(partials["common"]).reshape(-1, len(direction)).sum(axis=0),
                np.sum(terms, axis=1),
            )
            return pa.table(
                _serialize_shard(key, shard | {"effect": product})
                | to_single_row({"sums": sums})
            )

        schema = "shard bigint, block bigint, rare array<double>"
        scattered = (
            rare.mapInArrow(scatter_directions, schema)
            .repartition(n_shards, "block")
            .groupBy("block")
        )
        products = (
            texts.groupBy("block")
            .cogroup(scattered)
            .applyInArrow(multiply_block, f"{schema}, common array<double>")
        )
        shards, products_by_shard = (
            df.repartition(n_shards, "shard").groupBy("shard")
            for df in (rare, products)
        )
        return shards.cogroup(products_by_shard).applyInArrow(
            gather_products, f"{_SHARD_SCHEMA}, sums array<double>"
        )

    try:
        yield matvec
    finally:
        texts.unpersist()


def _summarize(words: DataFrame) -> tuple[np.ndarray, float, float, float, float]:
    """Return the common words' matrix-vector product, and the rare words' part of the solver's four inner products."""
    totals = (
        words.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect()
    )
    sums = np.array([total for _, total in sorted(totals)])
    return sums[:-4], *sums[-4:]
