import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscan.llm import embedding_dedup, queries
from shelfscan.llm.embedding_dedup import find_embedding_components
from tests.llm.corpus import collect_by_id, brute_force_components, read_sample_rows


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<float>"
    ).coalesce(2)


def brute_force(vectors):
    ids, unit_vectors = list(vectors), np.array(
        list(vectors.values()), np.float32
    ).astype(np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    return brute_force_components(
        ids,
        [
            (ids[a], ids[b])
            for a, b in zip(
                *np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1))
            )
        ],
    )


def test_sample_matches_brute_force(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(sample_dir, "embeddings")
    }
    assert collect_by_id(
        queries.similar_embeddings(spark, sample_dir), "component_id", "n_links"
    ) == brute_force(vectors)


@pytest.mark.parametrize("size, block_vectors", [(5, 40), (6, 700), (1100, 400)])
def test_clustered_and_duplicate_vectors_match_brute_force(
    spark, as_if_large, size, block_vectors
):
    rng = np.random.default_rng(size)
    random_vectors = rng.normal(size=(800, size))
    clustered_vectors = random_vectors[rng.integers(3, size=400)] + 0.23 * rng.normal(
        size=(400, size)
    )
    embeddings = np.vstack(
        [
            random_vectors,
            3 * clustered_vectors,
            np.repeat(random_vectors[:1], 300, axis=0),
        ]
    )
    vectors = dict(zip(rng.permutation(len(embeddings)).tolist(), embeddings.tolist()))
    result_df = find_embedding_components(
        table(spark, vectors.items()), block_values=size * block_vectors
    )
    assert collect_by_id(result_df, "component_id", "n_links") == brute_force(vectors)


def test_cosine_similarity_near_threshold_uses_double_precision(spark):
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(64, 64)))[0]
    rows = []
    for i in range(0, 32, 2):
        cosine = 0.95 + (1e-11 if i % 4 else -1e-11)
        rotated = cosine * basis[i] + math.sqrt(1 - cosine**2) * basis[i + 1]
        rows += [(i, basis[i].tolist()), (i + 1, rotated.tolist())]
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    actual = collect_by_id(
        find_embedding_components(vectors_df, block_values=64), "n_links"
    )
    assert actual == {vec_id: (int(vec_id % 4 >= 2),) for vec_id in range(32)}


def test_prunes_distant_block_pairs(spark):
    bounding_boxes_df = spark.range(40).selectExpr(
        "id AS block", "array(0.8D * id) AS low", "array(0.8D * id + 0.1) AS high"
    )
    pairs = embedding_dedup._find_candidate_block_pairs(
        bounding_boxes_df, 40, 1
    ).collect()
    assert sorted(pairs) == [(a, b) for a in range(40) for b in (a, a + 1) if b < 40]


def test_handles_invalid_vectors_null_and_duplicate_ids_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 10),
        (1, [1.0, 0.0]),
        (2, [1e30, 1e28]),
        (2, [-1.0, 0.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    vectors_df = table(spark, [*rows, (None, [1.0, 0.0])]).withColumn(
        "fingerprint", F.lit(1)
    )
    singletons = {vec_id: (0, vec_id, True) for vec_id in [3, None, *range(10, 22)]}
    actual = collect_by_id(
        find_embedding_components(vectors_df), "n_links", "component_id", "kept"
    )
    assert actual == singletons | {1: (1, 1, True), 2: (1, 1, False)}


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_components(table(spark, [])).collect() == []
