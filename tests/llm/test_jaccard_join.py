import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfscan.llm import queries
from shelfscan.llm.components import connected_components
from shelfscan.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    brute_force_components,
    make_documents_df,
    random_words,
    read_sample_texts,
    split_words,
)

COLUMNS = ("n_shingles", "component_id", "n_links")


def brute_force(texts, width, threshold_percent):
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        shingles = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        shingle_counts[doc_id] = len(shingles)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= threshold_percent * (shingle_counts[a] + shingle_counts[b] - n)
    ]
    return {
        doc_id: (shingle_counts[doc_id], *component_info)
        for doc_id, component_info in brute_force_components(texts, edges).items()
    }


def test_sample_matches_brute_force(spark, sample_dir):
    assert collect_by_id(
        queries.similar_documents(spark, sample_dir), *COLUMNS
    ) == brute_force(read_sample_texts(sample_dir), 4, 85)


@pytest.mark.parametrize(
    "width, percent, group_shingles", [(4, 85, 2**17), (5, 80, 2**13), (1, 50, 2**14)]
)
def test_skewed_groups_chains_edge_cases_and_long_texts_match_brute_force(
    spark, as_if_large, width, percent, group_shingles
):
    rng = random.Random(width)
    base_words, chain_words, long_doc_words = (
        random_words(rng, count, 10**6) for count in (50, 400, 50_000)
    )
    word_lists = [
        [word if rng.random() > 0.02 else f"w{rng.randrange(3)}" for word in base_words]
        for _ in range(600)
    ]
    word_lists += [chain_words[start : start + 103] for start in range(0, 290, 8)]
    word_lists += [
        random_words(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(100)
    ]
    word_lists += [
        long_doc_words,
        long_doc_words[2000:],
        long_doc_words[:23],
        long_doc_words[:20],
        long_doc_words[:19],
        ["É", "B"],
        ["é", "b"],
        ["É", "b"],
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    result_df = find_jaccard_components(
        make_documents_df(spark, texts.items()), width, percent / 100, group_shingles
    )
    assert collect_by_id(result_df, *COLUMNS) == brute_force(texts, width, percent)


def test_deduplicates_with_null_and_duplicate_ids_and_column_collisions(spark):
    rows = [
        (2, "A b"),
        (1, "a  B"),
        (1, "a  B"),
        (None, "a b"),
        (3, None),
        (4, None),
        (5, "a b"),
        (5, "z"),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"component_id": F.lit("mine"), "size": F.lit(None).cast("int")}
    )
    actual = collect_by_id(drop_near_duplicates(docs_df), "text", "component_id")
    assert actual == {
        doc_id: (text, "mine")
        for doc_id, text in [(1, "a  B"), (None, "a b"), (3, None), (4, None), (5, "z")]
    }


def test_deduplicates_when_dropped_ids_cannot_be_broadcast(spark, as_if_large):
    rows = [
        *((doc_id, f"text {doc_id % 700}") for doc_id in range(1000)),
        (None, "text 1"),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(["_word", "_bits", "_slice", "a.b"], F.lit("mine"))
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [*range(700), None]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_jaccard_components(make_documents_df(spark, [])).collect() == []


def test_finds_connected_components_across_tasks(spark):
    nodes = random.Random(0).sample(range(10_000), 300)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((node, nodes[151]) for node in nodes[152:]),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "node long, root long"), edges_per_task=60
    )
    expected = {
        node: root
        for node, (root, _) in brute_force_components(nodes, edges).items()
        if root < node
    }
    assert dict(result_df.collect()) == expected
