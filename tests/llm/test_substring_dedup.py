import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfscan.llm import queries
from shelfscan.llm.substring_dedup import ReferenceBlock, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
    read_sample_texts,
    split_words,
)


def expected_remaining_words(texts, width):
    seen_ngrams, expected = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(width)
        }
        expected[doc_id] = (
            len(words),
            len(removed_positions),
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ],
        )
        seen_ngrams.update(ngrams)
    return expected


def test_sample_matches_brute_force(spark, sample_dir):
    expected = {
        doc_id: (
            n_words,
            n_removed,
            sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, (n_words, n_removed, remaining_words) in expected_remaining_words(
            read_sample_texts(sample_dir), 13
        ).items()
    }
    assert (
        collect_by_id(
            queries.repeated_passages(spark, sample_dir),
            "n_words",
            "n_removed",
            "kept_sha256",
        )
        == expected
    )


@pytest.mark.parametrize("width, block_documents", [(13, 500), (13, 3), (3, 500)])
def test_overlapping_skewed_edge_case_and_long_texts_match_brute_force(
    spark, as_if_large, width, block_documents
):
    rng = random.Random(width)
    passage = random_words(rng, 30)
    long_doc_words = random_words(rng, 60_000)
    word_lists = [
        random_words(rng, rng.randrange(70), vocabulary=2) for _ in range(150)
    ]
    word_lists += [
        random_words(rng, 5) + passage[rng.randrange(6) :] + random_words(rng, 5)
        for _ in range(700)
    ]
    word_lists += [
        long_doc_words,
        long_doc_words[100:40_000],
        long_doc_words[:13],
        long_doc_words[:12],
        ["again"] * 20,
    ]
    word_lists += [["tick", "tock"] * n for n in (5, 9, 40, 90)]
    texts = [
        *map(" ".join, word_lists),
        "\n\t".join(passage),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, texts.items()), width, block_documents
    )
    actual = {
        doc_id: (*row[:2], split_words(row[2]))
        for doc_id, row in collect_by_id(
            deduplicated_df, "n_words", "n_removed", "text"
        ).items()
    }
    assert actual == expected_remaining_words(texts, width)


def test_finds_match_across_factor_boundary():
    block = ReferenceBlock(3)
    block.add(b"a b c d")
    block.add(b"c d e")
    assert block.factor(b"a b c d e f") == [(0, 4), (2, 5)]


def test_spans_and_whitespace_with_null_and_duplicate_ids_and_column_collisions(spark):
    rows = [
        (1, "a b c d"),
        (2, "x\ty a  b\nc z\n\nb c d"),
        (2, "a"),
        (None, "a b c d"),
        (3, None),
        (3, None),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"spans": F.lit(0), "keys": F.lit(7), "n_words": F.lit("many")}
    )
    assert collect_by_id(
        remove_repeated_passages(docs_df, 3), "text", "spans", "n_words", "keys"
    ) == {
        1: ("a b c d", [], 4, 7),
        2: ("x\ty z\n\n", [(2, 5), (6, 9)], 9, 7),
        3: (None, [], 0, 7),
        None: ("a b c d", [], 4, 7),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
