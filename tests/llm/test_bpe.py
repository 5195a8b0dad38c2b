import base64
import random
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F

from shelfscan.llm import queries
from shelfscan.llm.bpe import SPLIT_PATTERN, BytePairCodec
from shelfscan.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_sample_texts,
)


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split,
        resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")
        .read_bytes()
        .splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark)


def test_sample_matches_tiktoken(spark, sample_dir, expected_ids):
    def expected_row(text):
        ids = expected_ids(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    actual = collect_by_id(
        queries.byte_pair_round_trip(spark, sample_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {
        doc_id: expected_row(text or "")
        for doc_id, text in read_sample_texts(sample_dir).items()
    }


def test_edge_case_random_and_long_texts_match_tiktoken_and_round_trip(
    spark, codec, expected_ids
):
    rng = random.Random(0)
    alphabet = "".join(sorted(set("".join(EDGE_CASE_TEXTS[1:])))) + "    \n\n''   ​﻿"
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=60)) for _ in range(2000)),
    ]
    texts += [
        "a" * 256,
        "a" * 257,
        " " * 700 + "x",
        "".join(rng.choices("etaoin", k=20_000)),
        generate_prose(0, 50_000),
    ]
    actual = collect_by_id(
        codec.decode(codec.encode(make_documents_df(spark, enumerate(texts)))),
        "ids",
        "decoded",
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id] == (expected_ids(text or ""), (text or "").encode())


def test_decode_handles_unknown_and_null_token_ids(spark, codec):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [5, 10**6]), (4, [None])],
        "doc_id long, ids array<int>",
    )
    assert collect_by_id(codec.decode(encoded_df), "decoded") == {
        1: (b"",),
        2: (b"",),
        3: (None,),
        4: (None,),
    }


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark, codec):
    docs_df = make_documents_df(spark, [(None, "a"), (1, None), (1, None)]).withColumn(
        "ids", F.lit("mine")
    )
    assert codec.round_trip(docs_df).select("doc_id", "decoded").collect() == [
        (None, b"a"),
        (1, b""),
        (1, b""),
    ]
    assert codec.round_trip(make_documents_df(spark, [])).collect() == []
