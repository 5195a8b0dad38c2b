import random
from collections import Counter, defaultdict
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfscan.llm import queries, tokenizing
from shelfscan.llm.ordered_packing import find_optimal_splits, pack_in_order
from shelfscan.llm.token_matrices import (
    to_matrices,
    best_fit_decreasing,
    pack_best_fit,
    write_matrices,
)
from shelfscan.llm.tokenizing import ByteLevelTokenizer, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_sample_texts,
)


@pytest.fixture(scope="module")
def expected_ids():
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path("byte_bpe_50k.json"))
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def tokenizer(spark):
    return ByteLevelTokenizer(spark)


def read_documents(path):
    """Read stored matrices and return each document's ordered token segments and the fraction of non-padding cells."""
    segments = defaultdict(list)
    cell_counts = Counter()
    for batch in filter(len, ds.dataset(path).to_batches()):
        matrices = to_matrices(batch)
        ids, positions = (
            matrices.input_ids[matrices.is_token],
            matrices.position_ids[matrices.is_token],
        )
        doc_offsets = zip(
            batch["doc_ids"].flatten().to_pylist(),
            batch["doc_starts"].flatten().to_pylist(),
        )
        for (doc_id, doc_start), (start, end) in zip(
            doc_offsets, pairwise(matrices.cu_seqlens), strict=True
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            segments[doc_id].append((doc_start, ids[start:end].tolist()))
        cell_counts.update(filled=len(ids), all=matrices.input_ids.size)
    return {
        key: [ids for _, ids in sorted(doc_segments)]
        for key, doc_segments in segments.items()
    }, cell_counts["filled"] / cell_counts["all"]


def test_chunked_encoding_matches_full_text_encoding_with_cache_eviction(
    tokenizer, expected_ids, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 20_000)
    rng = random.Random(0)
    encode = tokenizer.starter()()
    alphabet = "".join(sorted(set("".join(EDGE_CASE_TEXTS[1:])))) + "    \n\n''   "
    for _ in range(5):
        texts = [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(alphabet, k=50)) for _ in range(1000)),
        ]
        ids, offsets = encode(pa.array(texts))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
            map(expected_ids, texts)
        )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(spark, "word_bpe_49k.json")


def test_packed_sample_contains_every_token_once_in_order(
    spark, sample_dir, expected_ids
):
    ids_by_doc = {
        doc_id: [*expected_ids(text), 0]
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    rows = queries.packed_pieces(spark, sample_dir).collect()
    rows.sort(key=lambda row: (row.sequence_id, row.offset))
    sequence_lengths = Counter()
    doc_offsets = Counter()
    for row in rows:
        assert (row.offset, row.start) == (
            sequence_lengths[row.sequence_id],
            doc_offsets[row.doc_id],
        )
        assert row.doc_tokens == len(ids_by_doc[row.doc_id])
        assert row.ids_crc32 == crc32(
            np.array(
                ids_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
            ).tobytes()
        )
        sequence_lengths[row.sequence_id] += row.length
        doc_offsets[row.doc_id] += row.length
    assert list(doc_offsets.items()) == [
        (doc_id, len(ids_by_doc[doc_id])) for doc_id in sorted(ids_by_doc)
    ]
    assert max(
        sequence_lengths.values()
    ) <= 1024 and sequence_lengths.total() >= 0.97 * 1024 * len(sequence_lengths)


@pytest.mark.parametrize("seed", range(20))
def test_split_cost_matches_exhaustive_search(seed):
    rng = random.Random(seed)
    positions = np.cumsum([0, *(rng.randint(1, 20) for _ in range(80))]).tolist()
    penalties = {position: rng.choice((0, 3, 15)) for position in positions}
    min_cost = {0: 0}
    for position in positions[1:]:
        min_cost[position] = penalties[position] + min(
            cost + 50 - (position - prev)
            for prev, cost in min_cost.items()
            if position - prev <= 50
        )
    splits = find_optimal_splits(positions, list(penalties.values()), 50)
    assert (splits[0], splits[-1]) == (0, positions[-1]) and max(np.diff(splits)) <= 50
    assert (
        sum(50 - (end - start) + penalties[end] for start, end in pairwise(splits))
        == min_cost[positions[-1]]
    )


def test_splits_prefer_sentence_boundaries(spark, tokenizer, expected_ids):
    text = "The cat sat on the mat. " * 19 + "The end."
    rows = pack_in_order(
        make_documents_df(spark, [(1, text)]), tokenizer, window=32
    ).collect()
    assert {np.frombuffer(row.ids, "<u4")[-1] for row in rows} == {
        expected_ids(".")[0],
        0,
    }


def test_packs_edge_case_long_null_and_duplicate_rows_in_order(
    spark, tokenizer, expected_ids
):
    rows = [
        (None, "no id"),
        (-1, "a"),
        (-1, "b"),
        (-1, "b"),
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 5000)]),
    ]
    docs_df = make_documents_df(spark, rows[::-1]).withColumn("offset", F.lit("mine"))
    packed_rows = sorted(
        pack_in_order(docs_df, tokenizer, window=20).collect(),
        key=lambda row: (row.sequence_id, row.offset),
    )
    token_stream = np.frombuffer(
        b"".join(row.ids for row in packed_rows), "<u4"
    ).tolist()
    assert token_stream == [
        token for _, text in rows for token in [*expected_ids(text), 0]
    ]
    assert max(row.offset + row.length for row in packed_rows) <= 20


@pytest.mark.parametrize("width", [1, 7, 16, 100])
def test_segment_tree_best_fit_matches_linear_scan(width):
    sizes = np.random.default_rng(width).integers(1, width + 1, 400)
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + size <= width), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + size)
    assert sorted(np.bincount(best_fit_decreasing(sizes, width), sizes)) == sorted(
        bin_loads
    )


def test_matrices_round_trip_sample_documents(
    spark, sample_dir, expected_ids, tmp_path
):
    summary_df = queries.token_matrices(spark, sample_dir, str(tmp_path))
    segments, fill_ratio = read_documents(tmp_path / "sequences.parquet")
    ids_by_doc = {
        doc_id: [*expected_ids(text), 50256]
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    assert segments == {
        doc_id: [tokens[start : start + 2048] for start in range(0, len(tokens), 2048)]
        for doc_id, tokens in ids_by_doc.items()
    }
    assert summary_df.agg(F.sum("n_tokens")).first()[0] == sum(
        map(len, ids_by_doc.values())
    )
    assert fill_ratio > 0.9


def test_matrices_round_trip_edge_case_rows_with_token_ids_above_uint16(
    spark, tokenizer, expected_ids, tmp_path
):
    rows = [
        (None, "no id"),
        (-1, "b"),
        (-1, "b"),
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 2000)]),
    ]
    docs_df = make_documents_df(spark, rows).withColumn("width", F.lit("mine"))
    write_matrices(
        pack_best_fit(docs_df, tokenizer, width=24, end_id=70_000),
        str(tmp_path / "out"),
    )
    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id] += [*expected_ids(text), 70_000]
    segments, _ = read_documents(tmp_path / "out")
    assert {
        key: [token for ids in doc_segments for token in ids]
        for key, doc_segments in segments.items()
    } == expected


@pytest.mark.parametrize("pack", [pack_in_order, pack_best_fit])
def test_empty_input_returns_no_rows(spark, tokenizer, pack):
    assert pack(make_documents_df(spark, []), tokenizer).collect() == []
