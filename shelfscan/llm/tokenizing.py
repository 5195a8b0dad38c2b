"""Batch tokenization with a per-worker cache that avoids re-encoding repeated words."""

import json
import os
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfscan.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    to_binary_array,
    to_list_array,
)
from shelfscan.llm.words import is_space

_REMEMBERED_BYTES = 2**25

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def resolve_vocabulary_path(name: str) -> Path:
    """Resolve a vocabulary file path against TOKENIZER_DIR, unless it is already absolute."""
    return (
        Path(name) if os.path.isabs(name) else Path(os.environ["TOKENIZER_DIR"], name)
    )


class ChunkEncoder:
    """Encodes texts in chunks (a word plus its leading whitespace), using a size-bounded cache.

    Byte-level BPE never merges a word with trailing whitespace, so the result matches encoding the whole text.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], pa.ListArray]):
        self.encode_chunks = encode_chunks
        self.chunks = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts have no tokens."""
        data, bounds = from_binary_array(texts)
        chunk_offsets = _find_chunk_offsets(data, bounds)
        dict_encoded = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy().astype(np.int64)[
                np.searchsorted(chunk_offsets, bounds)
            ],
        )

    def _look_up(self, unique_chunks: pa.Array) -> pa.ListArray:
        while self.chunks.nbytes + self.ids.nbytes > _REMEMBERED_BYTES:
            self.chunks, self.ids = (
                self.chunks[: len(self.ids) // 2],
                self.ids[: len(self.ids) // 2],
            )
        input_indices = (
            pc.index_in(self.chunks, value_set=unique_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(cache_misses := unique_chunks.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self.chunks) + np.arange(
                len(cache_misses)
            )
            encoded = self.encode_chunks(
                cache_misses.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            self.chunks, self.ids = pa.concat_arrays(
                [self.chunks, cache_misses]
            ), pa.concat_arrays([self.ids, encoded])
        return self.ids.take(cache_indices)


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer. Its ``tokenizers`` file is read once and broadcast, so executors need no copy.

    Special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str = "byte_bpe_50k.json"):
        definition = resolve_vocabulary_path(path).read_text(encoding="utf-8")
        _validate_byte_level_tokenizer(json.loads(definition))
        tokenizer = Tokenizer.from_str(definition)
        ids = range(tokenizer.get_vocab_size())
        self.spellings = [
            tokenizer.decode([token_id], skip_special_tokens=False) for token_id in ids
        ]
        n_bytes = np.array(
            [len(tokenizer.id_to_token(token_id)) for token_id in ids], np.int32
        )
        self._shipped = spark.sparkContext.broadcast(
            {"definition": definition, "n_bytes": n_bytes}
        )

    def starter(self) -> Callable[[], ChunkEncoder]:
        """Return a lightweight factory that tasks call to get their encoder.

        The encoder is stored on the worker's copy of the broadcast value, so later tasks reuse its cache.
        """
        broadcast = self._shipped

        def get_encoder() -> ChunkEncoder:
            if "encoder" not in (worker_state := broadcast.value):
                worker_state["encoder"] = _build_encoder(**worker_state)
            return worker_state["encoder"]

        return get_encoder


def _build_encoder(definition: str, n_bytes: np.ndarray) -> ChunkEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    def encode_batch(batch: tuple[str, ...]) -> list[int]:
        return tokenizer.encode_batch_fast(
            [batch], is_pretokenized=True, add_special_tokens=False
        )[0].ids

    def encode_chunks(chunks: list[str]) -> pa.ListArray:
        ids = np.concatenate(
            [np.array(encode_batch(batch), np.int32) for batch in batched(chunks, 256)]
        )
        _, byte_bounds = from_binary_array(pa.array(chunks))
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(n_bytes[ids]), byte_bounds)
        )

    return ChunkEncoder(encode_chunks)


def append_eos_tokens(
    ids: np.ndarray, bounds: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's token ids and return the updated ids and offsets."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def _find_chunk_offsets(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return split offsets at text boundaries and before ASCII whitespace known to follow non-whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space(data[1:]) & (data[:-1] > 0x20)
    for byte in _UNICODE_SPACE_PENULTIMATE_BYTES:
        is_boundary[2:] &= data[:-1] != byte
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def _validate_byte_level_tokenizer(definition: dict) -> None:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_text = pre_tokenizer.get("add_prefix_space") or any(
        map(definition.get, ("normalizer", "truncation", "padding"))
    )
    if (
        not splits_words
        or modifies_text
        or not all(token["special"] for token in definition.get("added_tokens", []))
    ):
        raise ValueError(
            "the tokenizer must be byte-level BPE that leaves the text as it is"
        )
