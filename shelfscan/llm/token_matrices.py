"""Write documents as fixed-width matrices of token ids, using best-fit-decreasing sequence packing."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelfscan.llm import arrays
from shelfscan.llm.batches import Columns, map_batches, split_batches
from shelfscan.llm.tokenizing import ByteLevelTokenizer, append_eos_tokens

POOL_BYTES = 2**24
_ROWS_PER_BATCH = 256
_SEQUENCE_SCHEMA = (
    "sequence_id long, width int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>"
)


class TokenMatrices(NamedTuple):
    """Packed sequences as model inputs. ``cu_seqlens`` holds segment offsets across all rows, excluding padding."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    is_token: np.ndarray
    cu_seqlens: np.ndarray


def pack_best_fit(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    width: int = 2048,
    end_id: int = 50256,
) -> DataFrame:
    """Pack documents into sequences of ``width`` tokens, one per row, using ``end_id`` for both EOS and padding.

    Only documents longer than ``width`` are split, into full sequences and a remainder. Segment i of a sequence is
    ``cu_seqlens[i]:cu_seqlens[i + 1]`` and holds the tokens of ``doc_ids[i]`` starting at ``doc_starts[i]``.
    ``position_ids`` reset to 0 in each segment. They and ``input_ids`` are stored as little-endian uint16 when they
    fit, otherwise uint32. Each task packs its own documents in batches, so no shuffle is needed.

    A null or empty text becomes a single ``end_id``. Rows with null or duplicate ids are packed too; equal-length
    segments are ordered by id and text. Other columns are ignored. Empty input gives empty output.
    """
    if width < 1:
        raise ValueError("a sequence needs room for a token")
    get_encoder = tokenizer.starter()
    dtype = (
        "<u2" if max(len(tokenizer.spellings), end_id + 1, width) <= 2**16 else "<u4"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = get_encoder()
        next_sequence_id = TaskContext.get().partitionId() << 32
        for pool in split_batches(batches, POOL_BYTES):
            encoded = (
                append_eos_tokens(*encode(batch["text"]), end_id)
                for batch in split_batches([pool])
            )
            ids_and_lengths = (
                (token_ids.astype(dtype), np.diff(bounds))
                for token_ids, bounds in encoded
            )
            token_ids, doc_lengths = map(np.concatenate, zip(*ids_and_lengths))
            for columns in _pack_sequences(
                pool["doc_id"], token_ids, doc_lengths, width, end_id
            ):
                n_rows = len(columns[0])
                yield next_sequence_id + np.arange(n_rows), np.full(
                    n_rows, width
                ), *columns
                next_sequence_id += n_rows

    return map_batches(
        docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text"),
        pack_partition,
        _SEQUENCE_SCHEMA,
    )


def write_matrices(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences as Parquet to a new directory and read them back."""
    sequences.write.option("compression", "zstd").option(
        "parquet.compression.codec.zstd.level", "1"
    ).parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def to_matrices(batch: pa.RecordBatch) -> TokenMatrices:
    """Convert a non-empty batch of stored sequences, from any Parquet reader, into matrices."""
    width = batch["width"][0].as_py()

    def decode_matrix(column_name: str) -> np.ndarray:
        data, bounds = arrays.from_binary_array(batch[column_name])
        return data.view(f"<u{bounds[1] // width}").reshape(len(batch), width)

    cu_seqlens, bounds = arrays.from_list_array(batch["cu_seqlens"])
    lengths = np.diff(cu_seqlens)
    is_token = np.arange(width) < cu_seqlens[bounds[1:] - 1, None]
    return TokenMatrices(
        decode_matrix("input_ids"),
        decode_matrix("position_ids"),
        is_token,
        arrays.lengths_to_offsets(lengths[lengths > 0]),
    )


class _BinCapacityIndex:
    """Index of bins by remaining capacity. A segment tree tracks which capacities have at least one bin."""

    def __init__(self, width: int):
        self.first_leaf = 1 << width.bit_length()
        self.occupied = [False] * (2 * self.first_leaf)
        self.bins: dict[int, list[int]] = defaultdict(list)

    def put(self, bin_id: int, capacity: int) -> None:
        self.bins[capacity].append(bin_id)
        node = self.first_leaf + capacity
        while node and not self.occupied[node]:
            self.occupied[node] = True
            node //= 2

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` and return its id and remaining capacity, or None if no bin fits."""
        occupied = self.occupied
        node = self.first_leaf + size
        while not occupied[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.first_leaf:
            node = 2 * node + (not occupied[2 * node])
        capacity = node - self.first_leaf
        bin_id = self.bins[capacity].pop()
        occupied[node] = bool(self.bins[capacity])
        while node := node // 2:
            occupied[node] = occupied[2 * node] or occupied[2 * node + 1]
        return bin_id, capacity


def best_fit_decreasing(sizes: np.ndarray, width: int) -> np.ndarray:
    """Return each item's bin id, placing items largest first into the fullest bin that fits them."""
    capacity_index = _BinCapacityIndex(width)
    bins = np.empty(len(sizes), np.int64)
    n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, capacity = capacity_index.take_tightest(size) or (n_bins, width)
        bins[item], n_bins = bin_id, max(n_bins, bin_id + 1)
        capacity_index.put(bin_id, capacity - size)
    return bins


def _pack_sequences(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    width: int,
    pad_id: int,
) -> Iterator[Columns]:
    n_segments = -(-doc_lengths // width)
    doc_indices = arrays.offsets_to_row_indices(arrays.lengths_to_offsets(n_segments))
    doc_starts = width * arrays.concat_ranges(np.zeros_like(n_segments), n_segments)
    source_offsets = arrays.lengths_to_offsets(doc_lengths)[doc_indices] + doc_starts
    sizes = np.minimum(doc_lengths[doc_indices] - doc_starts, width)
    bins = best_fit_decreasing(sizes, width)
    segments_by_bin = np.argsort(bins, kind="stable")
    bin_bounds = arrays.find_run_offsets(bins[segments_by_bin])

    for first_bin in range(0, len(bin_bounds) - 1, _ROWS_PER_BATCH):
        bounds = bin_bounds[first_bin : first_bin + _ROWS_PER_BATCH + 1]
        segments = segments_by_bin[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        segment_offsets = arrays.lengths_to_offsets(sizes[segments])
        is_token = np.arange(width) < np.diff(segment_offsets[bounds])[:, None]
        input_ids = np.full(is_token.shape, pad_id, token_ids.dtype)
        position_ids = np.zeros(is_token.shape, token_ids.dtype)
        input_ids[is_token] = token_ids[
            arrays.concat_ranges(source_offsets[segments], sizes[segments])
        ]
        position_ids[is_token] = arrays.concat_ranges(
            np.zeros_like(segments), sizes[segments]
        )
        segment_ends = (
            segment_offsets[1:]
            - segment_offsets[bounds[arrays.offsets_to_row_indices(bounds)]]
        )
        row_numbers = np.arange(len(bounds))
        yield (
            arrays.to_binary_array(input_ids.ravel(), row_numbers * width),
            arrays.to_binary_array(position_ids.ravel(), row_numbers * width),
            arrays.to_list_array(
                np.insert(segment_ends, bounds[:-1], 0), bounds + row_numbers
            ),
            arrays.to_list_array(doc_ids.take(doc_indices[segments]), bounds),
            arrays.to_list_array(doc_starts[segments], bounds),
        )
