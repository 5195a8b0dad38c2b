"""Vectorized word splitting and n-gram hashing for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from shelfscan.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    offsets_to_row_indices,
    concat_ranges,
    to_binary_array,
)

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """Word offsets for a batch of texts.

    Word i is ``data[starts[i]:ends[i]]``. Text t contains words ``bounds[t]:bounds[t + 1]``; null texts have none.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = from_binary_array(texts)
        self.inside = ~is_space(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.inside[1:] & self.inside[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self.inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def spellings(self) -> pa.Array:
        """The bytes of each word."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return to_binary_array(self.data, offsets).take(
            np.arange(1, len(offsets) - 1, 2)
        )

    def window_starts(
        self, width: int, or_whole: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each sliding window of ``width`` words, and per-text window offsets.

        If ``or_whole`` is set, a text with at least one but fewer than ``width`` words gets one partial window.
        """
        counts = np.maximum(
            self.counts - width + 1, np.minimum(self.counts, int(or_whole))
        )
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word window starting at each word, truncated at the end of its text."""
        dict_encoded = self.spellings.dictionary_encode()
        word_hashes = np.fromiter(
            map(
                xxh3_64_intdigest,
                dict_encoded.dictionary.to_numpy(zero_copy_only=False),
            ),
            np.uint64,
        )
        padded_indices = np.arange(len(self.starts)) + offsets_to_row_indices(
            self.bounds
        ) * (width - 1)
        size = len(self.starts) + len(self.counts) * (width - 1)
        padded = np.zeros(size + width, np.uint64)
        padded[padded_indices] = word_hashes[dict_encoded.indices.to_numpy()]
        hashes = padded[:size].copy()
        for shift in range(1, width):
            hashes ^= hashes >> np.uint64(29)
            hashes *= _HASH_MULTIPLIER
            hashes += padded[shift : shift + size]
        return hashes[padded_indices].view(np.int64)
