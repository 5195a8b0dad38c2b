"""Pack documents in ID order into token sequences, choosing split points by dynamic programming."""

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelfscan.llm.arrays import concat_ranges, to_binary_array
from shelfscan.llm.batches import Columns, map_batches, split_batches
from shelfscan.llm.tokenizing import ByteLevelTokenizer, append_eos_tokens

PACKING_GROUP_BYTES = 2**22
_SENTENCE_END = re.compile(r"""[.!?]["')\]]*$""")
_SEGMENT_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class SplitPenalties:
    """Penalties for splitting a document, measured in padding tokens. Splits between documents have no penalty.

    A long sentence may be split every ``stride`` tokens to avoid excessive padding.
    """

    between_sentences: int = 8
    within_sentence: int = 32
    stride: int = 32


def pack_in_order(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    window: int = 1024,
    end_id: int = 0,
    costs: SplitPenalties = SplitPenalties(),
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, returning one row per document segment.

    Each document is tokenized and terminated with ``end_id``, for a total of ``doc_tokens`` tokens. A segment holds
    ``length`` tokens beginning at ``start``, encoded as little-endian 32-bit ``ids``, and is placed at ``offset``
    in sequence ``sequence_id``. Sorting segments by sequence and offset reproduces all documents in ID order.
    Sequence IDs are increasing but not consecutive.

    The sorted documents are processed in batches of a few MB, each split to minimize padding plus penalties.
    Spark determines range partition boundaries by sampling, so write the result once instead of recomputing it.

    Null or empty text produces only ``end_id``, and long text spans as many sequences as needed. Every row is
    packed: null IDs sort first, and duplicate IDs are ordered by text. Other columns are ignored. Empty input
    produces empty output.
    """
    if window < 1 or costs.stride < 1:
        raise ValueError("the window and the stride must be at least one token")
    encoder_factory = tokenizer.starter()
    ends_sentence = np.array(
        [_SENTENCE_END.search(token) is not None for token in tokenizer.spellings]
    )
    ends_line = np.array([token.endswith("\n") for token in tokenizer.spellings])
    starts_with_space = np.array(
        [token.startswith(" ") for token in tokenizer.spellings]
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = encoder_factory()
        next_sequence_id = TaskContext.get().partitionId() << 32
        for batch in split_batches(batches, PACKING_GROUP_BYTES):
            ids, doc_bounds = append_eos_tokens(*encode(batch["text"]), end_id)
            prev_ids, next_ids = ids[:-1], ids[1:]
            is_sentence_break = ends_sentence.take(
                prev_ids, mode="clip"
            ) & starts_with_space.take(next_ids, mode="clip")
            sentence_bounds = (
                np.flatnonzero(
                    is_sentence_break | ends_line.take(prev_ids, mode="clip")
                )
                + 1
            )
            splits = np.array(
                find_optimal_splits(
                    *_find_split_candidates(doc_bounds, sentence_bounds, window, costs),
                    window
                )
            )

            segment_bounds = np.union1d(splits, doc_bounds)
            starts = segment_bounds[:-1]
            doc_indices, sequence_indices = (
                np.searchsorted(bounds, starts, side="right") - 1
                for bounds in (doc_bounds, splits)
            )
            yield (
                batch["doc_id"].take(doc_indices),
                starts - doc_bounds[doc_indices],
                np.diff(segment_bounds),
                np.diff(doc_bounds)[doc_indices],
                next_sequence_id + sequence_indices,
                starts - splits[sequence_indices],
                to_binary_array(ids.astype("<u4"), segment_bounds),
            )
            next_sequence_id += len(splits) - 1

    sorted_df = (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return map_batches(sorted_df, pack_partition, _SEGMENT_SCHEMA)


def find_optimal_splits(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the minimum-cost split points, at most ``window`` apart, including the first and last position.

    ``positions`` must be ascending. Padding is total window capacity minus the fixed token count, so each window
    costs its capacity plus its split penalty. The best predecessor is a sliding-window minimum, which is kept at
    the front of a monotonic queue.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - window:
            queue.popleft()
        cost, _, predecessors[index] = queue[0]
        cost += window + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def _find_split_candidates(
    doc_bounds: np.ndarray,
    sentence_bounds: np.ndarray,
    window: int,
    costs: SplitPenalties,
) -> tuple[list[int], list[int]]:
    """Return the candidate split positions and their penalties."""
    penalties = np.full(doc_bounds[-1] + 1, -1, np.int32)
    penalties[sentence_bounds] = costs.between_sentences
    penalties[doc_bounds] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    stride = min(costs.stride, window)
    n_stride_splits = (np.diff(boundaries) - 1) // stride
    stride_splits = np.repeat(
        boundaries[:-1], n_stride_splits
    ) + stride * concat_ranges(np.ones_like(n_stride_splits), n_stride_splits)
    penalties[stride_splits] = costs.within_sentence
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()
