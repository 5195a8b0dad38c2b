"""Deduplicate passages across documents using relative Lempel-Ziv parsing.

Each document is matched against a reference made of all documents with a smaller id. The reference is indexed by
content: the *anchor* (minimizer) of a word window is its n-gram with the smallest hash, and passages whose windows
share an anchor form one reference block. Identical windows have identical anchors, so matching each passage
against its own block is equivalent to matching the document against every block. Hashes are only used for
partitioning; matches (LZ factors) are found by comparing the words themselves.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.llm import arrays
from shelfscan.llm.batches import (
    Columns,
    add_batch_columns,
    materialize_and_cleanup,
    map_batches,
    deduplicate_by_id,
    split_batches,
)
from shelfscan.llm.shared_keys import profile_keys, find_shared_keys
from shelfscan.llm.words import Words

DOCUMENTS_PER_BLOCK = 500
_ANCHOR_WORDS = 5
_PASSAGE_SCHEMA = "block long, doc_id long, start int, n_words int, stretch binary, more_starts array<int>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, block_documents: int = DOCUMENTS_PER_BLOCK
) -> DataFrame:
    """Remove from ``text`` every run of ``min_words`` words that also appears in a document with a smaller id.

    Adds ``n_words`` (before removal), ``n_removed`` and the removed ``spans`` as end-exclusive word positions.
    Runs are matched on the original input, ignoring whitespace differences; the remaining text keeps its spacing.
    An anchor found in over ``block_documents`` documents gets a block per window, which does not change the result.

    Null texts and texts without duplicates are unchanged; repeats within a single document are ignored.
    Rows with a null id are neither modified nor matched against. For duplicate ids, the greatest text is kept.
    Texts are never truncated. Other columns are kept unless named like an added one. Empty input gives empty output.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    docs = deduplicate_by_id(docs)
    matches = _find_repeated_spans(
        docs.select("doc_id", "text"), min_words, block_documents
    )
    spans = matches.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    added_schema = "text string, n_words long, n_removed long, spans array<struct<start: int, end: int>>"
    return add_batch_columns(
        docs.drop("spans").join(spans, "doc_id", "left"),
        lambda: _remove_spans,
        added_schema,
    )


class ReferenceBlock:
    """The distinct passages of earlier documents, with an index from each window to its first occurrence."""

    def __init__(self, min_words: int):
        self.min_words = min_words
        self.stretches: set[bytes] = set()
        self.unindexed: list[bytes] = []
        self.index: dict[tuple[bytes, ...], tuple[tuple[bytes, ...], int]] = {}

    def add(self, passage: bytes) -> None:
        """Add a passage to the reference. Its words must be separated by single spaces."""
        if passage not in self.stretches:
            self.stretches.add(passage)
            self.unindexed.append(passage)

    def factor(self, passage: bytes) -> list[tuple[int, int]]:
        """Return the start and end of each greedy match (LZ factor) of at least ``min_words`` words."""
        if passage in self.stretches:
            return [(0, passage.count(b" ") + 1)]
        if not self.stretches:
            return []
        self._update_index()
        words = tuple(passage.split(b" "))
        width = self.min_words
        matches, start = [], 0
        while (end := start + width) <= len(words):
            if match := self.index.get(words[start:end]):
                source, source_end = match
                while (
                    end < len(words)
                    and source_end < len(source)
                    and words[end] == source[source_end]
                ):
                    end, source_end = end + 1, source_end + 1
                matches.append((start, end))
            # A match with another source may span this boundary, so resume at the first window that crosses it.
            start = end - width + 1
        return matches

    def _update_index(self) -> None:
        for passage in self.unindexed:
            words = tuple(passage.split(b" "))
            for end in range(self.min_words, len(words) + 1):
                self.index.setdefault(words[end - self.min_words : end], (words, end))
        self.unindexed.clear()


def _find_repeated_spans(
    docs: DataFrame, min_words: int, block_documents: int
) -> DataFrame:
    """Return each match's ``doc_id``, ``start`` and ``end``. Only passages with a shared anchor are shuffled."""

    def extract_anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        _, bounds, anchors = _compute_window_anchors(Words(texts), min_words)
        run_starts = arrays.find_run_offsets(
            anchors, arrays.offsets_to_row_indices(bounds)
        )[:-1]
        return anchors[run_starts], np.searchsorted(run_starts, bounds)

    shared_anchors = materialize_and_cleanup(
        docs.sparkSession,
        lambda: find_shared_keys(
            docs, extract_anchors, profile_keys(docs, extract_anchors)
        ),
    )
    docs_with_anchors = docs.join(
        shared_anchors, "doc_id", "left"
    ).sortWithinPartitions("doc_id")
    extract_passages = partial(
        _extract_candidate_passages,
        min_words=min_words,
        block_documents=block_documents,
    )
    passages = map_batches(docs_with_anchors, extract_passages, _PASSAGE_SCHEMA)
    blocks = passages.repartition("block").sortWithinPartitions("block", "doc_id")
    return map_batches(
        blocks,
        partial(_match_passages_in_blocks, min_words=min_words),
        "doc_id long, start int, end int",
    )


def _compute_window_anchors(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's first word index, the per-text window offsets, and each window's anchor."""
    ngram_size = min(_ANCHOR_WORDS, width)
    hashes = words.window_hashes(ngram_size)
    min_hashes = hashes.copy()
    for shift in range(1, width - ngram_size + 1):
        np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
    starts, bounds = words.window_starts(width)
    return starts, bounds, min_hashes[starts]


def _extract_candidate_passages(
    batches: Iterator[pa.RecordBatch], min_words: int, block_documents: int
) -> Iterator[Columns]:
    """Yield the passages that have a shared anchor. Documents must be sorted by id."""
    for batch in split_batches(batches):
        batch = batch.filter(batch["keys"].is_valid())
        words = Words(batch["text"])
        starts, bounds, blocks = _compute_window_anchors(words, min_words)
        key_indices = pc.index_in(blocks, value_set=batch["keys"].flatten())
        counts = batch["counts"].flatten().take(key_indices).fill_null(0).to_numpy()
        if (is_hot := counts > block_documents).any():
            blocks[is_hot] = words.window_hashes(min_words)[starts[is_hot]]
        starts = starts[counts > 0]
        rows = arrays.offsets_to_row_indices(bounds)[counts > 0]
        blocks = blocks[counts > 0]

        runs = arrays.find_run_offsets(blocks, rows, starts - np.arange(len(starts)))
        run_starts = runs[:-1]
        lengths = np.diff(runs) + min_words - 1
        yield from _deduplicate_passages(
            words,
            batch["doc_id"].to_numpy(),
            blocks[run_starts],
            rows[run_starts],
            starts[run_starts],
            lengths,
        )


def _deduplicate_passages(
    words: Words,
    doc_ids: np.ndarray,
    blocks: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> Iterator[Columns]:
    """Deduplicate passages within a batch so each distinct passage is shuffled to its block only once.

    Repeats in the same document are attached as ``more_starts``. Repeats in later documents are known duplicates:
    they are merged with adjacent or overlapping ones and emitted without text, keyed by document instead of block.
    """
    passage_words = arrays.to_list_array(
        words.spellings.take(arrays.concat_ranges(starts, lengths)),
        arrays.lengths_to_offsets(lengths),
    )
    passages = pc.binary_join(passage_words, b" ")
    offsets = starts - words.bounds[rows]
    codes = arrays.factorize(passages)
    first_indices = arrays.find_first_indices(codes)
    is_first = first_indices == np.arange(len(codes))
    is_known_duplicate = rows[first_indices] < rows

    repeat_indices = np.flatnonzero(~is_first & ~is_known_duplicate)
    n_repeats = np.bincount(codes[repeat_indices], minlength=is_first.sum())
    repeat_offsets = arrays.to_list_array(
        offsets[repeat_indices[np.argsort(codes[repeat_indices])]],
        arrays.lengths_to_offsets(n_repeats),
    )
    columns = blocks, doc_ids[rows], offsets, lengths
    yield *(column[is_first] for column in columns), passages.filter(
        is_first
    ), pc.if_else(n_repeats > 0, repeat_offsets, None)

    rows, offsets, ends = (
        rows[is_known_duplicate],
        offsets[is_known_duplicate],
        (offsets + lengths)[is_known_duplicate],
    )
    runs = arrays.find_run_offsets(rows, np.cumsum(offsets > np.roll(ends, 1)))
    span_doc_ids = doc_ids[rows[runs[:-1]]]
    offsets = offsets[runs[:-1]]
    nulls = pa.nulls(len(runs) - 1)
    yield span_doc_ids, span_doc_ids, offsets, ends[
        runs[1:] - 1
    ] - offsets, nulls, nulls


def _match_passages_in_blocks(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[Columns]:
    """Match passages against those of earlier documents in the same block. Rows must be sorted by block and id."""
    current_block = current_doc = reference = None
    pending_passages: list[bytes] = []
    for batch in batches:
        matches = []
        columns = (
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        )
        for block, doc_id, offset, n_words, passage, repeat_offsets in zip(*columns):
            if passage is None:
                matches.append((doc_id, offset, offset + n_words))
                continue
            if block != current_block:
                reference = ReferenceBlock(min_words)
                pending_passages = []
            elif doc_id != current_doc:
                while pending_passages:
                    reference.add(pending_passages.pop())
            current_block, current_doc = block, doc_id
            pending_passages.append(passage)
            for start, end in reference.factor(passage):
                matches.append((doc_id, offset + start, offset + end))
                if repeat_offsets is not None:
                    matches += [
                        (doc_id, repeat_offset + start, repeat_offset + end)
                        for repeat_offset in repeat_offsets.tolist()
                    ]
        if matches:
            yield list(zip(*matches))


def _remove_spans(piece: pa.RecordBatch) -> Columns:
    """Merge each document's matches into spans and remove them along with their trailing whitespace."""
    words = Words(piece["text"])
    matches = piece["spans"].flatten()
    doc_offsets = np.repeat(
        words.bounds[:-1], piece["spans"].value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        doc_offsets + matches.field(name).to_numpy() for name in ("start", "end")
    )
    size = len(words.starts) + 1
    is_removed = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )[:-1]
        > 0
    )

    rows = arrays.offsets_to_row_indices(words.bounds)
    runs = arrays.find_run_offsets(is_removed, rows)
    starts = runs[:-1][is_removed[runs[:-1]]]
    ends = runs[1:][is_removed[runs[:-1]]]
    rows = rows[starts]
    span_bounds = np.searchsorted(rows, np.arange(len(piece) + 1))
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[rows], ends - words.bounds[rows]], ["start", "end"]
    )

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.byte_bounds[rows + 1]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[arrays.concat_ranges(byte_starts, byte_ends - byte_starts)] = False
    remaining_bytes = arrays.to_binary_array(
        words.data[keep_mask],
        words.byte_bounds
        - arrays.lengths_to_offsets(byte_ends - byte_starts)[span_bounds],
    )
    texts = pc.if_else(
        piece["text"].is_valid(), remaining_bytes.view(pa.string()), None
    )
    return (
        texts,
        words.counts,
        arrays.count_by_row(is_removed, words.bounds),
        arrays.to_list_array(spans, span_bounds),
    )
