"""Pack texts into blocks of arrays, so that a word's value is shuffled once per block instead of once per occurrence.

Each block is one row in a CSR-like layout. ``rare`` holds its sorted, distinct rare words. ``places`` holds the word
indices of its texts, concatenated, which index into the common words followed by ``rare``. ``sizes`` holds the number
of words in each text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A block is flushed after the Arrow batch that brings it to this many words, which bounds memory use per task.
WORDS_PER_BLOCK = 1_000_000


def build_text_blocks(texts: DataFrame, common_words: np.ndarray) -> DataFrame:
    """Pack texts with hashed ``words`` into one row per block. Other columns become arrays with one value per text."""
    other_dtypes = {name: dtype for name, dtype in texts.dtypes if name != "words"}
    word_limit = WORDS_PER_BLOCK

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, word_limit):
            words = pc.list_flatten(table["words"])
            rare = np.setdiff1d(pc.unique(words).to_numpy(), common_words)
            sizes = pc.list_value_length(table["words"]).fill_null(0).to_numpy()
            indices = pc.index_in(
                words, pa.array(np.concatenate([common_words, rare]))
            ).to_numpy()
            arrays = {"rare": rare, "sizes": sizes, "places": indices} | {
                c: table[c].to_numpy() for c in other_dtypes
            }
            yield pa.record_batch(
                {"block": [table["block"][0].as_py()]} | to_single_row(arrays)
            )

    schema = "block bigint, rare array<bigint>, sizes array<int>, places array<int>"
    schema += "".join(
        f", {name} array<{dtype}>" for name, dtype in other_dtypes.items()
    )
    return texts.withColumn(
        "block", F.xxhash64(F.monotonically_increasing_id())
    ).mapInArrow(pack_blocks, schema)


def sum_by_text(block: pa.Table, word_values: np.ndarray) -> np.ndarray:
    """For each text in the block, sum the values of its words."""
    sizes = flat(block["sizes"])
    return sum_by_index(
        np.repeat(np.arange(len(sizes)), sizes),
        word_values[flat(block["places"])],
        len(sizes),
    )


def sum_by_word(
    block: pa.Table | pa.RecordBatch, text_values: np.ndarray, n_words: int
) -> np.ndarray:
    """For each word in the block, sum the values of the texts that contain it."""
    return sum_by_index(
        flat(block["places"]), np.repeat(text_values, flat(block["sizes"])), n_words
    )


def sum_by_index(
    indices: np.ndarray, values: np.ndarray, min_length: int
) -> np.ndarray:
    """Sum the values by index. The result is float64 even for empty input."""
    return np.bincount(indices, values, min_length).astype(np.float64, copy=False)


def flat(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a NumPy array, in row order."""
    return np.asarray(pc.list_flatten(list_column))


def cut(values: np.ndarray, sizes: np.ndarray | list[int]) -> pa.ListArray:
    """Split the values into an Arrow list column with rows of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values
    )


def to_single_row(arrays: dict[str, np.ndarray]) -> dict[str, pa.ListArray]:
    """Wrap each array in a single-row list column."""
    return {name: cut(values, [len(values)]) for name, values in arrays.items()}


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Iterate over the batches in single-row slices."""
    return (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], word_limit: int
) -> Iterator[pa.Table]:
    buffer, n_words = [], 0
    for batch in batches:
        buffer.append(batch)
        n_words += max(batch.num_rows, len(batch["words"].flatten()))
        if n_words >= word_limit:
            yield pa.Table.from_batches(buffer)
            buffer, n_words = [], 0
    if n_words:
        yield pa.Table.from_batches(buffer)
