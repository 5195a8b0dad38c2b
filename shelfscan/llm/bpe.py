"""Byte-level BPE implemented as recursive queries on an embedded DuckDB inside each Spark task."""

import base64
import heapq
from collections.abc import Callable
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from shelfscan.llm import arrays
from shelfscan.llm.batches import Columns, add_batch_columns, split_batches
from shelfscan.llm.tokenizing import ChunkEncoder, resolve_vocabulary_path

# Standard pre-tokenization pattern for byte-level BPE. Each match is a word that is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The query merges one pair per word per iteration, so its cost is quadratic in the word length.
MAX_QUERY_WORD_BYTES = 256
_ROWS_PER_QUERY = 2**18

# Each row holds the token at bytes [start, stop) of a word and the next token. A merged token's id is its rank.
# The pair to merge has the minimum (rank, start, stop), packed into one integer. Its right row becomes the merged
# token, its left row is dropped, and the preceding row's `following` is set to the merged token.
MERGE_WORDS_SQL = """
WITH RECURSIVE state(word, start, stop, token, following, done) AS (
    SELECT word, start, start + 1, token, following, false FROM word_bytes
    UNION ALL (
        WITH best AS (
            SELECT word, min((rank::BIGINT << 32) | (start << 16) | stop) AS pair
            FROM state JOIN merges USING (token, following) WHERE NOT done GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 32)::INT AS merged, (pair >> 16 & 65535)::INT AS head, (pair & 65535)::INT AS seam
            FROM best
        )
        SELECT word, if(start = seam, head, start), stop, if(start = seam, merged, token),
               if(stop = head, merged, following), merged IS NULL
        FROM state LEFT JOIN chosen USING (word) WHERE NOT done AND start IS DISTINCT FROM head
    )
)
SELECT word, start, token FROM state WHERE done
"""

DECODE_TOKENS_SQL = """
SELECT text_no, unhex(string_agg(spelling, '' ORDER BY place)) AS decoded, count(*) AS n_known
FROM text_tokens JOIN vocabulary USING (token) GROUP BY text_no
"""


class BytePairCodec:
    """BPE encoder and decoder backed by a ranks file with one base64 token and its zero-based rank per line.

    The file is read once and broadcast. There are no special tokens. All three methods process each row
    independently, regardless of its id and without truncation, and treat null as empty. Input columns are
    preserved unless an output column has the same name. Empty input returns an empty DataFrame.
    """

    def __init__(self, spark: SparkSession, path: str = "byte_bpe_multi_50k.tiktoken"):
        lines = (
            line.split()
            for line in resolve_vocabulary_path(path).read_bytes().splitlines()
            if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "the ranks must count from 0 without gaps and cover every single byte"
            )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        tables = sorted(ranks, key=ranks.get), np.array(merges, np.int32).reshape(-1, 3)
        self._shipped = spark.sparkContext.broadcast(tables)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add an ``ids`` column with the token ids of ``text``."""
        return self._annotate(
            docs, lambda engine, texts: [engine.encode(texts)], "ids array<int>", "text"
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add a ``decoded`` column with the bytes of ``ids``, or null if any id is null or out of vocabulary."""
        return self._annotate(
            df, lambda engine, ids: [engine.decode(ids)], "decoded binary", "ids"
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Add both ``ids`` and ``decoded`` in a single pass."""

        def encode_and_decode(engine: _BpeDatabase, texts: pa.Array) -> Columns:
            ids = engine.encode(texts)
            return ids, engine.decode(ids)

        return self._annotate(
            docs, encode_and_decode, "ids array<int>, decoded binary", "text"
        )

    def _annotate(
        self,
        df: DataFrame,
        compute: Callable[..., Columns],
        added_schema: str,
        input_col: str,
    ) -> DataFrame:
        broadcast_tables = self._shipped

        def init_task() -> Callable[[pa.RecordBatch], Columns]:
            engine = _BpeDatabase(*broadcast_tables.value)
            return lambda batch: compute(engine, batch[input_col])

        return add_batch_columns(df, init_task, added_schema, input_col)


class _BpeDatabase:
    """Per-task in-memory database holding the vocabulary and merge tables. Closed on garbage collection."""

    def __init__(self, tokens: list[bytes], merges: np.ndarray):
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        vocab = {
            "token": np.arange(len(tokens), dtype=np.int32),
            "spelling": [token.hex() for token in tokens],
        }
        self.db.from_arrow(pa.table(vocab)).create("vocabulary")
        self.db.from_arrow(
            pa.table(list(merges.T), ["token", "following", "rank"])
        ).create("merges")
        self.encoder = ChunkEncoder(_WordEncoder(self.db, tokens).encode_chunks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return arrays.to_list_array(*self.encoder(texts))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        batches = split_batches(
            [pa.record_batch([ids], ["ids"])], _ROWS_PER_QUERY, by="ids"
        )
        return pa.concat_arrays([self._decode_some(batch["ids"]) for batch in batches])

    def _decode_some(self, ids: pa.ListArray) -> pa.Array:
        counts = ids.value_lengths().fill_null(0).to_numpy()
        text_idx = arrays.offsets_to_row_indices(
            arrays.lengths_to_offsets(counts)
        ).astype(np.int32)
        columns = {
            "text_no": text_idx,
            "place": np.arange(len(text_idx), dtype=np.int32),
            "token": ids.flatten(),
        }
        joined = (
            self.db.register("text_tokens", pa.table(columns))
            .sql(DECODE_TOKENS_SQL)
            .to_arrow_table()
        )
        joined = joined.take(
            pc.index_in(
                np.arange(len(ids), dtype=np.int32), value_set=joined["text_no"]
            )
        )
        all_known = joined["n_known"].fill_null(0).to_numpy() == counts
        return pc.if_else(
            all_known,
            joined["decoded"].cast(pa.binary()).fill_null(b"").combine_chunks(),
            None,
        )


class _WordEncoder:
    def __init__(self, db: duckdb.DuckDBPyConnection, tokens: list[bytes]):
        self.db, self.tokens = db, pa.array(tokens)
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.byte_ids = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.split = regex.compile(SPLIT_PATTERN).findall

    def encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        matches = list(map(self.split, chunks))
        dict_array = (
            pa.array(list(chain.from_iterable(matches)))
            .view(pa.binary())
            .dictionary_encode()
        )
        batches = split_batches(
            [pa.record_batch([dict_array.dictionary], ["word"])],
            _ROWS_PER_QUERY,
            by="word",
        )
        ids = pa.concat_arrays(
            [self._encode_words(batch["word"]) for batch in batches]
        ).take(dict_array.indices)
        return arrays.to_list_array(
            ids.values,
            ids.offsets.to_numpy()[arrays.lengths_to_offsets(list(map(len, matches)))],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, collecting token ids by byte offset. Words already in the vocabulary skip merging."""
        data, offsets = arrays.from_binary_array(words)
        lengths = np.diff(offsets)
        id_buffer = np.full(len(data), -1, np.int32)
        id_buffer[offsets[:-1]] = vocab_ids = (
            pc.index_in(words, value_set=self.tokens).fill_null(-1).to_numpy()
        )

        word_idx = arrays.offsets_to_row_indices(offsets).astype(np.int32)
        tokens = self.byte_ids[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        start = (np.arange(len(data)) - offsets[word_idx]).astype(np.int32)
        rows = pa.table(
            {
                "word": word_idx,
                "start": start,
                "token": tokens,
                "following": next_tokens,
            }
        )
        self.db.register(
            "word_bytes",
            rows.filter(
                ((vocab_ids < 0) & (lengths <= MAX_QUERY_WORD_BYTES))[word_idx]
            ),
        )
        merged = self.db.sql(MERGE_WORDS_SQL).fetchnumpy()
        id_buffer[offsets[merged["word"]] + merged["start"]] = merged["token"]

        for long_word_idx in np.flatnonzero(
            (vocab_ids < 0) & (lengths > MAX_QUERY_WORD_BYTES)
        ):
            ids = _merge_long_word(words[long_word_idx].as_py(), self.ranks)
            id_buffer[offsets[long_word_idx] : offsets[long_word_idx] + len(ids)] = ids
        return arrays.to_list_array(
            id_buffer[id_buffer >= 0],
            arrays.lengths_to_offsets(arrays.count_by_row(id_buffer >= 0, offsets)),
        )


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word using a heap, applying the same merges in the same order as ``MERGE_WORDS_SQL``."""
    size = len(word)
    stop_by_start = list(range(1, size + 2))
    start_by_stop = list(range(-1, size))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(mid: int) -> None:
        if (
            0 < mid < size
            and (rank := ranks.get(word[start_by_stop[mid] : stop_by_start[mid]]))
            is not None
        ):
            heapq.heappush(heap, (rank, start_by_stop[mid], mid, stop_by_start[mid]))

    for mid in range(size):
        push_candidate(mid)
    while heap:
        _, start, mid, stop = heapq.heappop(heap)
        if stop_by_start[start] == mid and stop_by_start[mid] == stop:
            stop_by_start[start], stop_by_start[mid], start_by_stop[stop] = (
                stop,
                0,
                start,
            )
            push_candidate(start)
            push_candidate(stop)
    return [
        ranks[word[start:stop]]
        for start, stop in enumerate(stop_by_start[:size])
        if stop
    ]
