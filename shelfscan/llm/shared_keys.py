"""Find the hashed keys that each document shares with at least one other document.

A corpus has about as many keys as words, and most occur once. Keys are shuffled as arrays: they are bucketed by
key for counting, then the shared ones are bucketed by document. The bucket count scales with the number of keys,
and hot keys are spread across buckets to avoid skew, so each bucket fits in memory.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfscan.llm.arrays import (
    lengths_to_offsets,
    count_by_row,
    find_sorted,
    offsets_to_row_indices,
    find_run_offsets,
    to_list_array,
)
from shelfscan.llm.batches import Columns, map_batches, map_groups, split_batches
from shelfscan.sources.scratch import materialize

HOT_COUNT = 2**31 - 1
MAX_HOT_KEYS = 2**20
_MIN_HOT_DOCUMENTS = 500
_COMMON_KEY_THRESHOLD = 4
_KEYS_PER_BUCKET_RANGE = (2**15, 2**20)

KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def profile_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Materialize each ``doc_id``, its key set's ``size`` and ``fingerprint``, and its keys ``common`` in the batch.

    ``extract_keys`` returns the int64 keys for an array of texts, along with per-text offsets.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            keys, bounds = _sort_and_deduplicate_keys(*extract_keys(batch["text"]))
            fingerprints = [
                xxh3_128_digest(keys[start:end])
                for start, end in pairwise(bounds.tolist())
            ]
            sorted_keys = np.sort(keys)
            shifted_keys = sorted_keys[_COMMON_KEY_THRESHOLD - 1 :]
            is_common, _ = find_sorted(
                np.unique(
                    shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]]
                ),
                keys,
            )
            common_keys = to_list_array(
                keys[is_common], lengths_to_offsets(count_by_row(is_common, bounds))
            )
            yield batch["doc_id"], np.diff(bounds), fingerprints, common_keys

    schema = "doc_id long, size long, fingerprint binary, common array<long>"
    return materialize(
        map_batches(docs.select("doc_id", "text"), profile_batches, schema)
    )


def find_shared_keys(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    profiles: DataFrame,
    selected_docs: DataFrame | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with its shared ``keys`` and their document ``counts``, sorted by count, then key.

    A key has the same count in every document. Counts are exact except for hot keys, which get ``HOT_COUNT``.
    Ids must be unique. Documents with a null id or no shared keys are omitted.

    ``selected_docs`` has ``doc_id`` followed by other integer columns. It restricts the result to those documents
    and adds its columns. Its rows are routed to the document buckets, which avoids reshuffling the keys for a join.
    """
    spark = docs.sparkSession
    hot_keys = spark.sparkContext.broadcast(_collect_hot_keys(profiles))
    n_keys = profiles.agg(F.sum("size")).first()[0] or 0
    n_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        n_keys // _KEYS_PER_BUCKET_RANGE[0] + 1,
    )
    n_buckets = max(n_partitions, n_keys // _KEYS_PER_BUCKET_RANGE[1] + 1)

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            keys, bounds = _sort_and_deduplicate_keys(*extract_keys(batch["text"]))
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy().astype(np.int64), np.diff(bounds)
            )
            is_hot, _ = find_sorted(hot_keys.value, keys)
            yield _hash_partition(
                np.where(is_hot, doc_ids, keys), n_buckets, doc_ids, keys
            )

    def count_shared_keys(bucket: pa.Table) -> Columns:
        doc_ids, keys = _flatten_bucket(bucket, "doc_ids", "keys")
        unique_keys, codes, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        counts[find_sorted(hot_keys.value, unique_keys)[0]] = HOT_COUNT
        counts = counts.astype(np.int32)[codes]
        is_shared = counts > 1
        return _hash_partition(
            doc_ids[is_shared],
            n_buckets,
            doc_ids[is_shared],
            keys[is_shared],
            counts[is_shared],
        )

    def partition_selected_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            columns = [column.to_numpy().astype(np.int64) for column in batch.columns]
            yield _hash_partition(columns[0], n_buckets, *columns)

    def map_buckets(
        df: DataFrame, func: Callable[[pa.Table], Columns], schema: str
    ) -> DataFrame:
        return map_groups(
            df.repartitionById(n_partitions, F.col("bucket")), "bucket", func, schema
        )

    bucket_schema = "bucket int, doc_ids array<long>, keys array<long>"
    bucketed_keys = map_batches(
        docs.select("doc_id", "text").filter("doc_id IS NOT NULL"),
        partition_keys,
        bucket_schema,
    )
    # Materialize the counts so the largest shuffle can be cleaned up and is not recomputed after executor loss.
    key_counts = materialize(
        map_buckets(
            bucketed_keys, count_shared_keys, f"{bucket_schema}, counts array<int>"
        )
    )
    schema = "doc_id long, keys array<long>, counts array<int>"
    if selected_docs is None:
        return map_buckets(key_counts, _aggregate_shared_keys, schema)
    names = selected_docs.columns
    bucketed_docs = map_batches(
        selected_docs,
        partition_selected_docs,
        ", ".join(["bucket int", *(f"{name} array<long>" for name in names)]),
    )
    schema = ", ".join([schema, *(f"{name} long" for name in names[1:])])
    return map_buckets(
        key_counts.unionByName(bucketed_docs, allowMissingColumns=True),
        partial(_aggregate_selected_docs, names),
        schema,
    )


def _aggregate_shared_keys(bucket: pa.Table) -> Columns:
    doc_ids, keys, counts = _flatten_bucket(bucket, "doc_ids", "keys", "counts")
    order = np.lexsort([keys, counts, doc_ids])
    bounds = find_run_offsets(doc_ids[order])
    return (
        pa.array(doc_ids[order[bounds[:-1]]]),
        to_list_array(keys[order], bounds),
        to_list_array(counts[order], bounds),
    )


def _aggregate_selected_docs(names: list[str], bucket: pa.Table) -> Columns:
    aggregated, (selected_ids, *extra_columns) = _aggregate_shared_keys(
        bucket
    ), _flatten_bucket(bucket, *names)
    _, row_indices, selected_indices = np.intersect1d(
        aggregated[0].to_numpy(), selected_ids, return_indices=True
    )
    return [
        *(column.take(row_indices) for column in aggregated),
        *(column[selected_indices] for column in extra_columns),
    ]


def _collect_hot_keys(profiles: DataFrame) -> np.ndarray:
    """Collect the most frequent keys into a sorted array of at most 8 MB. Keys left out are counted normally."""
    key_counts = (
        profiles.select(F.explode("common").alias("key")).groupBy("key").count()
    )
    hot_keys = (
        key_counts.filter(F.col("count") >= _MIN_HOT_DOCUMENTS)
        .orderBy(F.desc("count"), "key")
        .limit(MAX_HOT_KEYS)
    )
    return np.sort(hot_keys.select("key").toArrow()["key"].to_numpy())


def _sort_and_deduplicate_keys(
    keys: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(bounds.tolist()):
        keys[start:end].sort()
    run_starts = find_run_offsets(keys, offsets_to_row_indices(bounds))[:-1]
    return keys[run_starts], np.searchsorted(run_starts, bounds)


def _hash_partition(
    partition_keys: np.ndarray, n_buckets: int, *columns: np.ndarray
) -> Columns:
    """Hash-partition ``columns`` by ``partition_keys``, returning one row of arrays per non-empty bucket."""
    hashes = (
        partition_keys.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    ) >> np.uint64(32)
    buckets = ((hashes * np.uint64(n_buckets)) >> np.uint64(32)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    bounds = find_run_offsets(buckets[order])
    return [
        buckets[order[bounds[:-1]]],
        *(to_list_array(column[order], bounds) for column in columns),
    ]


def _flatten_bucket(bucket: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(bucket[name]).to_numpy() for name in names]
