"""Exact Jaccard self-join on word shingles using a token-group matrix.

Similar documents are assigned to groups of bounded size, and each group stores the union of its members' shingles.
A document's overlap with that union is an upper bound on its overlap with any member, so it is only compared with
the members if that bound meets the threshold. The matrix is sparse: prefix filtering limits it to pairs of groups
that share one of their members' rarest shingles, as any two matching documents must.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    offsets_to_row_indices,
    concat_ranges,
    records,
)
from shelfscan.llm.batches import (
    Columns,
    materialize_and_cleanup,
    map_batches,
    deduplicate_by_id,
    split_batches,
)
from shelfscan.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    EdgeAggregator,
    assign_components,
)
from shelfscan.llm.shared_keys import profile_keys, find_shared_keys
from shelfscan.llm.words import Words
from shelfscan.operators.lookup import Lookup
from shelfscan.sources.scratch import materialize

SHINGLES_PER_GROUP = 2**17
_MIN_MEMBER_COST = 256

# Each document is encoded as a bitset over a group's shingle union.
_MEMBERS_SCHEMA = (
    "nodes array<long>, sizes array<long>, weights array<long>, bits binary"
)
_MEMBER_COLUMNS = ("nodes", "sizes", "weights", "bits")


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_shingles: int = SHINGLES_PER_GROUP,
) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``n_links``.
    Each document is a set of shingles of ``shingle_words`` words, ASCII-lowercased and compared by 64-bit hash;
    a shorter text is a single shingle. Two documents match if their Jaccard similarity is at least ``threshold``.
    ``group_shingles`` controls the group size and does not affect the result.

    Null, empty and blank texts never match. Rows with a null id never match and get a null component.
    Rows are deduplicated by id, keeping the greatest text. Texts are never truncated.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    shingle_fn = partial(_hash_shingles, width=shingle_words)

    def compute() -> DataFrame:
        profiles = profile_keys(docs, shingle_fn)
        is_valid = F.col("doc_id").isNotNull() & (F.col("size") > 0)
        aggs = (
            F.min("doc_id").alias("node"),
            F.count("*").alias("weight"),
            F.min("size").alias("size"),
        )
        representatives = materialize(
            profiles.filter(is_valid).groupBy("fingerprint").agg(*aggs)
        )
        unique_docs = representatives.selectExpr("node AS doc_id", "size", "weight")
        sets = materialize(
            _select_candidate_sets(
                find_shared_keys(docs, shingle_fn, profiles, unique_docs), ratio
            )
        )
        groups = materialize(_build_groups(sets, group_shingles))
        members = profiles.select(
            "doc_id",
            "size",
            F.when(is_valid, F.col("fingerprint")).alias("fingerprint"),
        )
        labelled = assign_components(
            members, "doc_id", representatives, _find_similarity_edges(groups, ratio)
        )
        return labelled.select(
            "doc_id", F.col("size").alias("n_shingles"), "component_id", "n_links"
        )

    return materialize_and_cleanup(docs.sparkSession, compute)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component, plus rows with a null id. All columns are preserved."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        find_jaccard_components(docs, shingle_words, threshold)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    # Rename the other columns by position to avoid collisions with the lookup's internal columns.
    renamed = docs.toDF(
        *(
            name if name.lower() == "doc_id" else f"c{i}"
            for i, name in enumerate(docs.columns)
        )
    )
    return (
        Lookup(duplicate_ids, ["doc_id"])
        .drop_from(renamed, ["doc_id"])
        .toDF(*docs.columns)
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    starts, offsets = words.window_starts(width, or_whole=True)
    return words.window_hashes(width)[starts], offsets


def _select_candidate_sets(shared: DataFrame, ratio: Fraction) -> DataFrame:
    """Select the distinct sets with enough shared shingles to meet the threshold.

    Any match must contain one of a set's ``n_probes`` rarest shingles. Similar sets tend to have the same
    ``signature``, derived from their minimum and maximum shingle hashes. It excludes shingles far more frequent
    than the set's median, so that boilerplate does not group unrelated sets together.
    """
    median = F.get("counts", F.shiftright(F.size("counts"), 1)).cast("long")
    typical_keys = F.slice(
        "keys", 1, F.size(F.filter("counts", lambda count: count <= 2 * median))
    )
    sets = shared.withColumn("typical", typical_keys).selectExpr(
        "doc_id AS node",
        "size",
        "weight",
        "keys",
        "size(keys) AS n_keys",
        "xxhash64(array_min(typical), array_max(typical)) AS signature",
    )
    min_overlap = F.expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )
    return sets.withColumn("n_probes", F.col("n_keys") - min_overlap + 1).filter(
        "n_probes > 0"
    )


def _build_groups(sets: DataFrame, group_shingles: int) -> DataFrame:
    """Group sets by signature, salting oversized groups to split them. Return one row per group."""
    cost = F.sum(F.greatest("n_keys", F.lit(_MIN_MEMBER_COST)))
    sizes = sets.groupBy("signature").agg(
        F.ceil(cost / group_shingles).alias("n_parts"), F.count("*").alias("n_sets")
    )
    with_sizes = Lookup(sizes.filter("n_parts > 1"), ["signature"], "n_sets").join_to(
        sets, ["node"], "left"
    )
    salt = F.pmod(F.xxhash64("node"), F.coalesce("n_parts", F.lit(1)))
    member = F.struct("node", "size", "weight", "n_keys", "n_probes", "keys")
    grouped = with_sizes.groupBy("signature", salt).agg(
        F.collect_list(member).alias("m")
    )
    flattened = grouped.selectExpr(
        "m.node",
        "m.size",
        "m.weight",
        "m.n_keys",
        "m.n_probes",
        "flatten(m.keys) AS keys",
    )

    def encode_group(group) -> tuple:
        union, indices = np.unique(group.keys, return_inverse=True)
        offsets = lengths_to_offsets(group.n_keys)
        probes = np.unique(group.keys[concat_ranges(offsets[:-1], group.n_probes)])
        bits = _encode_bitsets(
            len(group.node), len(union), offsets_to_row_indices(offsets), indices
        )
        return (
            group.node.min(),
            union,
            probes,
            group.size.min(),
            group.node,
            group.size,
            group.weight,
            bits,
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, SHINGLES_PER_GROUP, by="keys"):
            yield list(zip(*map(encode_group, records(batch))))

    return map_batches(
        flattened,
        encode_batches,
        f"id long, shingles array<long>, probes array<long>, min_size long, {_MEMBERS_SCHEMA}",
    )


def _find_similarity_edges(groups: DataFrame, ratio: Fraction) -> DataFrame:
    """Aggregate edges within each group, and between each document and the higher-id groups that pass its bound."""
    index = groups.select("id", F.explode("probes").alias("probe"))
    pairs = (
        index.toDF("source", "probe")
        .join(index, "probe")
        .filter("source < id")
        .select("source", "id")
        .distinct()
    )
    members = F.struct(*_MEMBER_COLUMNS)
    queries = groups.select(
        F.col("id").alias("source"),
        F.struct("shingles", *_MEMBER_COLUMNS).alias("asking"),
    )
    pair_data = pairs.join(queries, "source").join(
        groups.select("id", "shingles", "min_size"), "id"
    )
    candidates = materialize(
        map_batches(
            pair_data,
            partial(_filter_by_overlap_bound, ratio=ratio),
            f"id long, {_MEMBERS_SCHEMA}",
        )
    )
    inter_group = candidates.select("id", members.alias("asking")).join(
        groups.select("id", members.alias("held")), "id"
    )
    intra_group = groups.filter(F.size("nodes") > 1).select(
        "id", members.alias("asking"), members.alias("held")
    )
    return map_batches(
        inter_group.union(intra_group),
        partial(_verify_candidates, ratio=ratio),
        EDGE_SUMMARY_SCHEMA,
    )


def _filter_by_overlap_bound(
    batches: Iterator[pa.RecordBatch], ratio: Fraction
) -> Iterator[Columns]:
    """Keep query documents that could match a target group member, re-encoded as bitsets over that group's union."""
    for batch in batches:
        candidates = []
        for query, target in zip(
            records(batch["asking"]), records(batch.drop_columns("asking"))
        ):
            found, indices = find_sorted(target.shingles, query.shingles)
            bits = _decode_bitsets(query)
            union_mask = np.frombuffer(
                _encode_bitsets(1, len(found), 0, np.flatnonzero(found)), np.uint64
            )
            overlap = _count_overlap(bits, union_mask)
            is_candidate = _meets_jaccard_threshold(
                overlap, query.sizes + np.maximum(target.min_size, overlap), ratio
            )
            if is_candidate.any():
                shared_bits = np.unpackbits(
                    (bits[is_candidate] & union_mask).view(np.uint8),
                    axis=1,
                    bitorder="little",
                )
                rows, columns = np.nonzero(shared_bits)
                remapped_bits = _encode_bitsets(
                    len(shared_bits), len(target.shingles), rows, indices[columns]
                )
                members = (
                    query.nodes[is_candidate],
                    query.sizes[is_candidate],
                    query.weights[is_candidate],
                )
                candidates.append((target.id, *members, remapped_bits))
        if candidates:
            yield list(zip(*candidates))


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], ratio: Fraction
) -> Iterator[Columns]:
    for batch in batches:
        summaries = [np.empty((3, 0), np.int64)]
        for query, target in zip(records(batch["asking"]), records(batch["held"])):
            target_bits = _decode_bitsets(target)
            overlaps = np.stack(
                [_count_overlap(target_bits, row) for row in _decode_bitsets(query)]
            )
            is_match = _meets_jaccard_threshold(
                overlaps, query.sizes[:, None] + target.sizes, ratio
            )
            if query.nodes[0] == target.nodes[0]:
                aggregator = EdgeAggregator(target.nodes, target.weights)
                aggregator.add(*np.nonzero(np.triu(is_match, 1)))
            else:
                aggregator = EdgeAggregator(
                    np.append(query.nodes, target.nodes),
                    np.append(query.weights, target.weights),
                )
                left, right = np.nonzero(is_match)
                aggregator.add(left, right + len(query.nodes))
            summaries.append(aggregator.rows())
        yield list(np.hstack(summaries))


def _meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, ratio: Fraction
) -> np.ndarray:
    return overlap * ratio.denominator >= (size_sum - overlap) * ratio.numerator


def _encode_bitsets(
    n_rows: int, n_columns: int, rows: np.ndarray | int, columns: np.ndarray
) -> bytes:
    bits = np.zeros((n_rows, (n_columns + 63) // 64 * 8), np.uint8)
    np.bitwise_or.at(
        bits.ravel(),
        rows * bits.shape[1] + (columns >> 3),
        (1 << (columns & 7)).astype(np.uint8),
    )
    return bits.tobytes()


def _decode_bitsets(members) -> np.ndarray:
    return np.frombuffer(members.bits, np.uint64).reshape(len(members.nodes), -1)


def _count_overlap(bitsets: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitsets & mask).sum(axis=1, dtype=np.int64)
