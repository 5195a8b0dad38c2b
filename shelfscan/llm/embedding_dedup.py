"""Exact near-duplicate detection for embeddings using an epsilon grid order join.

Unit vectors with cosine similarity c are ``sqrt(2 - 2c)`` apart, and projecting onto orthonormal axes cannot increase
that distance. Vectors are sorted by their cell in a grid of that width over the leading principal axes. Intervals of
the sorted sequence are joined recursively, pruning pairs whose bounding boxes are more than one cell width apart.
Spark handles the recursion down to blocks of a few MB, and each task continues from there. A block is shuffled once
per nearby block, so blocks are as large as memory allows while still giving every partition a block pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.llm import arrays
from shelfscan.llm.batches import (
    Columns,
    add_batch_columns,
    materialize_and_cleanup,
    map_batches,
    map_groups,
    deduplicate_by_id,
    split_batches,
)
from shelfscan.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    EdgeAggregator,
    assign_components,
)
from shelfscan.operators.numbering import add_row_numbers
from shelfscan.sources.scratch import materialize

BLOCK_VALUES = 2**22
_MIN_BLOCK_VECTORS = 1024
_GRID_AXES = 16
_AXIS_COMPONENTS = 1024
_FAN_OUT = 16
_VECTORS_PER_LEAF = 256
_LEAVES_PER_UPDATE = 16

_BLOCK_SCHEMA = (
    "block long, low array<double>, high array<double>, "
    "nodes array<long>, weights array<long>, lengths array<long>, values binary, value_type string"
)


@dataclass(frozen=True)
class _Grid:
    """Epsilon grid defined by orthonormal ``axes`` (one per column) and a cosine similarity ``threshold``."""

    axes: np.ndarray
    threshold: float

    @property
    def width(self) -> float:
        """Maximum distance between matching vectors, including a rounding tolerance."""
        return math.sqrt(2 - 2 * self.threshold + 1e-9)

    def coordinates(self, unit_vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return coordinates in cell widths. The first coordinate separates vectors of different dimensions."""
        n_dims = min(unit_vectors.shape[1], len(self.axes))
        return np.column_stack(
            [2.0 * lengths, unit_vectors[:, :n_dims] @ self.axes[:n_dims] / self.width]
        )


def find_embedding_components(
    vectors: DataFrame, threshold: float = 0.95, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Group near-duplicate ``embedding`` vectors into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` per vector.
    Two vectors match if their double-precision cosine similarity is at least ``threshold``; every such pair is found.
    ``block_values`` limits the number of vector elements per block and does not affect the result.

    Null, empty and zero vectors never match, nor do vectors with a null or non-finite element or pairs with
    different dimensions. Rows with a null id never match, get a null component and are kept. Rows are deduplicated
    by id, keeping the greatest vector. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    vectors = deduplicate_by_id(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    members = vectors.withColumn("fingerprint", _fingerprint(F.col("embedding")))
    n_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compute() -> DataFrame:
        aggs = (
            F.min("vec_id").alias("node"),
            F.count("*").alias("weight"),
            F.first("embedding").alias("embedding"),
        )
        representatives = materialize(
            members.filter("fingerprint IS NOT NULL").groupBy("fingerprint").agg(*aggs)
        )
        n_vectors, max_dims = representatives.agg(
            F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
        ).first()
        grid = _Grid(
            _compute_principal_axes(
                representatives, min(max_dims, _AXIS_COMPONENTS), n_vectors
            ),
            threshold,
        )
        balanced_size = max(
            n_vectors // math.isqrt(2 * n_partitions) + 1, _MIN_BLOCK_VECTORS
        )
        block_size = min(balanced_size, max(block_values // max_dims, 1))
        n_blocks = max(-(-n_vectors // block_size), 1)
        blocks = materialize(
            _sort_into_blocks(
                representatives.drop("fingerprint"), grid, block_size, n_blocks
            )
        )
        pairs = _find_candidate_block_pairs(blocks, n_blocks, grid.axes.shape[1] + 1)
        pair_blocks = pairs.selectExpr(
            "b * (b + 1) div 2 + a AS pair",
            "explode(array_distinct(array(a, b))) AS block",
        )
        pair_data = pair_blocks.join(blocks.drop("low", "high"), "block").repartition(
            n_partitions, "pair"
        )
        summaries = map_groups(
            pair_data, "pair", partial(_join_blocks, grid), EDGE_SUMMARY_SCHEMA
        )
        labelled = assign_components(
            members.drop("embedding"),
            "vec_id",
            representatives.drop("embedding"),
            summaries,
        )
        return labelled.selectExpr(
            "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
        )

    return materialize_and_cleanup(vectors.sparkSession, compute)


def _fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash that identifies exact duplicates, or null for rows that cannot match."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return F.when(
        is_valid,
        F.concat_ws(
            ":", F.hex(F.xxhash64(vector)), F.hex(F.xxhash64(F.lit(1), vector))
        ),
    )


def _to_unit_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized, zero-padded vectors and their original dimensions."""
    values, offsets = arrays.from_list_array(vectors)
    return _pad_and_normalize(values, np.diff(offsets)), np.diff(offsets)


def _pad_and_normalize(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    rows = np.zeros((len(lengths), lengths.max()))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return rows


def _compute_principal_axes(
    vectors: DataFrame, n_dims: int, n_vectors: int
) -> np.ndarray:
    """Compute PCA axes from the moments of all vectors. Only an ``(n_dims + 1, n_dims)`` sum matrix is collected."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((n_dims + 1, n_dims))
        for batch in split_batches(batches, by="embedding"):
            unit_vectors = _to_unit_vectors(batch["embedding"])[0][:, :n_dims]
            sums[: unit_vectors.shape[1], : unit_vectors.shape[1]] += (
                unit_vectors.T @ unit_vectors
            )
            sums[n_dims, : unit_vectors.shape[1]] += unit_vectors.sum(axis=0)
        yield np.arange(sums.size), sums.ravel()

    partial_sums = map_batches(
        vectors.select("embedding"), sum_moments, "cell int, part double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    means = np.zeros((n_dims + 1, n_dims))
    means.ravel()[totals["cell"].to_numpy()] = totals["total"].to_numpy() / max(
        n_vectors, 1
    )
    _, axes = np.linalg.eigh(means[:n_dims] - np.outer(means[n_dims], means[n_dims]))
    return axes[:, ::-1][:, :_GRID_AXES].copy()


def _sort_into_blocks(
    vectors: DataFrame, grid: _Grid, block_size: int, n_blocks: int
) -> DataFrame:
    """Pack vectors in grid order into one row per block with its bounding box, preserving their precision."""

    def assign_cells(batch: pa.RecordBatch) -> Columns:
        cells = np.floor(
            grid.coordinates(*_to_unit_vectors(batch["embedding"]))
        ).astype(np.int32)
        return [
            arrays.to_list_array(
                cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1]
            )
        ]

    def pack_block(block: pa.Table) -> Columns:
        block = block.sort_by("place")
        values, offsets = arrays.from_list_array(block["embedding"].combine_chunks())
        values = values if values.dtype == np.float32 else values.astype(np.float64)
        lengths = np.diff(offsets)
        coords = grid.coordinates(_pad_and_normalize(values, lengths), lengths)
        members = (
            block["node"].to_numpy(),
            block["weight"].to_numpy(),
            lengths,
            values.tobytes(),
            values.dtype.str,
        )
        return [
            [field]
            for field in (
                block["block"][0].as_py(),
                coords.min(axis=0),
                coords.max(axis=0),
                *members,
            )
        ]

    with_cells = add_batch_columns(
        vectors, lambda: assign_cells, "cell array<int>", by="embedding"
    )
    ordered = add_row_numbers(with_cells, ["cell", "node"], "place", start=0)
    with_blocks = ordered.drop("cell").withColumn(
        "block", F.expr(f"int(place div {block_size})")
    )
    # Use one task per block, since a Parquet writer would buffer 100 of these rows before checking their size.
    return map_groups(
        with_blocks.repartitionById(n_blocks, F.col("block")),
        "block",
        pack_block,
        _BLOCK_SCHEMA,
    )


def _find_candidate_block_pairs(
    blocks: DataFrame, n_blocks: int, n_axes: int
) -> DataFrame:
    """Find block pairs ``a <= b`` that may contain a match by splitting nearby intervals top-down."""
    lows = F.array(*(F.min(F.col("low")[axis]) for axis in range(n_axes)))
    highs = F.array(*(F.max(F.col("high")[axis]) for axis in range(n_axes)))
    gaps = (
        f"pow(greatest(low_a[{i}] - high_b[{i}], low_b[{i}] - high_a[{i}], 0), 2)"
        for i in range(n_axes)
    )
    is_close = F.expr(f"{' + '.join(gaps)} <= 1")
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    span = 1
    while span < n_blocks:
        span *= _FAN_OUT
    pairs = blocks.filter("block = 0").selectExpr("block AS a", "block AS b")
    while span := span // _FAN_OUT:
        boxes = blocks.groupBy(F.expr(f"block div {span}")).agg(lows, highs)
        for side in "ab":
            children = F.explode(
                F.sequence(F.col(side) * _FAN_OUT, (F.col(side) + 1) * _FAN_OUT - 1)
            )
            pairs = pairs.withColumn(side, children).join(
                boxes.toDF(side, f"low_{side}", f"high_{side}"), side
            )
        pairs = (
            pairs.filter("a <= b")
            .filter(is_close)
            .select("a", "b")
            .repartition(n_partitions, "a", "b")
        )
    return pairs


def _join_blocks(grid: _Grid, pair: pa.Table) -> Columns:
    """Aggregate the similarity edges between two blocks, or within a single block."""
    blocks = [block for batch in pair.to_batches() for block in arrays.records(batch)]
    aggregator = EdgeAggregator(
        np.hstack([block.nodes for block in blocks]),
        np.hstack([block.weights for block in blocks]),
    )
    intervals = [
        _Interval.of(block, grid, start)
        for block, start in zip(blocks, (0, len(blocks[0].nodes)))
    ]
    # Each aggregator update scans all of its nodes, so batch the edges from several leaves.
    for edges in batched(
        _find_similar_pairs(intervals[0], intervals[-1], grid.threshold),
        _LEAVES_PER_UPDATE,
    ):
        aggregator.add(*np.hstack(edges))
    return list(aggregator.rows())


class _Interval:
    """Contiguous vectors from index ``start``, with their bounding box. Split in half if above the leaf size."""

    def __init__(self, unit_vectors: np.ndarray, coordinates: np.ndarray, start: int):
        self.units = unit_vectors
        self.lengths = coordinates[:, 0]
        self.start = start
        self.low = coordinates.min(axis=0)
        self.high = coordinates.max(axis=0)
        split_points = (
            (0, len(unit_vectors) // 2, len(unit_vectors))
            if len(unit_vectors) > _VECTORS_PER_LEAF
            else ()
        )
        self.halves = [
            _Interval(unit_vectors[a:b], coordinates[a:b], start + a)
            for a, b in pairwise(split_points)
        ]
        self.rounded = None if split_points else unit_vectors.astype(np.float32)

    @classmethod
    def of(cls, block, grid: _Grid, start: int) -> "_Interval":
        unit_vectors = _pad_and_normalize(
            np.frombuffer(block.values, block.value_type), block.lengths
        )
        return cls(unit_vectors, grid.coordinates(unit_vectors, block.lengths), start)


def _find_similar_pairs(
    first: _Interval, second: _Interval, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of matching vectors, with the lower index in ``first``."""
    gaps = np.maximum(np.maximum(first.low - second.high, second.low - first.high), 0)
    if first.start >= second.start + len(second.units) or gaps @ gaps > 1:
        return
    if first.halves or second.halves:
        for left in first.halves or [first]:
            for right in second.halves or [second]:
                yield from _find_similar_pairs(left, right, threshold)
        return
    n_dims = min(first.units.shape[1], second.units.shape[1])
    # Prefilter in single precision: it is twice as fast, and its error on unit vectors is below this tolerance.
    tolerance = (n_dims + 4) * 2.0**-23
    if (
        first.rounded[:, :n_dims] @ second.rounded[:, :n_dims].T
    ).max() >= threshold - tolerance:
        is_similar = first.units[:, :n_dims] @ second.units[:, :n_dims].T >= threshold
        left, right = np.nonzero(
            is_similar & (first.lengths[:, None] == second.lengths)
        )
        left = left + first.start
        right = right + second.start
        yield left[left < right], right[left < right]
