"""Consecutive row numbers and top-N queries that avoid moving a table or a large group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from shelfscan.operators.lookup import (
    Lookup,
    get_broadcast_threshold,
    split_by_group_size,
)
from shelfscan.sources.scratch import materialize

# monotonically_increasing_id stores the per-partition row index in the low bits and the partition id in the high bits.
_ROW_INDEX_BITS = 33
# Broadcast limit for a packed id bitmap, which avoids a shuffle roughly a hundred times its size.
MAX_BITMAP_BYTES = 2**26


def add_row_numbers(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a row number column counting from ``start``, ordered by ``order_cols``, which should have no ties."""
    return add_row_numbers_presorted(df.orderBy(*order_cols), output_col, start)


def add_row_numbers_presorted(
    df: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Like :func:`add_row_numbers`, for a DataFrame whose last transformation is a sort.

    Each range partition of the sort is numbered independently. The result is materialized so that executor loss
    cannot move rows between partitions, then each partition is offset by the row count of the preceding ones.
    """
    partition_id = F.shiftright("_id", _ROW_INDEX_BITS).cast("int")
    materialized, offset = _materialize_ranges(
        df.withColumn("_id", F.monotonically_increasing_id()),
        partition_id,
        F.lit(1),
        start,
    )
    return materialized.select(
        (offset + F.col("_id") % 2**_ROW_INDEX_BITS).alias(output_col), "*"
    ).drop("_id")


def add_exclusive_prefix_sum(
    df: DataFrame, order_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows, using range partitions. The order must have no ties."""
    partitioned = df.repartitionByRange(*order_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized, offset = _materialize_ranges(
        partitioned, F.col("_range"), F.col(value_col), 0
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(*order_cols)
    ) - F.col(value_col)
    return materialized.withColumn(output_col, offset + local_sum).drop("_range")


def id_bucket(id_col: str) -> Column:
    """Return the bucket index of an id. Each bucket covers 64 consecutive ids."""
    return F.shiftright(id_col, 6)


def bucket_bitmap_aggregates(id_col: str, condition: Column) -> list[Column]:
    """Build per-bucket aggregates over rows matching ``condition``: the id bitmap ``_bits`` and row count ``_n``."""
    bit_mask = F.expr(f"shiftleft(1L, {_bit_position(id_col)})")
    return [
        F.bit_or(F.when(condition, bit_mask)).alias("_bits"),
        F.count_if(condition).alias("_n"),
    ]


class IdBitmap:
    """An id bitmap built from one row per :func:`id_bucket` (``_bucket``) with its :func:`bucket_bitmap_aggregates`.

    If there are too many buckets to broadcast as rows, they are packed into pages of 64 with a presence bitmask.
    """

    def __init__(self, bitmaps: DataFrame, leading_id_cols: Sequence[str] = ()):
        bucket_keys = [*leading_id_cols, "_bucket"]
        self.buckets = Lookup(
            add_exclusive_prefix_sum(bitmaps, bucket_keys, "_n", "_before"),
            bucket_keys,
            weight="_n",
        )
        self.pages = _pack_for_broadcast(self.buckets)

    def join_to(self, df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Add the bitmap (``_bits``) and offset (``_before``) of each row's bucket.

        This shuffles ``df`` only if the ids are too sparse or numerous even for pages, or broadcasting is disabled.
        """
        if self.pages is None:
            return self.buckets.join_to(df, salt_cols)
        joined = df.withColumn("_page", id_bucket("_bucket")).join(
            F.broadcast(self.pages.table), self.pages.keys
        )
        array_index = F.expr(
            f"bit_count(shiftleft(_held, 63 - {_bit_position('_bucket')})) - 1"
        )
        return joined.withColumns(
            {name: F.get(name, array_index) for name in ("_bits", "_before")}
        )


def add_row_numbers_by_id(
    df: DataFrame,
    id_cols: Sequence[str],
    output_col: str,
    bitmap: IdBitmap | None = None,
) -> DataFrame:
    """Like :func:`add_row_numbers`, ordering by unique integer ids. The input must be safe to read twice.

    The rows are neither sorted nor materialized. Each bucket of 64 ids has a bitmap of those present, so a row
    number is the id count of preceding buckets plus the set bits up to and including the row's own. Given a
    ``bitmap`` covering its ids, ``df`` is read only once and is numbered relative to all ids in that bitmap.
    """
    *leading_id_cols, last_id_col = id_cols
    bucketed = df.withColumn("_bucket", id_bucket(last_id_col))
    if bitmap is None:
        bitmap = IdBitmap(
            bucketed.groupBy(*leading_id_cols, "_bucket").agg(
                *bucket_bitmap_aggregates(last_id_col, F.lit(True))
            ),
            leading_id_cols,
        )
    row_number = F.expr(
        f"_before + bit_count(shiftleft(_bits, 63 - {_bit_position(last_id_col)}))"
    )
    return bitmap.join_to(bucketed, [last_id_col]).select(
        row_number.alias(output_col), *df.columns
    )


def _pack_for_broadcast(buckets: Lookup) -> Lookup | None:
    """Pack buckets into pages, or return None if packing is unnecessary or would not shrink them enough."""
    if (
        not 0
        <= get_broadcast_threshold(buckets.table.sparkSession)
        < buckets.size_in_bytes
        <= 3 * MAX_BITMAP_BYTES
    ):
        return None
    page_keys = [*buckets.keys[:-1], "_page"]
    presence_mask = F.expr(f"bit_or(shiftleft(1L, {_bit_position('_bucket')}))").alias(
        "_held"
    )
    sorted_buckets = F.sort_array(
        F.collect_list(F.struct("_bucket", "_bits", "_before"))
    ).alias("_buckets")
    packed = (
        buckets.table.withColumn("_page", id_bucket("_bucket"))
        .groupBy(*page_keys)
        .agg(presence_mask, sorted_buckets)
    )
    packed = packed.select(*page_keys, "_held", "_buckets._bits", "_buckets._before")
    pages = Lookup(
        packed, page_keys, row_bytes=16 * F.size("_bits") + 8 * (len(page_keys) + 6)
    )
    return (
        pages
        if pages.size_in_bytes <= min(MAX_BITMAP_BYTES, buckets.size_in_bytes // 2)
        else None
    )


def _bit_position(id_col: str) -> str:
    """Return a SQL expression for an id's bit position within its bucket."""
    return f"int(`{id_col}` & 63)"


def _materialize_ranges(
    df: DataFrame, partition_id: Column, size: Column, start: int
) -> tuple[DataFrame, Column]:
    """Materialize ``df`` and compute offsets (``start`` plus preceding sizes), collecting one size per partition."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, F.max(partition_id).alias("last"))
    )
    sizes = (
        dict(materialized.groupBy(partition_id).agg(F.sum(size)).collect())
        if observation.get["last"]
        else {}
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    return materialized, F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )


def add_group_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
    max_window_rows: int = 100_000,
) -> DataFrame:
    """Number each group's rows from 1, using a window for small groups and range partitioning for large ones."""
    small_df, large_df = split_by_group_size(df, group_cols, max_window_rows)
    result = small_df.withColumn(
        output_col,
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_cols))
        .cast("bigint"),
    )
    if large_df is not None:
        numbered = add_row_numbers(large_df, [*group_cols, *order_cols], output_col)
        group_offsets = Lookup(
            numbered.groupBy(*group_cols).agg(F.min(output_col).alias("_first")),
            group_cols,
        )
        renumbered = group_offsets.join_to(numbered, [output_col]).withColumn(
            output_col, F.col(output_col) - F.col("_first") + 1
        )
        result = result.unionByName(renumbered.drop("_first"))
    return result.select(*df.columns, output_col)


def top_n(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their rank in ``place``. Rows with a null key are excluded.

    Spark's window group limit keeps ``n`` rows per group in each task before the shuffle, so skew is harmless.
    That optimization only applies to a small ``n``; larger values fall back to range-partitioned numbering.
    """
    df = df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in group_cols))
    if n < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
        )
    else:
        ranked = add_group_row_numbers(df, group_cols, order_cols, "place")
    return ranked.filter(F.col("place") <= n).select(
        *df.columns, F.col("place").cast("bigint")
    )
