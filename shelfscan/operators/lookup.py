"""Skew-resistant many-to-one joins for data dominated by a single shop, crawl or category."""

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfscan.sources.scratch import materialize

MAX_FILTER_WORDS = 2**22

type GroupStep = Callable[[DataFrame, Sequence[str]], DataFrame]


class Lookup:
    """A materialized lookup table with one or a few rows per key, for joining to a much larger DataFrame.

    The table is broadcast if its uncompressed size is within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise, both sides are shuffled and hot keys are salted across several tasks. Detecting hot keys
    requires a scan of the larger side, unless the table provides per-key row counts in a ``weight`` column.
    Tables with nested columns must supply a row size expression as ``row_bytes``.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        weight: str | None = None,
        row_bytes: Column | None = None,
    ):
        observation = Observation()
        size = _estimate_size_in_bytes(table) if row_bytes is None else F.sum(row_bytes)
        self.keys, self.weight = list(keys), weight
        self.table = materialize(table.observe(observation, size.alias("size")))
        self.size_in_bytes = observation.get["size"] or 0

    def join_to(
        self,
        df: DataFrame,
        salt_cols: Sequence[str],
        how: str = "inner",
        per_group: GroupStep | None = None,
    ) -> DataFrame:
        """Join ``df`` (left side) to the lookup table. ``salt_cols`` distinguishes rows that share a join key.

        ``per_group`` is applied before the join to rows grouped by the join keys and ``salt_cols``. It receives
        the DataFrame and the grouping columns, which it must preserve, and shares a single shuffle with the join.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot be joined as {how!r}")
        if self.size_in_bytes > get_broadcast_threshold(df.sparkSession):
            return self._salted_join(df, salt_cols, how, per_group)
        if per_group:
            group_cols = [*self.keys, *salt_cols]
            df = per_group(df.repartition(*group_cols), group_cols)
        return df.join(F.broadcast(self.table), self.keys, how)

    def pick_from(self, df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Semi-join ``df`` to the lookup table. Optimized for wide rows with a low match rate.

        If the table cannot be broadcast, a Bloom filter drops nearly all unmatched rows before the shuffle.
        """
        if self.size_in_bytes > get_broadcast_threshold(df.sparkSession):
            df = self._bloom_join(df, "left_semi")
        return self.join_to(df, salt_cols, "left_semi")

    def drop_from(self, df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Anti-join ``df`` to the lookup table. Optimized for wide rows with a low match rate.

        If the table cannot be broadcast, only rows that a Bloom filter flags as possible matches are shuffled.
        """
        if self.size_in_bytes <= get_broadcast_threshold(df.sparkSession):
            return self.join_to(df, salt_cols, "left_anti").select(df.columns)
        unmatched = self._bloom_join(df, "left_anti")
        candidates = self._bloom_join(df, "left_semi")
        return unmatched.unionByName(self.join_to(candidates, salt_cols, "left_anti"))

    def _key_hash(self, df: DataFrame) -> Column:
        """Hash the join keys using the types in ``df``, since equal numbers of different types hash differently."""
        return F.xxhash64(
            *(F.col(key).try_cast(df.schema[key].dataType) for key in self.keys)
        )

    def _bloom_join(self, df: DataFrame, how: str) -> DataFrame:
        """Apply a blocked Bloom filter (four bits per key, in one word). The word count bounds the broadcast size."""
        key_hash = self._key_hash(df)
        n_words = min(self.size_in_bytes // 64 + 1, MAX_FILTER_WORDS)
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52, 58)
        )
        bit_masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        )
        mask = reduce(lambda acc, bit_mask: acc.bitwiseOR(bit_mask), bit_masks)
        bloom_filter = self.table.groupBy(F.pmod(key_hash, n_words).alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        might_contain = (F.pmod(key_hash, n_words) == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(bloom_filter), might_contain, how)

    def _salted_join(
        self,
        df: DataFrame,
        salt_cols: Sequence[str],
        how: str,
        per_group: GroupStep | None,
    ) -> DataFrame:
        key_hash = self._key_hash(df)
        salted_keys = [*self.keys, "_slice"]
        hot_keys = materialize(
            _compute_salt_counts(
                self.table if self.weight else df, key_hash.alias("_hash"), self.weight
            )
        )

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            with_salt_counts = side_df.join(
                F.broadcast(hot_keys), key_hash == F.col("_hash"), "left"
            )
            return with_salt_counts.withColumn("_slice", salt).drop("_hash", "_slices")

        n_salts = F.coalesce("_slices", F.lit(1))
        salted = add_salt(df, F.pmod(F.xxhash64(*salt_cols), n_salts))
        if per_group:
            salted = per_group(
                salted.repartition(*salted_keys), [*salted_keys, *salt_cols]
            )
        replicated = add_salt(self.table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
        return salted.join(replicated.hint("merge"), salted_keys, how).drop("_slice")


def find_hot_key_values(df: DataFrame, key: Column, weight: str | None = None) -> list:
    """Return the few keys whose row count, or total ``weight``, exceeds a quarter of the average partition size."""
    return [value for value, _ in _compute_salt_counts(df, key, weight).collect()]


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_size: int, size_expr: Column | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups. The latter is None if there are none.

    A group is oversized if the aggregate ``size_expr`` (row count by default) exceeds ``max_size``.
    """
    group_sizes = df.groupBy(*keys).agg(
        (F.count("*") if size_expr is None else size_expr).alias("size")
    )
    oversized = group_sizes.filter(F.col("size") > max_size)
    if oversized.isEmpty():
        return df, None
    oversized_keys = Lookup(oversized, keys)
    return oversized_keys.join_to(df, df.columns, "left_anti"), oversized_keys.join_to(
        df, df.columns, "left_semi"
    )


def _estimate_size_in_bytes(df: DataFrame) -> Column:
    """Build an in-memory size aggregate for flat rows: 8 bytes per field and per row, plus string and binary data."""
    if nested := [name for name, dtype in df.dtypes if "<" in dtype]:
        raise TypeError(f"the size of nested columns cannot be measured: {nested}")
    lengths = [
        f"zeroifnull(octet_length(`{name}`))"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return F.sum(F.expr(" + ".join([f"{8 * (len(df.columns) + 1)}L", *lengths])))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _compute_salt_counts(df: DataFrame, key: Column, weight: str | None) -> DataFrame:
    """Return hot keys with the salt count (``_slices``) that limits each salt to a quarter of an average partition.

    There are at most four hot keys per shuffle partition, which makes the result safe to broadcast
    and bounds the replication of lookup rows.
    """
    counts = df.groupBy(key).agg(F.sum(weight or F.lit(1)).alias("n_rows"))
    max_salts = 4 * int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_fraction = F.col("n_rows") / counts.agg(F.sum("n_rows")).scalar()
    return (
        counts.withColumn("_slices", F.ceil(row_fraction * max_salts))
        .filter("_slices > 1")
        .drop("n_rows")
    )
