"""Exact medians over whole tables or groups of any size.

Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This module only fully
sorts groups known to be small. For the rest, it aggregates value counts into a histogram and sorts only the coarse
bucket (``band``) containing the median. If that is still too large, it is first split into fine buckets (``strip``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.operators.lookup import split_by_group_size

MAX_SORTED_ROWS = 20_000
MAX_SORTED_VALUES = 2**21

# Monotonic signed log2 scale, offset because the smallest positive double is 2 ** -1074.
_LOG_SCALE_SQL = "signum(value) * (log2(abs(value)) + 1075)"
# All doubles fit in 9 million coarse buckets, each with 2 million fine buckets of under 2 million doubles.
_COARSE_BUCKET_SQL = f"zeroifnull(floor({2**11} * ({_LOG_SCALE_SQL})))"
_FINE_BUCKET_SQL = f"zeroifnull(floor({2**32} * ({_LOG_SCALE_SQL})))"
# True if the ``n`` values ending at rank ``up_to`` include a median rank of the ``total`` values.
_CONTAINS_MEDIAN_SQL = "2 * (up_to - n) <= total AND total <= 2 * up_to"


def exact_medians(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    copies: str | None = None,
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return one row per group with the median of each column's non-null values, keeping the column names.

    For an even count, the two middle values are averaged. Groups with a null key or no values are omitted.
    For pre-aggregated input, ``copies`` names the frequency column.
    """
    series_keys = [*group_cols, "field"]
    frequency = (F.col(copies) if copies else F.lit(1)).alias("n")
    value_counts = (
        df.select(
            *group_cols,
            frequency,
            F.posexplode(F.array(*columns).cast("array<double>")).alias(
                "field", "value"
            ),
        )
        .filter(_build_not_null_predicate(*group_cols, "value"))
        .groupBy(*series_keys, "value")
        .agg(F.sum("n").alias("n"), F.expr(_COARSE_BUCKET_SQL).alias("band"))
    )
    window = Window.partitionBy(*series_keys)
    bucket_keys = [*series_keys, "band"]
    coarse_median_buckets = (
        value_counts.groupBy(*bucket_keys)
        .agg(F.sum("n").alias("n"), (F.count("*") > max_sorted_values).alias("crowded"))
        .withColumns(
            {
                "total": F.sum("n").over(window),
                "up_to": F.sum("n").over(window.orderBy("band")),
            }
        )
        .filter(_CONTAINS_MEDIAN_SQL)
        .selectExpr(*bucket_keys, "crowded", "total", "up_to - n AS below")
    )

    def get_bucket_values(buckets: DataFrame) -> DataFrame:
        # Without grouping, each column has at most two median buckets. For a small pre-aggregated input,
        # Spark would otherwise broadcast the values and run all the sorts in a single task.
        return value_counts.join(
            F.broadcast(buckets) if copies and not group_cols else buckets, bucket_keys
        )

    fine_buckets = (
        get_bucket_values(coarse_median_buckets.filter("crowded"))
        .groupBy(
            *bucket_keys,
            "crowded",
            "total",
            "below",
            F.expr(_FINE_BUCKET_SQL).alias("strip"),
        )
        .agg(F.sum("n").alias("n"))
    )
    fine_median_buckets = (
        _select_median_buckets(fine_buckets, bucket_keys, "strip")
        .withColumn("below", F.expr("up_to - n"))
        .drop("n", "up_to")
    )
    buckets_to_sort = coarse_median_buckets.filter("NOT crowded").unionByName(
        fine_median_buckets, allowMissingColumns=True
    )
    candidates = get_bucket_values(buckets_to_sort).filter(
        f"NOT crowded OR strip = {_FINE_BUCKET_SQL}"
    )
    middle_values = _select_median_buckets(candidates, [*bucket_keys, "strip"], "value")

    def build_median(field: int) -> Column:
        value = F.expr(f"if(field = {field}, value, NULL)")
        return _midpoint(F.min(value), F.max(value))

    return middle_values.groupBy(*group_cols).agg(
        *(build_median(field).alias(name) for field, name in enumerate(columns))
    )


def exact_medians_for_small_groups(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Like :func:`exact_medians`, but faster when most groups are too small to benefit from value counting."""
    small_df, large_df = split_by_group_size(
        df.filter(_build_not_null_predicate(*group_cols)), group_cols, max_sorted_rows
    )
    sorted_values = small_df.groupBy(*group_cols).agg(
        *(
            F.sort_array(F.collect_list(F.col(name).cast("double"))).alias(name)
            for name in columns
        )
    )

    def build_median(name: str) -> Column:
        return _midpoint(
            *(F.get(name, F.shiftright(F.size(name) - offset, 1)) for offset in (1, 0))
        ).alias(name)

    medians = sorted_values.filter(F.size(F.concat(*columns)) > 0).select(
        *group_cols, *map(build_median, columns)
    )
    return (
        medians
        if large_df is None
        else medians.unionByName(exact_medians(large_df, columns, group_cols))
    )


def _select_median_buckets(
    buckets: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Select the buckets containing a median rank. Each holds ``n`` values; ``below`` values precede the first."""
    cumulative_count = F.col("below") + F.sum("n").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    )
    return buckets.withColumn("up_to", cumulative_count).filter(_CONTAINS_MEDIAN_SQL)


def _build_not_null_predicate(*columns: str) -> str:
    return " AND ".join(f"`{name}` IS NOT NULL" for name in columns)


def _midpoint(low: Column, high: Column) -> Column:
    return F.when(low == high, low).otherwise((low + high) / 2)
