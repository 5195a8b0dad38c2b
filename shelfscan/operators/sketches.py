"""Single-pass approximate aggregations that shuffle bounded-size, mergeable sketches instead of rows.

Every task builds a sketch for each large category. The sketches are merged in two stages so that no single task
has to merge the output of all the others.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfscan.functions.fields import parse_price
from shelfscan.functions.text import has_text
from shelfscan.settings import DEFAULT_RULES, CleaningRules

# KLL sketch sizes for rank errors below 0.02% and 0.15% respectively, at 99% confidence.
MEDIAN_SKETCH_SIZE = 16_000
QUANTILE_SKETCH_SIZE = 2_000
# HyperLogLog sketches with 2^15 registers have a standard error of about 0.6%.
LOG_REGISTERS = 15
PARTIAL_MERGE_BUCKETS = 256

_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def approx_impute_median(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``price_gbp``, imputing unparseable prices with the approximate median, and a ``price_imputed`` flag."""
    median = F.when(F.col("n_prices") > 0, _sketch_quantile(0.5)).otherwise(
        float(rules.default_price)
    )
    fill_value = (
        _build_price_sketches(raw_df, [], MEDIAN_SKETCH_SIZE).select(median).first()[0]
    )
    parsed = raw_df.withColumn("price_gbp", parse_price(raw_df["price"]))
    return parsed.withColumn("price_imputed", F.isnull("price_gbp")).fillna(
        fill_value, ["price_gbp"]
    )


def approx_price_quantiles(raw_df: DataFrame) -> DataFrame:
    """Return each category's exact count of parsed prices and their approximate quartiles and 95th percentile."""
    sketches = _build_price_sketches(
        raw_df.filter(has_text("category")), ["category"], QUANTILE_SKETCH_SIZE
    )
    quantiles = (
        _sketch_quantile(rank).alias(name) for name, rank in _QUANTILES.items()
    )
    return sketches.filter("n_prices > 0").select("category", "n_prices", *quantiles)


def approx_category_counts(raw_df: DataFrame) -> DataFrame:
    """Return each category's exact row count and approximate distinct counts of titles and shops."""
    sketch_inputs = {
        "approx_titles": F.when(has_text("title"), raw_df["title"]),
        "approx_shops": raw_df["shop_id"],
    }
    partial_sketches = _group_with_salt(
        raw_df.filter(has_text("category")), ["category"]
    ).agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_agg(value, LOG_REGISTERS).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    return partial_sketches.groupBy("category").agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )


def _build_price_sketches(
    raw_df: DataFrame, group_cols: list[str], sketch_size: int
) -> DataFrame:
    prices = raw_df.select(*group_cols, parse_price(raw_df["price"]).alias("price"))
    partial_sketches = _group_with_salt(prices, group_cols).agg(
        F.count("price").alias("n_prices"),
        F.kll_sketch_agg_double("price", sketch_size).alias("sketch"),
    )
    return partial_sketches.groupBy(*group_cols).agg(
        F.sum("n_prices").alias("n_prices"),
        F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
    )


def _sketch_quantile(rank: float) -> Column:
    return F.kll_sketch_get_quantile_double("sketch", F.lit(rank))


def _group_with_salt(df: DataFrame, group_cols: list[str]) -> GroupedData:
    """Group with a salt that is constant within a task and across its retries, so it creates no extra sketches."""
    return df.withColumn(
        "salt", F.spark_partition_id() % PARTIAL_MERGE_BUCKETS
    ).groupBy(*group_cols, "salt")
