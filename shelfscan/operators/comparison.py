"""Exact, null-safe comparison of results, both as multisets of rows and as ordered lists.

Rows are tagged 1 on one side and -1 on the other, so matching rows sum to zero. The sum is partially aggregated
before the shuffle, so duplicate rows are never collected in a single task. A scrape is compared with both the
previous and the next one, so its duplicates are counted instead, and both comparisons share one shuffle.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.operators.history import build_scrape_calendar
from shelfscan.operators.lookup import Lookup
from shelfscan.operators.numbering import add_group_row_numbers
from shelfscan.schemas import RAW_FIELDS, SCRAPE_KEY
from shelfscan.sources.scratch import materialize

# Target number of rows for a task to aggregate and sort without spilling.
ROWS_PER_TASK = 400_000


def compare_results(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one summary row with the ``only_left`` and ``only_right`` row counts and an ``identical`` flag.

    If column names or types differ, all rows count as unmatched. To compare row order as well,
    add a row position column to both sides.
    """
    if left.dtypes != right.dtypes:
        counts = left.agg(F.count("*").alias("only_left"))
        return counts.withColumns(
            {"only_right": right.agg(F.count("*")).scalar(), "identical": F.lit(False)}
        )
    signed = left.withColumn("_sign", F.lit(1)).union(
        right.withColumn("_sign", F.lit(-1))
    )
    return _count_unmatched_rows(signed, ()).withColumn(
        "identical", F.expr("only_left + only_right = 0")
    )


def compare_consecutive_scrapes(raw: DataFrame) -> DataFrame:
    """Compare the raw rows of each scrape, in ``row_id`` order, with those of the shop's previous scrape.

    Only scrapes with the same rows can be identical, so only those are numbered and compared by position.
    """
    pair_key = [*SCRAPE_KEY, "previous_no"]
    n_previous = F.lag("n_rows").over(
        Window.partitionBy("shop_id").orderBy("scrape_no")
    )
    pairs = (
        build_scrape_calendar(raw)
        .withColumn("n_previous", n_previous)
        .dropna(subset=pair_key)
    )
    diff_counts = pairs.join(
        _count_shared_rows(raw, RAW_FIELDS, raw.count()), pair_key, "left"
    ).selectExpr(
        *pair_key,
        "n_rows",
        "n_previous - zeroifnull(n_shared) AS only_previous",
        "n_rows - zeroifnull(n_shared) AS only_current",
    )
    diff_counts = materialize(diff_counts)

    matching_pairs = diff_counts.filter("only_previous = 0 AND only_current = 0")
    candidates = matching_pairs.select(
        "shop_id",
        F.explode(F.array("previous_no", "scrape_no")).alias("scrape_no"),
        "n_rows",
    )
    scrape_lookup = Lookup(candidates.distinct(), SCRAPE_KEY, weight="n_rows")
    numbered = add_group_row_numbers(
        scrape_lookup.pick_from(raw, ["row_id"]), SCRAPE_KEY, ["row_id"], "place"
    )
    n_numbered = scrape_lookup.table.agg(F.zeroifnull(F.sum("n_rows"))).first()[0]
    return diff_counts.join(
        _count_shared_rows(numbered, ["place", *RAW_FIELDS], n_numbered),
        pair_key,
        "left",
    ).selectExpr(
        *pair_key,
        "only_previous",
        "only_current",
        "only_previous = 0 AND n_shared <=> n_rows AS identical",
    )


def _count_shared_rows(df: DataFrame, columns: Sequence[str], n_rows: int) -> DataFrame:
    """Count the rows each scrape shares with ``previous_no``, the shop's latest earlier scrape containing them."""
    keys = [*SCRAPE_KEY, *columns]

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.select([*keys, "count_all"]).rename_columns(
                [*keys, "n"]
            ).to_batches()

    # Most rows in a split are distinct, so Spark's partial aggregation would spill. Per-batch counting never does.
    df = df.select(*keys)
    partial_counts = df.mapInArrow(
        count_per_batch, df.withColumn("n", F.lit(0).cast("bigint")).schema
    )
    n_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK + 2
    )
    row_counts = (
        partial_counts.repartition(n_tasks, "shop_id", *columns)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"))
    )
    window = Window.partitionBy("shop_id", *columns).orderBy("scrape_no")
    matched = row_counts.select(
        *SCRAPE_KEY,
        F.lag("scrape_no").over(window).alias("previous_no"),
        F.least("n", F.lag("n").over(window)).alias("n"),
    )
    by_pair = matched.filter("previous_no IS NOT NULL").groupBy(
        *SCRAPE_KEY, "previous_no"
    )
    return by_pair.agg(F.sum("n").alias("n_shared"))


def _count_unmatched_rows(signed: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    net_counts = signed.groupBy(*signed.drop("_sign").columns).agg(
        F.sum("_sign").alias("_surplus")
    )
    return net_counts.groupBy(*group_cols).agg(
        F.expr("zeroifnull(sum(greatest(_surplus, 0)))").alias("only_left"),
        F.expr("zeroifnull(sum(greatest(-_surplus, 0)))").alias("only_right"),
    )
