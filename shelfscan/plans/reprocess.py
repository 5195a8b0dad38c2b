"""Reprocess saved raw rows with new cleaning rules, and report the resulting changes to the books."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.concurrency import run_concurrently
from shelfscan.functions.fields import parse_availability, parse_rating
from shelfscan.operators.cleaning import (
    FillValues,
    clean_items,
    is_valid_row,
    compute_median_fill_values,
    parse_fields,
)
from shelfscan.operators.modeling import to_catalogue, build_dimension
from shelfscan.operators.numbering import (
    IdBitmap,
    bucket_bitmap_aggregates,
    id_bucket,
    add_row_numbers_by_id,
)
from shelfscan.plans.clean import save_clean_stage
from shelfscan.plans.outputs import Outputs
from shelfscan.schemas import RAW_FIELDS
from shelfscan.settings import CleaningRules
from shelfscan.sources.scratch import materialize


def reprocess(
    raw_df: DataFrame,
    outputs: Outputs,
    old_rules: CleaningRules,
    new_rules: CleaningRules,
) -> DataFrame:
    """Save the clean stage and both tables using ``new_rules``, and their ``differences`` from an ``old_rules`` load.

    All rows contribute to each load's medians and keys, but only rows that can differ are joined for comparison.
    The raw rows are scanned four times: to aggregate statistics, to select those rows, and for each of two full outputs.
    """
    stats, candidates = run_concurrently(
        lambda: materialize(
            _aggregate_load_stats(raw_df, {"old": old_rules, "new": new_rules})
        ),
        lambda: materialize(
            raw_df.filter(_can_differ(raw_df, old_rules, new_rules)).select(
                "row_id", *RAW_FIELDS
            )
        ),
    )
    old_fills, new_fills, old_ids, new_ids, dimension = run_concurrently(
        lambda: _fill_values(stats, "old", old_rules),
        lambda: _fill_values(stats, "new", new_rules),
        lambda: _valid_id_bitmap(stats, "old"),
        lambda: _valid_id_bitmap(stats, "new"),
        lambda: build_dimension(stats.filter("category IS NOT NULL AND new._n > 0")),
    )
    clean_df = save_clean_stage(raw_df, outputs, new_rules, fills=new_fills).rows
    to_catalogue(
        add_row_numbers_by_id(clean_df, ["row_id"], "book_id", new_ids), dimension
    ).save(outputs.folder)
    old_df = add_row_numbers_by_id(
        clean_items(candidates, old_rules, old_fills), ["row_id"], "book_id", old_ids
    )
    new_df = add_row_numbers_by_id(
        clean_items(candidates, new_rules, new_fills), ["row_id"], "book_id", new_ids
    )
    return outputs.save_table("differences", diff_loads(old_df, new_df))


def _aggregate_load_stats(
    raw_df: DataFrame, rules_by_load: dict[str, CleaningRules]
) -> DataFrame:
    """Aggregate the raw rows over four grouping sets: price, the combination of the loads' ratings, category, id bucket.

    Keys outside a row's grouping set are null. ``n_rows`` counts all raw rows in the group, and each load's column
    holds the ``bucket_bitmap_aggregates`` of the rows valid in that load. Price parsing does not depend on the rules.
    """
    df = raw_df.withColumn("_bucket", id_bucket("row_id"))
    for load, rules in rules_by_load.items():
        df = parse_fields(df, rules).withColumns(
            {f"{load}_rating": F.col("rating"), f"in_{load}": is_valid_row()}
        )
    grouping_sets = [
        ["price_gbp"],
        [f"{load}_rating" for load in rules_by_load],
        ["category"],
        ["_bucket"],
    ]
    return df.groupingSets(grouping_sets, *chain(*grouping_sets)).agg(
        (F.grouping("_bucket") == 0).alias("is_bucket"),
        F.count("*").alias("n_rows"),
        *(
            F.struct(*bucket_bitmap_aggregates("row_id", F.col(f"in_{load}"))).alias(
                load
            )
            for load in rules_by_load
        ),
    )


def _fill_values(stats: DataFrame, load: str, rules: CleaningRules) -> FillValues:
    return compute_median_fill_values(
        stats.withColumnRenamed(f"{load}_rating", "rating"), rules, copies="n_rows"
    )


def _valid_id_bitmap(stats: DataFrame, load: str) -> IdBitmap:
    return IdBitmap(
        stats.filter("is_bucket").select("_bucket", f"{load}.*").filter("_n > 0")
    )


def _can_differ(
    raw_df: DataFrame, old_rules: CleaningRules, new_rules: CleaningRules
) -> Column:
    """Return a predicate that is false when both rule sets parse the same stock status and the same non-null rating.

    An unparseable rating can still differ, because each load imputes its own median.
    """
    old_rating, new_rating = (
        parse_rating(raw_df["star_rating"], rules) for rules in (old_rules, new_rules)
    )
    old_stock, new_stock = (
        parse_availability(raw_df["availability"], rules)
        for rules in (old_rules, new_rules)
    )
    return ~(
        (old_rating == new_rating).eqNullSafe(True) & old_stock.eqNullSafe(new_stock)
    )


def diff_loads(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the clean rows that are ``gained``, ``lost``, or ``changed`` in rating or stock status.

    A different ``book_id`` alone does not count as a change.
    """

    def to_struct(df: DataFrame, name: str) -> DataFrame:
        fields = (
            "title",
            "category",
            "price_gbp",
            "book_id",
            "rating",
            F.col("in_stock").cast("int").alias("in_stock"),
        )
        return df.select("row_id", F.struct(*fields).alias(name))

    joined = to_struct(old_df, "old").join(to_struct(new_df, "new"), "row_id", "full")
    return joined.filter(
        "NOT (old.rating <=> new.rating AND old.in_stock <=> new.in_stock)"
    ).selectExpr(
        "row_id",
        "CASE WHEN old IS NULL THEN 'gained' WHEN new IS NULL THEN 'lost' ELSE 'changed' END AS change_type",
        *(
            f"coalesce(new.{name}, old.{name}) AS {name}"
            for name in ("title", "category", "price_gbp")
        ),
        *(
            f"{load}.{name} AS {load}_{name}"
            for name in ("book_id", "rating", "in_stock")
            for load in ("old", "new")
        ),
    )
