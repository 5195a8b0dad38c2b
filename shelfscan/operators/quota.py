"""Apply the quota to each crawl and flatten the selected product cards into ordered raw rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.operators.extraction import (
    FIRST_ERROR_STATUS,
    explode_with_position,
    with_index_url,
)
from shelfscan.operators.lookup import Lookup
from shelfscan.schemas import CHAIN_KEY, PAGE_KEY, RAW_FIELDS
from shelfscan.settings import DEFAULT_LAYOUT, DEFAULT_QUOTA, Quota, SiteLayout


def take_until_quota(
    links: DataFrame, chains: DataFrame, quota: Quota = DEFAULT_QUOTA
) -> DataFrame:
    """Flag as ``taken`` the shortest prefix of each crawl's links that meets both quota minimums, if one exists.

    Empty categories still count towards the quota. Each window partition holds one row per link on a single page.
    """
    chain_sizes = chains.groupBy(*CHAIN_KEY).agg(F.sum("n_items").alias("n_rows"))
    crawl_window = Window.partitionBy("crawl_id")
    position = F.col("category_pos")
    meets_quota = (position >= quota.min_categories) & (
        F.col("rows_so_far") >= quota.min_rows
    )
    cutoff = F.min(F.when(meets_quota, position)).over(crawl_window)
    return (
        links.join(chain_sizes, list(CHAIN_KEY), "left")
        .select(*CHAIN_KEY, "category", F.zeroifnull("n_rows").alias("n_rows"))
        .withColumn("rows_so_far", F.sum("n_rows").over(crawl_window.orderBy(position)))
        .withColumn("taken", F.coalesce(position <= cutoff, F.lit(False)))
    )


def crawl_outcomes(
    crawls: DataFrame,
    pages: DataFrame,
    flagged_links: DataFrame,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Classify each crawl as ``ok`` (with selected counts), ``quota_missed`` (with total counts) or ``no_index``."""
    index_pages = pages.filter(F.col("url").endswith(layout.index_page)).select(
        *PAGE_KEY, "status"
    )

    def get_value_at_cutoff_or_end(name: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("taken"), F.col(name))), F.max(name)).cast(
            "bigint"
        )

    totals = flagged_links.groupBy("crawl_id").agg(
        F.bool_or("taken").alias("has_cut"),
        get_value_at_cutoff_or_end("category_pos").alias("n_categories"),
        get_value_at_cutoff_or_end("rows_so_far").alias("n_rows"),
    )
    has_index = F.col("status") < FIRST_ERROR_STATUS
    outcome = (
        F.when(F.col("has_cut"), "ok")
        .when(has_index, "quota_missed")
        .otherwise("no_index")
    )
    return (
        with_index_url(crawls, layout)
        .join(index_pages, list(PAGE_KEY), "left")
        .join(totals, "crawl_id", "left")
        .select(
            "crawl_id", "shop_id", outcome.alias("outcome"), "n_categories", "n_rows"
        )
        .fillna(0, ["n_categories", "n_rows"])
    )


def select_taken_rows(
    pages: DataFrame, cards: DataFrame, chains: DataFrame, flagged_links: DataFrame
) -> DataFrame:
    """Return the cards of ``taken`` chains, with their link's category and a ``row_no`` aligned with ``rows_so_far``.

    ``cards`` holds the cards of each fetch and is only exploded for the selected pages. Each row number is the
    sum of three precomputed counts, so no sort is needed.
    """
    selected_links = flagged_links.filter("taken").selectExpr(
        *CHAIN_KEY, "rows_so_far - n_rows AS rows_before"
    )
    selected_pages = (
        Lookup(selected_links, CHAIN_KEY)
        .join_to(chains, ["page_no"])
        .join(pages.select(*PAGE_KEY, "fetch_id"), list(PAGE_KEY))
        .selectExpr(
            "fetch_id",
            "crawl_id",
            "category",
            "rows_before + items_before AS rows_before",
        )
    )
    page_lookup = Lookup(selected_pages, ["fetch_id"])
    selected_cards = page_lookup.pick_from(
        cards.select("fetch_id", "cards"), ["fetch_id"]
    ).dropDuplicates(["fetch_id"])
    exploded = explode_with_position(
        selected_cards.join(page_lookup.table, "fetch_id"), "cards", "item_pos"
    )
    return exploded.selectExpr(
        "crawl_id",
        "rows_before + item_pos AS row_no",
        *RAW_FIELDS,
        "fetch_id",
        "item_pos"
    )
