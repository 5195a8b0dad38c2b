"""Detect silent data loss in a scrape: broken pagination chains, unreachable pages and markup changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.markup import cards_in
from shelfscan.operators.extraction import (
    is_listing,
    build_link_graph,
    is_successful_fetch,
    with_index_url,
)
from shelfscan.operators.lookup import Lookup
from shelfscan.schemas import CHAIN_KEY, PAGE_KEY
from shelfscan.settings import DEFAULT_LAYOUT, SiteLayout

_MISSING_COUNTS = {
    "no_title": "title",
    "no_price": "price",
    "no_rating": "star_rating",
    "no_availability": "availability",
}


def get_chain_stop_reasons(
    links: DataFrame, chains: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return the reason each pagination chain ended and the ``stop_url`` it could not follow."""
    chain_ends = chains.groupBy(*CHAIN_KEY).agg(
        F.max("page_no").alias("n_pages"), F.max_by("url", "page_no").alias("url")
    )
    last_pages = chain_ends.join(
        pages.select(*PAGE_KEY, "has_next", "next_url"), list(PAGE_KEY)
    ).drop("url")
    stop_urls = links.join(last_pages, list(CHAIN_KEY), "left").selectExpr(
        *CHAIN_KEY,
        "coalesce(n_pages, 0) AS n_pages",
        "has_next",
        "if(n_pages IS NULL, url, next_url) AS url",
    )
    # A chain only rejects a successfully fetched page with cards if it has already visited that page.
    reason = (
        F.when(~F.col("has_next"), "last_page")
        .when(F.isnull("url"), "no_href")
        .when(F.isnull("fetch_id"), "not_fetched")
        .when(is_listing(), "cycle")
        .when(is_successful_fetch(), "no_cards")
        .otherwise("bad_status")
    )
    stop_pages = stop_urls.join(
        pages.select(*PAGE_KEY, "fetch_id", "status", "n_items"), list(PAGE_KEY), "left"
    )
    return stop_pages.select(
        *CHAIN_KEY, "n_pages", reason.alias("reason"), F.col("url").alias("stop_url")
    )


def find_unreachable_pages(
    crawls: DataFrame,
    chains: DataFrame,
    pages: DataFrame,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the listing pages of known crawls that are not in any pagination chain, excluding index pages."""
    unreachable = pages.filter(is_listing()).select(*PAGE_KEY, "fetch_id", "n_items")
    unreachable = unreachable.join(chains, list(PAGE_KEY), "left_anti")
    crawl_lookup = Lookup(
        with_index_url(crawls, layout).selectExpr("crawl_id", "url AS index_url"),
        ["crawl_id"],
    )
    return (
        crawl_lookup.join_to(unreachable, ["url"])
        .filter("url != index_url")
        .drop("index_url")
    )


def build_refetch_frontier(
    crawls: DataFrame,
    pages: DataFrame,
    fetches: DataFrame,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return each crawl's index, category and next pages that were never fetched or whose latest fetch failed."""
    crawl_lookup = Lookup(
        with_index_url(crawls, layout).select(*PAGE_KEY), ["crawl_id"]
    )
    target_urls = crawl_lookup.table.union(
        build_link_graph(crawls, pages, layout).select("crawl_id", "target_url")
    ).distinct()
    attempts = (
        fetches.select(*PAGE_KEY, "fetch_id", "status")
        .distinct()
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("n_attempts"),
            F.max_by("status", "fetch_id").alias("status"),
        )
    )
    pending = target_urls.join(attempts, list(PAGE_KEY), "left").filter(
        ~is_successful_fetch()
    )
    frontier = pending.selectExpr(
        *PAGE_KEY, "coalesce(n_attempts, 0) AS n_attempts", "status AS last_status"
    )
    return crawl_lookup.join_to(frontier, ["url"], "left_semi")


def card_field_coverage(
    fetches: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Count each shop's successfully fetched pages, their product cards, and the cards missing each field."""
    cards = cards_in(F.when(is_successful_fetch(), F.col("html")), layout)
    parsed = fetches.select(
        "shop_id",
        "fetch_id",
        is_successful_fetch().alias("served"),
        cards.alias("cards"),
    )
    per_fetch = parsed.select(
        "shop_id",
        "fetch_id",
        "served",
        F.size("cards").alias("n_cards"),
        *(
            _count_cards_missing(field).alias(name)
            for name, field in _MISSING_COUNTS.items()
        ),
    ).distinct()
    return per_fetch.groupBy("shop_id").agg(
        F.count_if("served").alias("n_pages"),
        F.expr("count_if(served AND n_cards = 0)").alias("n_empty_pages"),
        *(F.sum(name).alias(name) for name in ("n_cards", *_MISSING_COUNTS)),
    )


def _count_cards_missing(field: str) -> Column:
    return F.size(F.filter("cards", lambda card: card[field].isNull()))
