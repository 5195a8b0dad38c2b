"""Extract tables of links and product cards from fetched pages.

Pages are parsed map-side. Duplicate deliveries and superseded attempts are removed afterwards, so only the
extracted content is shuffled, which is a small fraction of the HTML.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.links import build_category_url, index_url, build_next_page_url
from shelfscan.functions.markup import cards_in, parse_page_content, parse_links
from shelfscan.operators.lookup import Lookup
from shelfscan.schemas import CARD_SCHEMA, PAGE_KEY
from shelfscan.settings import DEFAULT_LAYOUT, SiteLayout

STATUS_OK = 200
FIRST_ERROR_STATUS = 400

PARSED_PAGE_SCHEMA = (
    "crawl_id bigint, url string, fetch_id bigint, status int, n_items int, has_next boolean, next_url string, "
    f"cards array<struct<{CARD_SCHEMA}>>, sidebar array<struct<text string, href string>>"
)


def is_successful_fetch() -> Column:
    """Return whether a fetch has status 200. Never null: a timeout counts as a failure."""
    return F.col("status").eqNullSafe(STATUS_OK)


def is_listing() -> Column:
    """Return whether a parsed page can be part of a pagination chain: it has status 200 and at least one card."""
    return is_successful_fetch() & (F.col("n_items") > 0)


def explode_with_position(
    df: DataFrame, array_col: str, position_col: str
) -> DataFrame:
    """Explode an array of structs into one row per element, with its fields and 1-based position."""
    other_cols = [name for name in df.columns if name != array_col]
    exploded = df.select(*other_cols, F.posexplode(array_col))
    return exploded.select(*other_cols, (F.col("pos") + 1).alias(position_col), "col.*")


def extract_links(pages: DataFrame, selector: str) -> DataFrame:
    """Return one row per ``html`` element matching the selector, with ``link_pos``, ``link_text`` and ``href``."""
    links = pages.withColumn("links", parse_links(pages["html"], selector)).drop("html")
    return explode_with_position(links, "links", "link_pos").withColumnRenamed(
        "text", "link_text"
    )


def extract_cards_per_fetch(
    fetches: DataFrame, keep_cols: Sequence[str], layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return ``fetch_id``, ``keep_cols`` and ``cards`` for every successful fetch row, without deduplicating."""
    return fetches.filter(is_successful_fetch()).select(
        "fetch_id", *keep_cols, cards_in(F.col("html"), layout).alias("cards")
    )


def extract_listing_items(
    fetches: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per product card of each distinct successful fetch."""
    pages = extract_cards_per_fetch(fetches, PAGE_KEY, layout).dropDuplicates(
        ["fetch_id"]
    )
    return explode_with_position(pages, "cards", "item_pos")


def resolve_next_links(
    fetches: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the raw href and absolute URL of the first next link, for each distinct successful fetch with one."""
    first_link = F.get(parse_links(F.col("html"), layout.next_link), 0)
    return (
        fetches.filter(is_successful_fetch())
        .select("fetch_id", *PAGE_KEY, first_link.alias("link"))
        .filter("link IS NOT NULL")
        .select("fetch_id", *PAGE_KEY, F.col("link.href").alias("next_href"))
        .distinct()
        .withColumn("next_url", build_next_page_url(F.col("url"), F.col("next_href")))
    )


def parse_pages(
    fetches: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT, with_cards: bool = True
) -> DataFrame:
    """Replace the HTML of every fetch row with its parsed content.

    ``has_next`` indicates a next link, which may still lack an href. ``sidebar`` is only extracted from
    candidate index pages, and error pages are not parsed at all. If ``with_cards`` is false,
    cards are counted but not extracted.
    """
    html = F.when(F.col("status") < FIRST_ERROR_STATUS, F.col("html"))
    content = parse_page_content(
        html, F.col("url").endswith(layout.index_page), with_cards, layout
    )
    next_link = F.get("content.next_links", 0)
    return fetches.select(
        *PAGE_KEY, "fetch_id", "status", content.alias("content")
    ).select(
        *PAGE_KEY,
        "fetch_id",
        "status",
        "content.n_items",
        next_link.isNotNull().alias("has_next"),
        build_next_page_url(F.col("url"), next_link["href"]).alias("next_url"),
        "content.cards",
        "content.sidebar",
    )


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the row with the highest ``fetch_id`` per crawl and URL, even if only an earlier fetch succeeded."""
    other_cols = [name for name in fetches.columns if name not in PAGE_KEY]
    latest = fetches.groupBy(*PAGE_KEY).agg(
        F.max_by(F.struct(*other_cols), "fetch_id").alias("last")
    )
    return latest.select(*PAGE_KEY, "last.*")


def with_index_url(crawls: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Add the ``url`` of each crawl's index page."""
    return crawls.withColumn("url", index_url(crawls["base_url"], layout))


def parse_index_pages(
    crawls: DataFrame, fetches: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Parse only the latest fetch of each crawl's index page, for callers that do not need listing pages.

    The fetches are selected without reading any HTML, and all other pages are filtered out map-side.
    """
    candidates = fetches.filter(F.col("url").endswith(layout.index_page))
    latest = candidates.groupBy(*PAGE_KEY).agg(F.max("fetch_id").alias("fetch_id"))
    index_fetch_ids = latest.join(
        with_index_url(crawls, layout), list(PAGE_KEY), "left_semi"
    ).select("fetch_id")
    index_pages = Lookup(index_fetch_ids, ["fetch_id"]).pick_from(
        candidates, ["fetch_id"]
    )
    return parse_pages(
        index_pages.dropDuplicates(["fetch_id"]), layout, with_cards=False
    )


def extract_category_links(
    crawls: DataFrame, pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract each crawl's index page sidebar links and their positions, from parsed pages with one row per URL."""
    sidebars = pages.select(*PAGE_KEY, "sidebar").join(
        with_index_url(crawls, layout), list(PAGE_KEY)
    )
    links = explode_with_position(
        sidebars.select("crawl_id", "base_url", "sidebar"), "sidebar", "category_pos"
    )
    url = build_category_url(links["base_url"], links["href"], layout)
    return links.select(
        "crawl_id", "category_pos", links["text"].alias("category"), url.alias("url")
    )


def build_link_graph(
    crawls: DataFrame, pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return every link a scrape could follow, with its absolute ``target_url``.

    Includes the ``category`` links of index pages and the ``next`` links of listing pages.
    """
    sidebars = pages.select(*PAGE_KEY, "sidebar").join(
        with_index_url(crawls, layout), list(PAGE_KEY)
    )
    hrefs = sidebars.select(
        *PAGE_KEY, "base_url", F.explode("sidebar.href").alias("href")
    )
    target_url = build_category_url(hrefs["base_url"], hrefs["href"], layout)
    category_links = hrefs.select(
        *PAGE_KEY, F.lit("category").alias("link_kind"), target_url.alias("target_url")
    )
    next_links = pages.filter(is_listing()).select(*PAGE_KEY, F.lit("next"), "next_url")
    return category_links.union(next_links).filter("target_url IS NOT NULL")
