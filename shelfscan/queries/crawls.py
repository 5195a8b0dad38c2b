"""Entry points for individual scrape steps and crawl audits."""

from pyspark.sql import DataFrame, SparkSession

from shelfscan.operators import crawl_audit, extraction
from shelfscan.plans.outputs import Outputs
from shelfscan.plans.scrape import Scrape
from shelfscan.schemas import CARD_FIELDS, PAGE_KEY
from shelfscan.settings import DEFAULT_LAYOUT, DEFAULT_QUOTA, Quota, SiteLayout
from shelfscan.sources.tables import read_table, repartition_if_few_splits


def extract_category_links(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract each crawl's sidebar categories in order, with their first-page URLs."""
    crawls = read_table(spark, data_dir, "crawls")
    index_pages = extraction.parse_index_pages(
        crawls, read_table(spark, data_dir, "fetched_pages"), layout
    )
    return extraction.extract_category_links(crawls, index_pages, layout)


def extract_listing_items(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract the title, price, rating word and availability of each product card on successfully fetched pages."""
    cards = extraction.extract_listing_items(_read_fetches(spark, data_dir), layout)
    return cards.select("fetch_id", "item_pos", *PAGE_KEY, *CARD_FIELDS)


def extract_links_by_selector(
    spark: SparkSession, data_dir: str, selector: str = "nav ul li a"
) -> DataFrame:
    """Extract links matching a CSS selector from the ``pages`` table, for sites with different markup."""
    return extraction.extract_links(
        repartition_if_few_splits(read_table(spark, data_dir, "pages").drop("url")),
        selector,
    )


def resolve_next_links(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return pagination edges by resolving each successfully fetched page's next link to an absolute URL."""
    return extraction.resolve_next_links(_read_fetches(spark, data_dir), layout)


def resolve_links(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Build each crawl's link graph from the category and next links of its latest fetches, as absolute URLs."""
    scrape = _read_scrape(spark, data_dir, layout)
    return extraction.build_link_graph(scrape.crawls, scrape.pages, layout)


def follow_pagination(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the numbered pages in each sidebar link's pagination chain."""
    return _read_scrape(spark, data_dir, layout).chains.drop("items_before")


def take_until_quota(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quota: Quota = DEFAULT_QUOTA,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Flag the categories selected to meet each crawl's quota and save a report of the failed crawls."""
    outputs = Outputs.of(spark, data_dir, out_dir)
    scrape = _read_scrape(spark, data_dir, layout, quota)
    outputs.save_report("failed_crawls", scrape.failures())
    return scrape.marked_links


def crawl_outcomes(
    spark: SparkSession,
    data_dir: str,
    quota: Quota = DEFAULT_QUOTA,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the scrape outcome of each crawl with its category and row counts."""
    return _read_scrape(spark, data_dir, layout, quota).outcomes()


def chain_stop_reasons(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Report why each category's pagination stopped, to identify truncated categories."""
    scrape = _read_scrape(spark, data_dir, layout)
    return crawl_audit.get_chain_stop_reasons(scrape.links, scrape.chains, scrape.pages)


def unreachable_pages(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find fetched listing pages that are not scraped because no pagination chain reaches them."""
    scrape = _read_scrape(spark, data_dir, layout)
    return crawl_audit.find_unreachable_pages(
        scrape.crawls, scrape.chains, scrape.pages, layout
    )


def refetch_frontier(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the URLs that an interrupted or failed crawl still needs to fetch."""
    scrape = _read_scrape(spark, data_dir, layout)
    fetches = read_table(spark, data_dir, "fetched_pages")
    return crawl_audit.build_refetch_frontier(
        scrape.crawls, scrape.pages, fetches, layout
    )


def card_field_coverage(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Report how often each card field is missing per shop, to detect markup changes."""
    return crawl_audit.card_field_coverage(_read_fetches(spark, data_dir), layout)


def _read_scrape(
    spark: SparkSession, data_dir: str, layout: SiteLayout, quota: Quota = DEFAULT_QUOTA
) -> Scrape:
    return Scrape.read(spark, data_dir, quota, layout, with_cards=False)


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_splits(read_table(spark, data_dir, "fetched_pages"))
