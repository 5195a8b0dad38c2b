"""Scrape plan: transform the fetched pages of multiple crawls into a single ordered raw stage."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.concurrency import run_concurrently
from shelfscan.operators.extraction import (
    extract_category_links,
    get_latest_fetches,
    parse_pages,
)
from shelfscan.operators.numbering import add_exclusive_prefix_sum
from shelfscan.operators.pagination import follow_pagination
from shelfscan.operators.quota import (
    crawl_outcomes,
    take_until_quota,
    select_taken_rows,
)
from shelfscan.plans.outputs import Outputs
from shelfscan.schemas import RAW_FIELDS, RAW_SCHEMA
from shelfscan.settings import DEFAULT_LAYOUT, DEFAULT_QUOTA, Quota, SiteLayout
from shelfscan.sources.csv_stage import read_stage, save_stage
from shelfscan.sources.folders import is_complete
from shelfscan.sources.scratch import materialize
from shelfscan.sources.tables import read_table, repartition_if_few_splits

RAW_STAGE_SCHEMA = f"row_id bigint, crawl_id bigint, {RAW_SCHEMA}"


@dataclass
class Scrape:
    """Scrape steps over the materialized ``parsed`` fetches. Intermediate results are computed lazily and cached."""

    crawls: DataFrame
    parsed: DataFrame
    quota: Quota = DEFAULT_QUOTA
    layout: SiteLayout = DEFAULT_LAYOUT

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        quota: Quota = DEFAULT_QUOTA,
        layout: SiteLayout = DEFAULT_LAYOUT,
        with_cards: bool = True,
    ) -> "Scrape":
        """Build a scrape of all crawls in ``data_dir``, parsing the HTML in a single pass.

        ``with_cards`` is only required for extracting the raw rows.
        """
        parsed = parse_pages(
            repartition_if_few_splits(read_table(spark, data_dir, "fetched_pages")),
            layout,
            with_cards,
        )
        return cls(
            read_table(spark, data_dir, "crawls"), materialize(parsed), quota, layout
        )

    @cached_property
    def pages(self) -> DataFrame:
        """The latest fetch of each URL, without the ``cards`` column."""
        return materialize(get_latest_fetches(self.parsed.drop("cards")))

    @cached_property
    def links(self) -> DataFrame:
        """The sidebar category links of each crawl."""
        return materialize(extract_category_links(self.crawls, self.pages, self.layout))

    @cached_property
    def chains(self) -> DataFrame:
        """The pagination chain of each category link."""
        return materialize(follow_pagination(self.links, self.pages))

    @cached_property
    def marked_links(self) -> DataFrame:
        """The category links with their row counts and a flag for those selected to meet the quota."""
        return materialize(take_until_quota(self.links, self.chains, self.quota))

    def outcomes(self) -> DataFrame:
        """Return the outcome of each crawl with its category and row counts."""
        return crawl_outcomes(self.crawls, self.pages, self.marked_links, self.layout)

    def failures(self) -> DataFrame:
        """Return the outcomes of failed crawls, which produce no rows."""
        return self.outcomes().filter("outcome != 'ok'")

    def rows(self) -> DataFrame:
        """Return the raw rows, numbered by ``row_no`` within each crawl."""
        return select_taken_rows(
            self.pages, self.parsed, self.chains, self.marked_links
        ).drop("fetch_id", "item_pos")

    def traced_rows(self) -> DataFrame:
        """Return the raw rows with a global ``row_id`` and the source card's ``fetch_id`` and ``item_pos``."""
        taken_links = self.marked_links.filter("taken")
        crawl_totals = taken_links.groupBy("crawl_id").agg(
            F.sum("n_rows").alias("total")
        )
        with_offsets = taken_links.join(
            add_exclusive_prefix_sum(crawl_totals, ["crawl_id"], "total", "earlier"),
            "crawl_id",
        )
        links = with_offsets.withColumn(
            "rows_so_far", F.col("earlier") + F.col("rows_so_far")
        )
        return select_taken_rows(
            self.pages, self.parsed, self.chains, links
        ).withColumnRenamed("row_no", "row_id")

    def counts(self) -> DataFrame:
        """Return a single row with the raw row count and distinct category count."""
        return self.marked_links.filter("taken AND n_rows > 0").agg(
            F.zeroifnull(F.sum("n_rows")).alias("raw_rows"),
            F.count_distinct("category").alias("raw_categories"),
        )


def save_raw_stage(scrape: Scrape, outputs: Outputs) -> DataFrame:
    """Save the raw rows, numbered by ``row_id`` across all crawls, and return them as extracted.

    The stage is written after its reports, so a complete stage implies that the whole scrape finished.
    """
    failures = scrape.failures()
    counts = scrape.counts()
    raw_df, _, _ = run_concurrently(
        lambda: materialize(
            scrape.traced_rows().select("row_id", "crawl_id", *RAW_FIELDS)
        ),
        lambda: outputs.save_report("failed_crawls", failures),
        lambda: outputs.save_report("scrape_counts", counts),
    )
    save_stage(raw_df, outputs.raw_stage)
    return raw_df


def read_raw_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a complete raw stage and materialize it as a scratch table so that it is parsed only once."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"there is no complete raw stage at {path}")
    return materialize(read_stage(spark, path, RAW_STAGE_SCHEMA))
