"""Streaming jobs that process fetched pages."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfscan.operators.extraction import (
    PARSED_PAGE_SCHEMA,
    extract_cards_per_fetch,
    get_latest_fetches,
    explode_with_position,
    parse_pages,
    is_successful_fetch,
)
from shelfscan.plans.scrape import Scrape
from shelfscan.schemas import CARD_FIELDS, CARD_SCHEMA, PAGE_KEY, RAW_SCHEMA
from shelfscan.settings import DEFAULT_LAYOUT, DEFAULT_QUOTA, Quota, SiteLayout
from shelfscan.sources.scratch import materialize
from shelfscan.streaming.job import StreamJob, for_each_batch
from shelfscan.streaming.tables import KeyedTable


def deduplicate_fetches(fetches: DataFrame) -> DataFrame:
    """Deduplicate by ``fetch_id``, however late a duplicate arrives. Only the ids are kept in state.

    Streaming deduplication has no partial aggregation, so each Arrow batch is deduplicated before the shuffle.
    Otherwise every copy of a frequently redelivered fetch would go to the same task, causing skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["fetch_id"].to_numpy(), return_index=True)[1]
            )

    return fetches.mapInArrow(deduplicate_batches, fetches.schema).dropDuplicates(
        ["fetch_id"]
    )


class ExtractItems(StreamJob):
    """Appends the product cards of each successful fetch to a table, exactly once."""

    SCHEMA = f"fetch_id bigint, item_pos int, crawl_id bigint, fetched_at timestamp, {CARD_SCHEMA}"

    def __init__(
        self, spark: SparkSession, out_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
    ):
        super().__init__(spark, out_dir)
        self.layout = layout
        self.path = f"{out_dir}/cards"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        pages = deduplicate_fetches(
            extract_cards_per_fetch(stream_df, ["crawl_id", "fetched_at"], self.layout)
        )
        cards = explode_with_position(pages, "cards", "item_pos")
        rows = cards.select(
            "fetch_id", "item_pos", "crawl_id", "fetched_at", *CARD_FIELDS
        )
        return rows.writeStream.format("parquet").option("path", self.path)

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)


class FetchHealth(StreamJob):
    """Counts successful, timed-out and other fetches per shop and hour."""

    SCHEMA = "shop_id bigint, window_start timestamp, n_fetches bigint, n_ok bigint, n_timeouts bigint, n_other bigint"

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.counts = KeyedTable(
            spark, f"{out_dir}/fetch_health", self.SCHEMA, ["shop_id", "window_start"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        fetches = deduplicate_fetches(
            stream_df.select("fetch_id", "shop_id", "fetched_at", "status")
        )
        windowed = fetches.select(
            "*", F.window("fetched_at", "1 hour")["start"].alias("window_start")
        )
        counts = windowed.groupBy("shop_id", "window_start").agg(
            F.count("*").alias("n_fetches"),
            F.count_if(is_successful_fetch()).alias("n_ok"),
            F.count_if(F.isnull("status")).alias("n_timeouts"),
            F.count_if(F.isnotnull("status") & ~is_successful_fetch()).alias("n_other"),
        )
        return for_each_batch(counts, self.counts.replace)

    def result(self) -> DataFrame:
        return self.counts.read()


class ScrapeCatalogue(StreamJob):
    """Keeps each crawl's raw rows up to date.

    Any page can extend a pagination chain, shift the quota cutoff or retract rows. Parsed pages are therefore
    stored, and a crawl is recomputed from them when it gets a new page or a newer fetch. Redeliveries are ignored.
    """

    SCHEMA = f"crawl_id bigint, row_no bigint, {RAW_SCHEMA}"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        crawls: DataFrame,
        quota: Quota = DEFAULT_QUOTA,
        layout: SiteLayout = DEFAULT_LAYOUT,
    ):
        super().__init__(spark, out_dir)
        self.crawls = crawls
        self.quota = quota
        self.layout = layout
        self.pages = KeyedTable(
            spark, f"{out_dir}/parsed_pages", PARSED_PAGE_SCHEMA, PAGE_KEY
        )
        self.rows = KeyedTable(spark, f"{out_dir}/raw", self.SCHEMA, ["crawl_id"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(parse_pages(stream_df, self.layout), self._scrape_again)

    def _scrape_again(self, parsed: DataFrame, batch_id: int) -> None:
        latest = materialize(get_latest_fetches(parsed))
        stored = self.pages.rows_of(latest.select(*PAGE_KEY), batch_id).selectExpr(
            *PAGE_KEY, "fetch_id AS stored_id"
        )
        updates = latest.join(stored, list(PAGE_KEY), "left").filter(
            "stored_id IS NULL OR stored_id < fetch_id"
        )
        changed_crawls = self.pages.replace(updates.drop("stored_id"), batch_id).select(
            "crawl_id"
        )
        if changed_crawls.isEmpty():
            return
        pages = self.pages.rows_of(changed_crawls, batch_id + 1)
        self.rows.replace(
            Scrape(self.crawls, pages, self.quota, self.layout).rows(),
            batch_id,
            cleared=changed_crawls,
        )

    def result(self) -> DataFrame:
        return self.rows.read()
