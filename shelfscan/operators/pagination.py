"""Follow next-page links from each category's first page, handling cycles and chains of any length.

Only URLs and counts are processed, never page content. Nearly all crawls are small enough to traverse within
one task after a single shuffle. Larger crawls use pointer doubling, with joins that double the jump distance on
each iteration, so a million-page chain takes twenty iterations and is distributed across all tasks.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfscan.concurrency import run_concurrently
from shelfscan.operators.extraction import is_listing
from shelfscan.operators.lookup import Lookup, split_by_group_size
from shelfscan.schemas import CHAIN_KEY, PAGE_KEY
from shelfscan.sources.scratch import materialize

# Limit on links times pages, which bounds both the buffered rows and the output rows when traversing one crawl.
MAX_WALK_STEPS = 50_000

_CHAIN_PAGE_SCHEMA = pa.schema(
    {
        "crawl_id": pa.int64(),
        "category_pos": pa.int32(),
        "page_no": pa.int32(),
        "category": pa.string(),
        "url": pa.string(),
        "n_items": pa.int32(),
        "items_before": pa.int64(),
    }
)


def follow_pagination(
    links: DataFrame, pages: DataFrame, max_walk_steps: int = MAX_WALK_STEPS
) -> DataFrame:
    """Return one row per page in each sidebar link's chain; ``items_before`` counts the cards on preceding pages.

    A chain stops before a page that is missing, failed to load, has no cards or was already visited.
    """
    edges = pages.where(is_listing()).select(*PAGE_KEY, "next_url", "n_items")
    graph = links.unionByName(edges, allowMissingColumns=True)
    estimated_steps = (F.count("category_pos") + 1) * (F.count("n_items") + 1)
    small_crawls, large_crawls = split_by_group_size(
        graph, ["crawl_id"], max_walk_steps, estimated_steps
    )
    chains = _follow_by_traversal(small_crawls)
    return (
        chains
        if large_crawls is None
        else chains.unionByName(_follow_by_pointer_doubling(materialize(large_crawls)))
    )


def _follow_by_traversal(graph: DataFrame) -> DataFrame:
    def traverse_crawls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        chain_pages = (
            page
            for _, crawl in groupby(rows, itemgetter("crawl_id"))
            for page in _traverse_chains(crawl)
        )
        for chunk in batched(chain_pages, 10_000):
            yield pa.RecordBatch.from_pylist(chunk, _CHAIN_PAGE_SCHEMA)

    partitioned = graph.repartition("crawl_id").sortWithinPartitions("crawl_id")
    return partitioned.mapInArrow(
        traverse_crawls, from_arrow_schema(_CHAIN_PAGE_SCHEMA)
    )


def _traverse_chains(crawl_rows: Iterable[dict]) -> Iterator[dict]:
    rows = list(crawl_rows)
    pages = {row["url"]: row for row in rows if row["category_pos"] is None}
    for link in (row for row in rows if row["category_pos"] is not None):
        url, visited, items_before = link["url"], set(), 0
        while url in pages and url not in visited:
            visited.add(url)
            n_items = pages[url]["n_items"]
            yield link | {
                "page_no": len(visited),
                "url": url,
                "n_items": n_items,
                "items_before": items_before,
            }
            url = pages[url]["next_url"]
            items_before = items_before + n_items


def _follow_by_pointer_doubling(graph: DataFrame) -> DataFrame:
    """Extend all chains by pointer doubling until no new pages are reached.

    After k iterations, ``reached`` holds the first 2^k URLs of each chain, and ``jumps`` maps each page
    to the URL 2^k links ahead. A revisited URL keeps its lowest page number, so cycles terminate.
    """
    edges = graph.where("category_pos IS NULL")
    first_pages = graph.where("category_pos IS NOT NULL AND url IS NOT NULL")
    reached = first_pages.selectExpr(
        *CHAIN_KEY, "category", "url", "1L AS page_no", "0L AS items_before"
    )
    hops = edges.selectExpr(
        *PAGE_KEY,
        "next_url AS target",
        "1L AS pages_passed",
        "bigint(n_items) AS items_passed",
    )
    jumps = Lookup(hops.where("target IS NOT NULL"), PAGE_KEY)
    previous_count = 0
    while (current_count := reached.count()) > previous_count:
        previous_count = current_count
        reached, jumps = run_concurrently(
            partial(_extend_chains, reached, jumps), partial(_double_jumps, jumps)
        )
    chain_pages = Lookup(edges.select(*PAGE_KEY, "n_items"), PAGE_KEY).join_to(
        reached, ["category_pos"]
    )
    return chain_pages.withColumn("page_no", F.col("page_no").cast("int")).select(
        _CHAIN_PAGE_SCHEMA.names
    )


def _extend_chains(reached: DataFrame, jumps: Lookup) -> DataFrame:
    jump_targets = jumps.join_to(reached, ["category_pos"]).selectExpr(
        *CHAIN_KEY,
        "category",
        "target AS url",
        "page_no + pages_passed AS page_no",
        "items_before + items_passed AS items_before",
    )
    visits = reached.unionByName(jump_targets).groupBy(*CHAIN_KEY, "category", "url")
    return materialize(
        visits.agg(
            F.min("page_no").alias("page_no"),
            F.min("items_before").alias("items_before"),
        )
    )


def _double_jumps(jumps: Lookup) -> Lookup:
    first_jumps = jumps.table.selectExpr(
        "crawl_id",
        "url AS origin",
        "target AS url",
        "pages_passed AS first_pages",
        "items_passed AS first_items",
    )
    doubled = jumps.join_to(first_jumps, ["origin"]).selectExpr(
        "crawl_id",
        "origin AS url",
        "target",
        "first_pages + pages_passed AS pages_passed",
        "first_items + items_passed AS items_passed",
    )
    return Lookup(doubled, PAGE_KEY)
