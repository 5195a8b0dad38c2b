"""Resume the scrape incrementally by shop: reuse saved raw rows and parse only the remaining shops' pages.

A shop's raw rows come from its latest accepted raw file (origin ``saved``), falling back to the stage written by
an earlier run of this job (``staged``). A shop with neither is ``scraped`` from its latest crawl.

Each run writes the shops it scrapes to a new numbered CSV folder, which is ignored until it is complete.
A run without reuse starts a new generation of these folders, atomically superseding all earlier ones.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.operators.extraction import parse_pages
from shelfscan.operators.lookup import Lookup
from shelfscan.operators.numbering import top_n
from shelfscan.plans.outputs import Outputs
from shelfscan.plans.scrape import Scrape
from shelfscan.schemas import RAW_FIELDS, RAW_SCHEMA
from shelfscan.settings import DEFAULT_LAYOUT, DEFAULT_QUOTA, Quota, SiteLayout
from shelfscan.sources.csv_stage import read_stage, save_stage
from shelfscan.sources.folders import list_complete_folders, parse_numeric_suffixes
from shelfscan.sources.raw_files import RawFiles, has_valid_header
from shelfscan.sources.scratch import materialize

_STAGE_SCHEMA = f"shop_id bigint, row_no bigint, origin_id bigint, {RAW_SCHEMA}"


@dataclass(frozen=True)
class ShopStages:
    """Versioned stage folders: ``full-<n>`` is a snapshot of every shop, and ``more-<n>`` adds shops incrementally."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read the latest full snapshot and all later increments, skipping incomplete folders."""
        names = list_complete_folders(self.spark, self.folder)
        latest_full = parse_numeric_suffixes("full-", names)[-1:]
        increments = [
            n
            for n in parse_numeric_suffixes("more-", names)
            if n > max(latest_full, default=0)
        ]
        paths = [f"{self.folder}/full-{n}" for n in latest_full] + [
            f"{self.folder}/more-{n}" for n in increments
        ]
        if not paths:
            return self.spark.createDataFrame([], _STAGE_SCHEMA).limit(0)
        return read_stage(self.spark, paths, _STAGE_SCHEMA)

    def save(self, df: DataFrame, replace: bool) -> DataFrame:
        """Write the next version, overwriting any partial output from an interrupted run, and read it back."""
        names = list_complete_folders(self.spark, self.folder)
        version = (
            max(
                parse_numeric_suffixes("full-", names)
                + parse_numeric_suffixes("more-", names),
                default=0,
            )
            + 1
        )
        path = f"{self.folder}/{'full' if replace else 'more'}-{version}"
        return save_stage(df, path)


def resume_raw_stage(
    files: DataFrame,
    crawls: DataFrame,
    fetches: DataFrame,
    outputs: Outputs,
    reuse: bool = True,
    quota: Quota = DEFAULT_QUOTA,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return every shop's raw rows, with their ``origin`` and the id of their source file or crawl as ``origin_id``."""
    stages = ShopStages(crawls.sparkSession, f"{outputs.folder}/shop_stages")
    latest_crawls = top_n(
        crawls, ["shop_id"], [F.desc("started_at"), F.desc("crawl_id")], 1
    ).drop("place")
    if not reuse:
        return _with_origin(
            stages.save(
                _scrape_crawls(latest_crawls, fetches, quota, layout), replace=True
            ),
            "scraped",
        )

    staged = stages.read()
    accepted_files = files.filter(has_valid_header()).selectExpr(
        "shop_id", "saved_at", "file_id AS chosen_file"
    )
    sources = accepted_files.unionByName(
        staged.select("shop_id").distinct(), allowMissingColumns=True
    )
    preferred_sources = top_n(
        sources, ["shop_id"], [F.desc_nulls_last("saved_at"), F.desc("chosen_file")], 1
    )
    source_lookup = Lookup(
        preferred_sources.select("shop_id", "chosen_file"), ["shop_id"]
    )

    pending_crawls = source_lookup.join_to(latest_crawls, ["crawl_id"], "left_anti")
    scraped = stages.save(
        _scrape_crawls(pending_crawls, fetches, quota, layout), replace=False
    )
    from_files = _read_file_rows(
        source_lookup.join_to(files, ["file_id"]).filter("file_id = chosen_file")
    )
    from_stages = source_lookup.join_to(staged, ["row_no"]).filter(
        "chosen_file IS NULL"
    )
    return (
        _with_origin(from_files, "saved")
        .union(_with_origin(from_stages, "staged"))
        .union(_with_origin(scraped, "scraped"))
    )


def _scrape_crawls(
    crawls: DataFrame, fetches: DataFrame, quota: Quota, layout: SiteLayout
) -> DataFrame:
    """Scrape only the given crawls. Pages from other crawls are filtered out as they are read."""
    crawl_lookup = Lookup(crawls.select("crawl_id", "shop_id"), ["crawl_id"])
    matching_fetches = crawl_lookup.pick_from(fetches, ["fetch_id"])
    raw_df = Scrape(
        crawls, materialize(parse_pages(matching_fetches, layout)), quota, layout
    ).rows()
    return crawl_lookup.join_to(raw_df, ["row_no"]).selectExpr(
        "shop_id", "row_no", "crawl_id AS origin_id", *RAW_FIELDS
    )


def _read_file_rows(files: DataFrame) -> DataFrame:
    """Parse the files and renumber their rows to close gaps from rejected records. Each window partition is one file."""
    row_no = (
        F.row_number()
        .over(Window.partitionBy("file_id").orderBy("record_no"))
        .cast("bigint")
    )
    return (
        RawFiles.of_texts(files, "shop_id")
        .rows()
        .withColumns({"row_no": row_no, "origin_id": F.col("file_id")})
    )


def _with_origin(df: DataFrame, origin: str) -> DataFrame:
    return df.select(
        "shop_id", "row_no", F.lit(origin).alias("origin"), "origin_id", *RAW_FIELDS
    )
