"""End-to-end jobs that save the output of every stage."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.operators import analytics
from shelfscan.plans import audit, etl, query_set, readback, reprocess, resume
from shelfscan.plans.outputs import Outputs
from shelfscan.plans.scrape import Scrape, read_raw_stage, save_raw_stage
from shelfscan.settings import (
    DEFAULT_LAYOUT,
    DEFAULT_QUOTA,
    DEFAULT_RULES,
    CleaningRules,
    Quota,
    SiteLayout,
)
from shelfscan.sources.catalogue import Catalogue
from shelfscan.sources.folders import exists
from shelfscan.sources.scratch import scratch_scope
from shelfscan.sources.tables import read_table, table_path

# By default, audits and reloads use settings that accept more rows than the standard ones.
_LOWER_CASE_RATINGS = ("one", "two", "three", "four", "five")
AUDIT_QUOTA = Quota(min_categories=4, min_rows=80)
AUDIT_LAYOUT = SiteLayout(card="article", availability="p.availability")
AUDIT_RULES = CleaningRules(
    more_rating_words=_LOWER_CASE_RATINGS,
    more_out_of_stock_phrases=("sold out", "ask at the till"),
)
RELOAD_RULES = CleaningRules(
    more_rating_words=_LOWER_CASE_RATINGS,
    more_in_stock_phrases=("instock",),
    more_out_of_stock_phrases=("sold out", "pre-order"),
)


def run_etl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quota: Quota = DEFAULT_QUOTA,
    rules: CleaningRules = DEFAULT_RULES,
    layout: SiteLayout = DEFAULT_LAYOUT,
    reuse: bool = False,
    raw_stage: str | None = None,
) -> DataFrame:
    """Scrape, clean, load, query and cross-check. Return the top books per category with the cross-check result."""
    cross_check = etl.run_etl(
        spark, data_dir, out_dir, quota, rules, layout, reuse, raw_stage
    ).check
    return cross_check.sql_ranking.withColumn("identical", F.lit(cross_check.identical))


def run_etl_from_saved_raw(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean, load, query and cross-check saved raw CSV files, and return the loaded books."""
    return analytics.join_categories(
        etl.run_etl_from_saved_raw(spark, data_dir, out_dir, rules).catalogue
    )


def audit_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quota: Quota = AUDIT_QUOTA,
    rules: CleaningRules = AUDIT_RULES,
    layout: SiteLayout = AUDIT_LAYOUT,
) -> DataFrame:
    """Save each fetched card's lineage under the given settings: the resulting book, or the step that drops it."""
    outputs = Outputs.of(spark, data_dir, out_dir)
    with scratch_scope(spark):
        return outputs.save_table(
            "card_audit",
            audit.trace_cards(Scrape.read(spark, data_dir, quota, layout), rules),
        )


def reprocess_raw_stage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = RELOAD_RULES,
    old_rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Reload raw rows into a new directory with new cleaning rules and return the books added, removed or changed.

    ``data_dir`` is a data directory with a ``raw_items`` table, or the ``raw`` directory saved by a previous run.
    """
    outputs = Outputs.of(spark, data_dir, out_dir)
    with scratch_scope(spark):
        has_raw_table = exists(spark, table_path(data_dir, "raw_items"))
        raw_df = (
            read_table(spark, data_dir, "raw_items")
            if has_raw_table
            else read_raw_stage(spark, data_dir)
        )
        return reprocess.reprocess(raw_df, outputs, old_rules, rules)


def scrape_catalogue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quota: Quota = DEFAULT_QUOTA,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Extract ordered raw rows from each crawl's pages and save them with a report of the failed crawls."""
    outputs = Outputs.of(spark, data_dir, out_dir)
    return save_raw_stage(Scrape.read(spark, data_dir, quota, layout), outputs)


def resume_raw_stage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quota: Quota = DEFAULT_QUOTA,
    layout: SiteLayout = DEFAULT_LAYOUT,
    reuse: bool = True,
) -> DataFrame:
    """Return the raw rows of all shops, scraping and saving only the shops that have no saved rows."""
    return resume.resume_raw_stage(
        read_table(spark, data_dir, "raw_files"),
        read_table(spark, data_dir, "crawls"),
        read_table(spark, data_dir, "fetched_pages"),
        Outputs.of(spark, data_dir, out_dir),
        reuse,
        quota,
        layout,
    )


def run_query_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    query_file: str | None = None,
) -> DataFrame:
    """Run the five standard SQL queries, or those in ``query_file``, save the results and return the manifest.

    Each query in the file follows a ``-- name: <name>`` header. End the header with ``numbered`` to preserve row order.
    """
    queries = query_set.STANDARD_QUERIES
    if query_file is not None:
        queries = query_set.parse_queries(Path(query_file).read_text(encoding="utf-8"))
    outputs = Outputs.of(spark, data_dir, out_dir)
    with scratch_scope(spark):
        return query_set.run_query_set(
            Catalogue.read(spark, data_dir), outputs, queries
        )


def readback_and_compare(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank books per category using SQL and the DataFrame API. Return both rankings and whether they match."""
    outputs = Outputs.of(spark, data_dir, out_dir)
    with scratch_scope(spark):
        return readback.readback_and_compare(
            Catalogue.read(spark, data_dir), outputs
        ).side_by_side()
