"""The end-to-end ETL job: raw stage, clean stage, normalized tables, query results and the cross-check.

Each stage overwrites its own output, so rerunning the job recovers from an interruption at any point.
The CSV stages are for manual inspection and later runs; a run itself works from one Parquet copy of the raw rows.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.concurrency import run_concurrently
from shelfscan.operators.modeling import normalize
from shelfscan.plans.clean import save_clean_stage
from shelfscan.plans.outputs import Outputs
from shelfscan.plans.query_set import STANDARD_QUERIES, save_manifest, save_results
from shelfscan.plans.readback import RANKING_QUERY, CrossCheck, cross_check
from shelfscan.plans.scrape import Scrape, read_raw_stage, save_raw_stage
from shelfscan.schemas import RECORD_KEY
from shelfscan.settings import (
    DEFAULT_LAYOUT,
    DEFAULT_QUOTA,
    DEFAULT_RULES,
    CleaningRules,
    Quota,
    SiteLayout,
)
from shelfscan.sources.catalogue import Catalogue
from shelfscan.sources.folders import is_complete
from shelfscan.sources.raw_files import RawFiles
from shelfscan.sources.scratch import materialize, scratch_scope
from shelfscan.sources.tables import table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EtlResult:
    """The outputs of an ETL run, read back from storage."""

    catalogue: Catalogue
    results: dict[str, DataFrame]
    manifest: DataFrame
    check: CrossCheck


def run_etl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    quota: Quota = DEFAULT_QUOTA,
    rules: CleaningRules = DEFAULT_RULES,
    layout: SiteLayout = DEFAULT_LAYOUT,
    reuse: bool = False,
    raw_stage: str | None = None,
) -> EtlResult:
    """Run the ETL job on the crawls in ``data_dir``.

    Scraping is skipped if ``raw_stage`` points to the ``raw`` folder of any earlier run, or if ``reuse`` is set and
    ``out_dir`` already contains a complete raw stage.
    """
    outputs = Outputs.of(spark, data_dir, out_dir)
    if raw_stage is None and reuse and is_complete(spark, outputs.raw_stage):
        raw_stage = outputs.raw_stage
    with scratch_scope(spark):
        if raw_stage is None:
            log.info("scraping the crawls in %s", data_dir)
            raw_df = save_raw_stage(
                Scrape.read(spark, data_dir, quota, layout), outputs
            )
        else:
            log.info("reusing the raw stage in %s", raw_stage)
            raw_df = read_raw_stage(spark, raw_stage)
        n_categories = _read_scraped_category_count(
            spark, raw_stage or outputs.raw_stage
        )
        return _clean_load_and_query(raw_df, ["row_id"], outputs, rules, n_categories)


def run_etl_from_saved_raw(
    spark: SparkSession,
    location: str,
    out_dir: str | None,
    rules: CleaningRules = DEFAULT_RULES,
) -> EtlResult:
    """Run the ETL job on saved raw CSV files without modifying them. Unreadable input goes to ``rejected_input``."""
    outputs = Outputs.of(spark, location, out_dir)
    log.info("reading the raw files in %s", location)
    with scratch_scope(spark):
        files = RawFiles.read(spark, location)
        raw_df, _ = run_concurrently(
            lambda: materialize(files.rows()),
            lambda: save_input_reports(files, outputs),
        )
        if raw_df.isEmpty():
            log.warning(
                "no file in %s gave a row; see rejected_input. A saved raw stage goes to run_etl",
                location,
            )
        return _clean_load_and_query(raw_df, RECORD_KEY, outputs, rules)


def save_input_reports(files: RawFiles, outputs: Outputs) -> None:
    """Save the mapping of input files to ids, and all rejected input."""
    run_concurrently(
        lambda: outputs.save_table("input_files", files.listing),
        lambda: outputs.save_table("rejected_input", files.rejected()),
    )


def _read_scraped_category_count(spark: SparkSession, raw_stage: str) -> int | None:
    """Read the category count from the scrape report next to the raw stage, if there is one.

    The report is preferred because CSV cannot distinguish an empty category name from null.
    """
    report_path = table_path(f"{raw_stage.rstrip('/')}/../reports", "scrape_counts")
    if not is_complete(spark, report_path):
        return None
    return spark.read.schema("raw_categories bigint").parquet(report_path).first()[0]


def _clean_load_and_query(
    raw_df: DataFrame,
    order_cols: Sequence[str],
    outputs: Outputs,
    rules: CleaningRules,
    n_categories: int | None = None,
) -> EtlResult:
    log.info("cleaning into %s", outputs.clean_stage)
    clean_stage = save_clean_stage(raw_df, outputs, rules, order_cols)

    def report_counts() -> None:
        category_count = (
            raw_df.agg(F.count_distinct("category")).first()[0]
            if n_categories is None
            else n_categories
        )
        counts = {
            "raw_rows": clean_stage.n_raw,
            "raw_categories": category_count,
            "clean_rows": clean_stage.n_clean,
        }
        outputs.save_counts(raw_df.sparkSession, "stage_counts", counts)

    log.info("loading the tables in %s", outputs.folder)
    catalogue, _ = run_concurrently(
        lambda: normalize(clean_stage.rows, order_cols).save(outputs.folder),
        report_counts,
    )
    log.info("running %d queries and the cross-check", len(STANDARD_QUERIES))
    results = save_results(catalogue, outputs, STANDARD_QUERIES)
    manifest, check = run_concurrently(
        lambda: save_manifest(results, outputs, STANDARD_QUERIES),
        lambda: cross_check(catalogue, results[RANKING_QUERY], outputs),
    )
    return EtlResult(catalogue, results, manifest, check)
