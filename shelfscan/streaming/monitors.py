"""Streaming jobs that monitor data quality and scrape progress from raw rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfscan.operators.cleaning import parse_fields
from shelfscan.operators.numbering import top_n
from shelfscan.operators.quality import failure_counts
from shelfscan.schemas import SCRAPE_KEY
from shelfscan.settings import DEFAULT_QUOTA, DEFAULT_RULES, CleaningRules, Quota
from shelfscan.streaming.job import StreamJob, for_each_batch
from shelfscan.streaming.tables import KeyedTable


class HourlyCleaningSummary(StreamJob):
    """Counts rows, parse failures and dropped rows in hourly windows of ``scraped_at``."""

    SCHEMA = (
        "window_start timestamp, n_rows bigint, price_failures bigint, rating_failures bigint, "
        "availability_failures bigint, dropped_rows bigint"
    )

    def __init__(
        self, spark: SparkSession, out_dir: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, out_dir)
        self.rules = rules
        self.counts = KeyedTable(
            spark, f"{out_dir}/cleaning_summary", self.SCHEMA, ["window_start"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        windowed = stream_df.select(
            "*", F.window("scraped_at", "1 hour")["start"].alias("window_start")
        )
        by_hour = parse_fields(windowed, self.rules).groupBy("window_start")
        return for_each_batch(
            by_hour.agg(F.count("*").alias("n_rows"), *failure_counts()),
            self.counts.replace,
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class QuotaProgress(StreamJob):
    """Tracks each scrape's row and category totals, and the time at which it met the quota.

    Late-arriving rows can make that time earlier, so row counts per scrape, category and timestamp are also stored.
    """

    SCHEMA = "shop_id bigint, scrape_no int, n_rows bigint, n_categories bigint, met_at timestamp"
    _TALLY_SCHEMA = (
        "shop_id bigint, scrape_no int, category string, scraped_at timestamp, n bigint"
    )
    _TALLY_KEY = (*SCRAPE_KEY, "category", "scraped_at")

    def __init__(self, spark: SparkSession, out_dir: str, quota: Quota = DEFAULT_QUOTA):
        super().__init__(spark, out_dir)
        self.quota = quota
        self.tally = KeyedTable(
            spark, f"{out_dir}/tally", self._TALLY_SCHEMA, SCRAPE_KEY
        )
        self.progress = KeyedTable(
            spark, f"{out_dir}/quota_progress", self.SCHEMA, SCRAPE_KEY
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            stream_df.selectExpr(*self._TALLY_KEY, "1L AS n"), self._update
        )

    def _update(self, rows: DataFrame, batch_id: int) -> None:
        counts = self.tally.merge(
            rows,
            batch_id,
            lambda df: df.groupBy(*self._TALLY_KEY).agg(F.sum("n").alias("n")),
        )
        self.progress.replace(quota_progress(counts, self.quota), batch_id)

    def result(self) -> DataFrame:
        return self.progress.read()


def quota_progress(counts: DataFrame, quota: Quota) -> DataFrame:
    """Compute each scrape's totals and ``met_at`` from its row counts ``n`` per category and timestamp.

    Only a scrape's earliest entries and categories determine when it met the quota, so each window partition is
    bounded by the sum of the two quota minimums.
    """
    by_category = counts.groupBy(*SCRAPE_KEY, "category")
    categories = by_category.agg(
        F.min("scraped_at").alias("scraped_at"), F.sum("n").alias("n")
    )
    totals = categories.groupBy(*SCRAPE_KEY).agg(
        F.sum("n").alias("n_rows"), F.count("category").alias("n_categories")
    )

    def get_earliest(
        df: DataFrame, limit: int, rows_expr: str, categories_expr: str
    ) -> DataFrame:
        first_n = top_n(df, SCRAPE_KEY, ["scraped_at"], max(limit, 1))
        return first_n.selectExpr(
            *SCRAPE_KEY,
            "scraped_at",
            f"{rows_expr} AS rows",
            f"{categories_expr} AS categories",
        )

    non_null = categories.filter("category IS NOT NULL")
    deltas = get_earliest(counts, quota.min_rows, "n", "0").union(
        get_earliest(non_null, quota.min_categories, "0", "1")
    )
    window = Window.partitionBy(*SCRAPE_KEY).orderBy("scraped_at")
    is_met = (F.sum("rows").over(window) >= quota.min_rows) & (
        F.sum("categories").over(window) >= quota.min_categories
    )
    met_times = deltas.select(
        *SCRAPE_KEY, F.when(is_met, F.col("scraped_at")).alias("met_at")
    )
    return totals.join(
        met_times.groupBy(*SCRAPE_KEY).agg(F.min("met_at").alias("met_at")),
        list(SCRAPE_KEY),
    )
