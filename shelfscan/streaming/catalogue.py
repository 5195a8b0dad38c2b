"""Streaming jobs that incrementally update catalogue tables from raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfscan.concurrency import run_concurrently
from shelfscan.operators.analytics import DEFAULT_TOP_K, ranking_order
from shelfscan.operators.cleaning import (
    FillValues,
    clean_parsed,
    clean_with_medians,
    drop_invalid_rows,
    parse_fields,
)
from shelfscan.operators.history import LISTING_KEY
from shelfscan.operators.lookup import Lookup
from shelfscan.operators.medians import exact_medians
from shelfscan.operators.numbering import top_n
from shelfscan.schemas import CLEAN_FIELDS, CLEAN_SCHEMA, SCRAPE_KEY
from shelfscan.settings import DEFAULT_RULES, CleaningRules
from shelfscan.sources.scratch import materialize
from shelfscan.streaming.job import StreamJob, for_each_batch
from shelfscan.streaming.tables import KeyedTable

_IMPUTED_COLUMNS = ("price_gbp", "rating")


class CleanItems(StreamJob):
    """Appends cleaned rows to a table, imputing from ``fills`` because a stream's medians are not known in advance."""

    SCHEMA = f"row_id bigint, {CLEAN_SCHEMA}"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        fills: FillValues,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        super().__init__(spark, out_dir)
        self.fills, self.rules = fills, rules
        self.path = f"{out_dir}/clean"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        df = clean_parsed(
            parse_fields(stream_df, self.rules), self.fills, self.rules
        ).select("row_id", *CLEAN_FIELDS)
        return df.writeStream.format("parquet").option("path", self.path)

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)


class RefreshShops(StreamJob):
    """Maintains the cleaned rows of each shop's latest scrape.

    Late-arriving rows can change a scrape's medians, so rows are stored once, with nulls for fields that failed to
    parse, and imputed on read. Each batch appends its rows, then updates the price and rating value counts and
    medians of the affected shops. Rows from older scrapes are ignored.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, out_dir)
        self.rules = rules
        base_ddl = "shop_id bigint, scrape_no int, price_gbp double"
        rows_ddl = f"{base_ddl}, rating int, row_id bigint, title string, category string, in_stock boolean"
        self.rows = KeyedTable(spark, f"{out_dir}/parsed_rows", rows_ddl, ["shop_id"])
        self.tally = KeyedTable(
            spark,
            f"{out_dir}/value_counts",
            f"{base_ddl}, rating int, n bigint",
            ["shop_id"],
        )
        self.medians = KeyedTable(
            spark, f"{out_dir}/medians", f"{base_ddl}, rating double", ["shop_id"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        columns = (
            *SCRAPE_KEY,
            *_IMPUTED_COLUMNS,
            "row_id",
            "title",
            "category",
            "in_stock",
        )
        return for_each_batch(
            parse_fields(stream_df, self.rules).select(*columns), self._refresh
        )

    def _refresh(self, parsed: DataFrame, batch_id: int) -> None:
        parsed = materialize(parsed)
        stored_medians = self.medians.rows_of(parsed.select("shop_id"), batch_id)
        stored = stored_medians.selectExpr("shop_id", "scrape_no AS stored_no")
        latest = (
            parsed.groupBy("shop_id")
            .agg(F.max("scrape_no").alias("scrape_no"))
            .join(stored, "shop_id", "left")
        )
        active_scrapes = Lookup(
            latest.filter("stored_no IS NULL OR stored_no <= scrape_no"), SCRAPE_KEY
        )
        rows = active_scrapes.join_to(parsed, ["row_id"], "left_semi")
        values = rows.selectExpr(
            *SCRAPE_KEY,
            "stack(2, price_gbp, NULL, NULL, rating) AS (price_gbp, rating)",
        )

        def count_values(combined: DataFrame) -> DataFrame:
            counts = combined.groupBy(*SCRAPE_KEY, *_IMPUTED_COLUMNS).agg(
                F.sum("n").alias("n")
            )
            return active_scrapes.join_to(counts, _IMPUTED_COLUMNS, "left_semi")

        value_counts, _ = run_concurrently(
            lambda: self.tally.merge(
                values.withColumn("n", F.lit(1)), batch_id, count_values
            ),
            lambda: self.rows.add(
                drop_invalid_rows(rows),
                batch_id,
                active_scrapes.table.filter("stored_no < scrape_no"),
            ),
        )
        medians = exact_medians(value_counts, _IMPUTED_COLUMNS, ["shop_id"], copies="n")
        self.medians.replace(
            active_scrapes.table.drop("stored_no").join(medians, "shop_id", "left"),
            batch_id,
        )

    def result(self) -> DataFrame:
        cleaned = clean_with_medians(
            self.rows.read(), self.medians.read(), SCRAPE_KEY, self.rules, "inner"
        )
        return cleaned.select("row_id", *SCRAPE_KEY, *CLEAN_FIELDS)


class UpsertListings(StreamJob):
    """Upserts the latest values of each listing, along with its first-seen and last-seen timestamps."""

    SCHEMA = (
        "shop_id bigint, title string, row_id bigint, category string, price_gbp double, rating int, "
        "in_stock boolean, first_seen timestamp, last_seen timestamp"
    )

    def __init__(
        self, spark: SparkSession, out_dir: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, out_dir)
        self.rules = rules
        self.listings = KeyedTable(
            spark, f"{out_dir}/listings", self.SCHEMA, LISTING_KEY
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        value_cols = ("row_id", "category", "price_gbp", "rating", "in_stock")
        updates = (
            drop_invalid_rows(parse_fields(stream_df, self.rules))
            .groupBy(*LISTING_KEY)
            .agg(
                F.max(F.struct("scraped_at", *value_cols)).alias("newest"),
                F.min("scraped_at").alias("first_seen"),
            )
            .selectExpr(
                *LISTING_KEY, "newest.*", "first_seen", "newest.scraped_at AS last_seen"
            )
            .drop("scraped_at")
        )
        return for_each_batch(updates, self.listings.replace)

    def result(self) -> DataFrame:
        return self.listings.read()


class TopTitles(StreamJob):
    """Maintains the top ``n`` titles per category, ranking each title by its best fully parsed row.

    An evicted title can only re-enter with a higher-ranked row, so the current ranking is the only state needed.
    """

    SCHEMA = "category string, place bigint, row_id bigint, title string, rating int, price_gbp double"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        n: int = DEFAULT_TOP_K,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        super().__init__(spark, out_dir)
        self.n, self.rules = n, rules
        self.ranking = KeyedTable(
            spark, f"{out_dir}/ranking", self.SCHEMA, ["category"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        complete = drop_invalid_rows(parse_fields(stream_df, self.rules)).dropna(
            subset=["price_gbp", "rating"]
        )
        rows = complete.selectExpr(
            "category",
            "bigint(NULL) AS place",
            "row_id",
            "title",
            "rating",
            "price_gbp",
        )
        return for_each_batch(
            rows,
            lambda batch_df, batch_id: self.ranking.merge(
                batch_df, batch_id, self._rank
            ),
        )

    def _rank(self, df: DataFrame) -> DataFrame:
        order = ranking_order("row_id")
        best_per_title = top_n(df.drop("place"), ["category", "title"], order, 1)
        return top_n(best_per_title.drop("place"), ["category"], order, self.n).select(
            df.columns
        )

    def result(self) -> DataFrame:
        return self.ranking.read()
