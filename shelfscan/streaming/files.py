"""Streaming jobs that ingest raw CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfscan.concurrency import run_concurrently
from shelfscan.sources.csv_folder import CsvFolder
from shelfscan.sources.large_files import DEFAULT_SIZES, CsvSizes
from shelfscan.sources.raw_files import RawFiles
from shelfscan.sources.scratch import materialize
from shelfscan.streaming.job import StreamJob, for_each_batch
from shelfscan.streaming.tables import AppendedTable


class IngestRawFiles(StreamJob):
    """Ingests one file per row: appends its records to the raw table once, quarantines rejects and logs the file."""

    SCHEMA = "file_id bigint, shop_id bigint, accepted boolean, n_loaded bigint, n_rejected bigint"

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.raw = AppendedTable(spark, f"{out_dir}/raw")
        self.rejected = AppendedTable(spark, f"{out_dir}/rejected_input")
        self.log = AppendedTable(spark, f"{out_dir}/ingest_log")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df, self._ingest)

    def _files_of(self, batch_df: DataFrame, batch_id: int) -> RawFiles:
        return RawFiles.of_texts(batch_df)

    def _ingest(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest a batch. The log is written last, from stored rows, so it never lists a file with missing records."""
        files = self._files_of(batch_df, batch_id)
        loaded, rejected = run_concurrently(
            lambda: self.raw.append(files.rows(), batch_id),
            lambda: self.rejected.append(files.rejected(), batch_id),
        )
        quarantined = rejected.filter("piece_no = 1")
        statuses = quarantined.selectExpr(
            "file_id", "if(record_no IS NULL, 'refused', 'rejected') AS fate"
        )
        counts = (
            statuses.union(loaded.selectExpr("file_id", "'loaded'"))
            .groupBy("file_id")
            .agg(
                *(
                    F.count_if(F.col("fate") == status).alias(f"n_{status}")
                    for status in ("refused", "loaded", "rejected")
                )
            )
        )
        log_entries = files.listing.join(counts, "file_id", "left").fillna(
            0, counts.columns[1:]
        )
        columns = (
            "file_id",
            "shop_id",
            "n_refused = 0 AS accepted",
            "n_loaded",
            "n_rejected",
            "path",
        )
        self.log.append(log_entries.selectExpr(*columns), batch_id)

    def result(self) -> DataFrame:
        log = self.log.read()
        return (
            self.spark.createDataFrame([], self.SCHEMA)
            if log is None
            else log.drop("path")
        )


class IngestCsvFolder(IngestRawFiles):
    """Ingests new files in a folder by path. As in a batch job, large files are split across multiple tasks."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        location: str,
        sizes: CsvSizes = DEFAULT_SIZES,
    ):
        super().__init__(spark, out_dir)
        self.location, self.sizes = location, sizes

    def _files_of(self, batch_df: DataFrame, batch_id: int) -> RawFiles:
        """Return the batch's files. Collecting the paths is safe, as the driver already holds them to plan the batch.

        An empty file triggers a batch but produces no row, so each batch also includes empty files not yet logged.
        """
        spark = batch_df.sparkSession
        empty_files = CsvFolder(spark, self.location).empty_files()
        if (logged_files := self.log.read(before=batch_id)) is not None:
            empty_files = empty_files.join(logged_files, "file_id", "left_anti")
        new_files = CsvFolder(
            spark, self.location, [row.path for row in batch_df.collect()]
        )
        return RawFiles.of_folder(new_files, self.sizes).with_empty_files(
            materialize(empty_files)
        )
