"""Streaming file sources for the input tables and raw files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shelfscan.schemas import TABLE_SCHEMAS
from shelfscan.sources.csv_folder import CSV_FOLDER_OPTIONS
from shelfscan.sources.folders import exists
from shelfscan.sources.tables import has_few_splits, read_table, table_path

# A backlog is processed in micro-batches of this many input bytes per core, each committed separately.
BATCH_BYTES_PER_CORE = 512 * 1024**2
# By default Spark ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the named table as a file stream with its declared schema."""
    path = table_path(data_dir, name)
    if not exists(spark, path):
        raise FileNotFoundError(f"there is no table at {path}")
    # A file stream only accepts a single-file table if its path is a glob pattern.
    glob_pattern = re.sub("[^/]+$", r"{\g<0>}", path)
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[name])
        .parquet(glob_pattern)
    )


def stream_fetches(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream fetched pages, repartitioning across all cores for parsing if the input has few splits."""
    fetches = stream_table(spark, data_dir, "fetched_pages", files_per_batch)
    if has_few_splits(read_table(spark, data_dir, "fetched_pages")):
        return fetches.repartition(spark.sparkContext.defaultParallelism)
    return fetches


def stream_csv_paths(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each non-empty CSV file at or below the location, without reading its content."""
    reader = _build_stream_reader(spark, files_per_batch).format("binaryFile")
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return (
        reader.load(location, schema=schema, **CSV_FOLDER_OPTIONS)
        .filter("length > 0")
        .select("path")
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )
