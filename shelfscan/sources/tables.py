"""Parquet tables. A data folder stores each table as ``<name>.parquet``, a single file or a folder of part files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfscan.schemas import TABLE_SCHEMAS
from shelfscan.sources.folders import exists, size_in_bytes, write_text_file

_LOAD_MARKER = "_LOAD"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema. Raise if it is part of an unfinished load."""
    marker = f"{data_dir}/{_LOAD_MARKER}"
    if (
        name in ("books", "categories")
        and exists(spark, marker)
        and size_in_bytes(spark, marker)
    ):
        raise RuntimeError(
            f"the last load into {data_dir} has not ended; wait for it or run it again"
        )
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


@contextmanager
def loading(spark: SparkSession, data_dir: str) -> Iterator[None]:
    """Mark the load of books and categories as in progress. The marker is emptied only if the block succeeds."""
    write_text_file(spark, f"{data_dir}/{_LOAD_MARKER}", "unfinished")
    yield
    write_text_file(spark, f"{data_dir}/{_LOAD_MARKER}", "")


def has_few_splits(scan: DataFrame) -> bool:
    """Return whether a file scan would leave at least half of the cores idle."""
    return (
        2 * scan.rdd.getNumPartitions()
        <= scan.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_few_splits(scan: DataFrame) -> DataFrame:
    """Repartition a file scan with few splits across all cores, ahead of expensive per-row work.

    Pages compress so well that one split can take minutes to parse. A large input is returned unchanged.
    """
    return (
        scan.repartition(scan.sparkSession.sparkContext.defaultParallelism)
        if has_few_splits(scan)
        else scan
    )


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at the path and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
