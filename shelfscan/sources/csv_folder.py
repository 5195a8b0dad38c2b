"""File listing, scanning and stable file ids for a folder of raw CSV files."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.sources.folders import resolve_hadoop_path

CSV_FOLDER_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}


@dataclass(frozen=True)
class CsvFolder:
    """The ``.csv`` files at or below a location, optionally restricted to the paths in ``only``.

    A file's id is a 63-bit hash of its path relative to the location, so it is stable across batch and streaming
    runs, independent of other files, and unchanged if the folder is moved.
    """

    spark: SparkSession
    location: str
    only: Sequence[str] | None = None

    def listing(self) -> DataFrame:
        """List each file's ``file_id``, ``path`` and ``shop_id`` (from a ``shop_id=<n>`` partition folder).

        Unlike a scan, the listing includes empty files.
        """
        uris = self.spark.createDataFrame(
            pa.table({"uri": pa.array(self._text().inputFiles(), pa.string())})
        )
        shop_id = (
            F.regexp_extract("uri", r"/shop_id=(\d+)/", 1)
            .try_cast("bigint")
            .alias("shop_id")
        )
        return uris.select(
            self._file_id(F.col("uri")),
            shop_id,
            self._relative(F.col("uri")).alias("path"),
        )

    def scan(self, **options) -> DataFrame:
        """Scan the files as text, returning each ``value`` with its ``file_id``, ``file_size`` and ``block`` offset."""
        metadata = F.col("_metadata")
        metadata_columns = metadata["file_size"].alias("file_size"), metadata[
            "file_block_start"
        ].alias("block")
        return self._text(**options).select(
            self._file_id(metadata["file_path"]), *metadata_columns, "value"
        )

    def empty_files(self) -> DataFrame:
        """List the zero-byte files without reading any file content."""
        non_empty_files = (
            self.spark.read.format("binaryFile")
            .load(self.location, **CSV_FOLDER_OPTIONS)
            .filter("length > 0")
        )
        return self.listing().join(
            non_empty_files.select(self._file_id(F.col("_metadata.file_path"))),
            "file_id",
            "left_anti",
        )

    def _text(self, **options) -> DataFrame:
        paths = (
            self.location
            if self.only is None
            else [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in self.only]
        )
        return self.spark.read.text(paths, **CSV_FOLDER_OPTIONS, **options)

    def _file_id(self, uri: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(self._relative(uri)), 1).alias("file_id")

    def _relative(self, uri: Column) -> Column:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self.location)
        depth = file_system.makeQualified(hadoop_path).depth()
        return F.regexp_replace(uri, f"^[^/]*(?://[^/]*)?+/(?:[^/]+/){{0,{depth}}}", "")
