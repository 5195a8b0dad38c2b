"""Reader for unvalidated raw CSV files, from a folder or from a table with one file per row.

The declared schema is the five raw string fields. A file is accepted if its header matches them exactly, and a
record if it has no extra fields. A normal-sized file is split by the task that reads it, with no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.functions import csv_text
from shelfscan.schemas import RAW_FIELDS, RECORD_KEY
from shelfscan.sources.csv_folder import CsvFolder
from shelfscan.sources.folders import exists
from shelfscan.sources.large_files import DEFAULT_SIZES, CsvSizes, split_large_files
from shelfscan.sources.tables import read_table, table_path


@dataclass(frozen=True)
class RawFiles:
    """A ``listing`` of files, the numbered ``records`` of the accepted ones, and the pieces of ``unreadable`` text."""

    listing: DataFrame
    records: DataFrame
    unreadable: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, location: str, sizes: CsvSizes = DEFAULT_SIZES
    ) -> "RawFiles":
        """Read the location's ``raw_files`` table, falling back to the CSV files at or below the location."""
        if has_raw_files_table(spark, location):
            return cls.of_texts(read_table(spark, location, "raw_files"), sizes=sizes)
        folder = CsvFolder(spark, location)
        files = cls.of_folder(folder, sizes).with_empty_files(folder.empty_files())
        n_files, n_ids = files.listing.agg(
            F.count("*"), F.count_distinct("file_id")
        ).first()
        if n_files == 0:
            raise FileNotFoundError(
                f"there is neither a raw_files table nor a CSV file at {location}"
            )
        if n_ids < n_files:
            raise ValueError(
                f"the paths of two files in {location} give the same id; rename one"
            )
        return files

    @classmethod
    def of_folder(
        cls, folder: CsvFolder, sizes: CsvSizes = DEFAULT_SIZES
    ) -> "RawFiles":
        """Read a CSV folder. Large files are split across tasks, with the same records and rejects as if read whole."""
        is_small = F.col("file_size") <= sizes.whole_file_bytes
        small_files = (
            folder.scan(wholetext=True)
            .filter(is_small)
            .withColumnRenamed("value", "csv_text")
        )
        records, unreadable = _split_whole_files(small_files, (), sizes)
        if not (lines := folder.scan(lineSep="\n").filter(~is_small)).isEmpty():
            large_file_records, large_file_unreadable = split_large_files(lines, sizes)
            records = records.union(large_file_records)
            unreadable = unreadable.union(large_file_unreadable)
        return cls(folder.listing(), records, unreadable)

    @classmethod
    def of_texts(
        cls,
        files: DataFrame,
        *passthrough_columns: str,
        sizes: CsvSizes = DEFAULT_SIZES,
    ) -> "RawFiles":
        """Parse rows of ``file_id``, ``shop_id`` and ``csv_text``, copying ``passthrough_columns`` to each record."""
        listing = files.selectExpr("file_id", "shop_id", "string(NULL) AS path")
        return cls(listing, *_split_whole_files(files, passthrough_columns, sizes))

    def with_empty_files(self, listing: DataFrame) -> "RawFiles":
        """Add zero-byte files, which scans skip, as rejected files."""
        rejected_files = RawFiles.of_texts(
            listing.withColumn("csv_text", F.lit(""))
        ).unreadable
        return RawFiles(
            self.listing.union(listing).distinct(),
            self.records,
            self.unreadable.union(rejected_files),
        )

    def rows(self) -> DataFrame:
        """Parse each record's five fields, null if missing or empty. Rejected records leave gaps in ``record_no``."""
        valid_records = self.records.filter(~_has_extra_fields(F.col("record")))
        records_with_fields = valid_records.withColumn(
            "fields", csv_text.split_fields(F.col("record"))
        )
        field_values = {
            name: csv_text.parse_field_value(F.get("fields", position))
            for position, name in enumerate(RAW_FIELDS)
        }
        return records_with_fields.withColumns(field_values).drop("record", "fields")

    def rejected(self) -> DataFrame:
        """Return everything :meth:`rows` skips, with the rejection reason.

        Concatenate the pieces in ``piece_no`` order to recover a rejected text.
        """
        reason = "if(record_no IS NULL, 'bad_header', 'too_long') AS reason"
        bad_records = self.records.filter(_has_extra_fields(F.col("record")))
        return self.unreadable.selectExpr(
            *RECORD_KEY, reason, "piece_no", "text"
        ).union(
            bad_records.selectExpr(*RECORD_KEY, "'too_many_fields'", "1L", "record")
        )


def has_raw_files_table(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a data folder with a ``raw_files`` table, rather than CSV files."""
    return exists(spark, table_path(location, "raw_files"))


def has_valid_header() -> Column:
    """Return whether a file starts with a header matching the five raw fields."""
    return csv_text.has_header(F.col("csv_text"), RAW_FIELDS)


def _split_whole_files(
    files: DataFrame, passthrough_columns: tuple[str, ...], sizes: CsvSizes
) -> tuple[DataFrame, DataFrame]:
    is_too_long = F.octet_length("record") > sizes.record_bytes
    exploded = files.select(
        "file_id",
        *passthrough_columns,
        F.posexplode(_data_records()).alias("position", "record"),
    )
    records = exploded.filter(~is_too_long).selectExpr(
        "file_id", *passthrough_columns, "position + 1L AS record_no", "record"
    )

    suspect_files = files.filter(
        ~has_valid_header() | (F.octet_length("csv_text") > sizes.record_bytes)
    )
    texts = F.when(has_valid_header(), _data_records()).otherwise(F.array("csv_text"))
    suspect_records = suspect_files.select(
        "file_id",
        has_valid_header().alias("accepted"),
        F.posexplode(texts).alias("position", "record"),
    )
    record_no = F.expr("if(accepted, position + 1L, NULL) AS record_no")
    pieces = F.inline(
        csv_text.split_into_chunks(F.col("record"), F.lit(0), sizes.piece_chars)
    )
    return records, suspect_records.filter(~F.col("accepted") | is_too_long).select(
        "file_id", record_no, pieces
    )


def _data_records() -> Column:
    """Return the records after the header, or no records if the header is invalid."""
    text = F.col("csv_text")
    after_header = F.when(
        has_valid_header() & text.contains("\n"), F.substr(text, F.instr(text, "\n"))
    )
    return csv_text.split_records(after_header.otherwise(""))


def _has_extra_fields(record: Column) -> Column:
    return csv_text.has_more_fields_than(record, len(RAW_FIELDS))
