"""Reading and writing raw rows as CSV."""

from pyspark.sql import DataFrame, SparkSession

from shelfscan.plans.etl import save_input_reports
from shelfscan.plans.outputs import Outputs
from shelfscan.schemas import RAW_FIELDS
from shelfscan.sources.csv_stage import save_stage
from shelfscan.sources.raw_files import RawFiles
from shelfscan.sources.tables import read_table


def csv_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read raw CSV files as numbered records and save reports of rejected files and over-long records.

    ``data_dir`` is a directory of CSV files, or a data directory whose ``raw_files`` table holds their contents.
    """
    files = RawFiles.read(spark, data_dir)
    save_input_reports(files, Outputs.of(spark, data_dir, out_dir))
    return files.rows()


def csv_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw rows as CSV with a header and return them as they would be read back."""
    raw_df = read_table(spark, data_dir, "raw_items").select("row_id", *RAW_FIELDS)
    return save_stage(raw_df, Outputs.of(spark, data_dir, out_dir).raw_stage)
