"""Pipeline stages stored as UTF-8 CSV with a header row, compatible with any standard CSV reader.

All values round-trip except empty strings, which are written as the same empty field as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quoted line breaks make a file unsplittable, so the part file size determines read parallelism.
ROWS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_stage(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read a saved stage, failing if a file's header or values do not match the schema."""
    reader = spark.read.schema(schema).options(**_DIALECT)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def save_stage(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the stage at the path and read it back."""
    df.write.mode("overwrite").options(**_DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )
    return read_stage(df.sparkSession, path, df.schema)
