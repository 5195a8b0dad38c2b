"""Output paths and writers for a job's stages, tables, query results and reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.sources.folders import list_complete_folders, paths_overlap
from shelfscan.sources.scratch import create_scratch_folder
from shelfscan.sources.tables import save_table, table_path


@dataclass(frozen=True)
class Outputs:
    """An output folder. It has the same table layout as a data folder, so it can be the input of another job."""

    folder: str

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, out_dir: str | None) -> "Outputs":
        """Resolve the output folder: ``out_dir``, which must not overlap ``data_dir``, or else a new scratch folder."""
        if out_dir is None:
            return cls(create_scratch_folder(spark))
        if paths_overlap(spark, data_dir, out_dir):
            raise ValueError(
                f"the output folder {out_dir} must lie apart from the input {data_dir}"
            )
        return cls(out_dir)

    @property
    def raw_stage(self) -> str:
        return f"{self.folder}/raw"

    @property
    def clean_stage(self) -> str:
        return f"{self.folder}/clean"

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table and read it back."""
        return save_table(df, table_path(self.folder, name))

    def save_result(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named query result and read it back."""
        return self.save_table(f"results/{name}", df)

    def save_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named report and read it back."""
        return self.save_table(f"reports/{name}", df)

    def save_counts(
        self, spark: SparkSession, name: str, counts: dict[str, int]
    ) -> DataFrame:
        """Overwrite the named report with a single row of precomputed counts."""
        columns = (
            F.lit(count).cast("bigint").alias(column)
            for column, count in counts.items()
        )
        return self.save_report(name, spark.range(1, numPartitions=1).select(*columns))

    def reports(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Read the saved reports, keyed by name."""
        names = list_complete_folders(spark, f"{self.folder}/reports")
        return {
            name.removesuffix(".parquet"): spark.read.parquet(
                f"{self.folder}/reports/{name}"
            )
            for name in names
        }
