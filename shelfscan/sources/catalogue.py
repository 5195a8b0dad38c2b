"""The stored catalogue: the ``books`` fact table and its ``categories`` dimension."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfscan.concurrency import run_concurrently
from shelfscan.schemas import TABLE_SCHEMAS
from shelfscan.sources.tables import loading, read_table, save_table, table_path


@dataclass(frozen=True)
class Catalogue:
    """The ``books`` and ``categories`` tables, either stored or not yet materialized."""

    books: DataFrame
    categories: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Catalogue":
        """Read both tables from a data folder."""
        return cls(
            read_table(spark, data_dir, "books"),
            read_table(spark, data_dir, "categories"),
        )

    def save(self, data_dir: str, declared_only: bool = True) -> "Catalogue":
        """Overwrite both tables in a data folder and read them back. Other readers see both or neither."""

        def write_table(name: str, df: DataFrame) -> DataFrame:
            df = df.to(StructType.fromDDL(TABLE_SCHEMAS[name])) if declared_only else df
            return save_table(df, table_path(data_dir, name))

        with loading(self.books.sparkSession, data_dir):
            saved_tables = run_concurrently(
                lambda: write_table("books", self.books),
                lambda: write_table("categories", self.categories),
            )
        return Catalogue(*saved_tables)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against ``books`` and ``categories`` without leaving or replacing any temp view."""
        escaped_query = (
            query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        )
        table_ctes = "WITH books AS (SELECT * FROM {books}), categories AS (SELECT * FROM {categories})"
        return self.books.sparkSession.sql(
            f"{table_ctes} ({escaped_query}\n)",
            books=self.books,
            categories=self.categories,
        )
