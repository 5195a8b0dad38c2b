"""Apply vectorized transforms to DataFrames in bounded-size chunks, and materialize shared intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscan.llm.arrays import find_run_offsets
from shelfscan.sources.scratch import create_scratch_folder, scratch_scope
from shelfscan.sources.tables import save_table

CHUNK_BYTES = 2**21
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[pa.Array | np.ndarray | list]


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_BYTES, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``chunk_size`` bytes or list elements in column ``by``."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[by].type)
            else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_fn(batch[by]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(
            find_run_offsets(cumulative_sizes // chunk_size).tolist()
        ):
            yield batch.slice(start, end - start)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition. It must yield columns in schema order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding group size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)), schema
    )


def add_batch_columns(
    df: DataFrame,
    make_transform: Callable[[], Callable[[pa.RecordBatch], Columns]],
    added_schema: str,
    by: str = "text",
) -> DataFrame:
    """Append computed columns without a shuffle, replacing any existing columns with the same names.

    ``make_transform`` is called once per task and returns the function that computes the new columns for a chunk.
    """
    column_names = df.columns
    added_fields = StructType.fromDDL(added_schema).fields
    added_names = {field.name.lower() for field in added_fields}
    passthrough_indices = [
        i for i, name in enumerate(column_names) if name.lower() not in added_names
    ]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        transform = None
        for chunk in split_batches(
            (batch.rename_columns(column_names) for batch in batches), by=by
        ):
            transform = transform or make_transform()
            yield [*(chunk.column(i) for i in passthrough_indices), *transform(chunk)]

    # Use positional names: Spark passes columns to Python by name, which fails for dotted or duplicate names.
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(column_names))))
    return map_batches(
        renamed_df,
        process_partition,
        StructType([*(df.schema[i] for i in passthrough_indices), *added_fields]),
    )


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``content_col`` value for each id. All rows with a null id are kept.

    The duplicate check reads only the id column; if there are no duplicates, the full rows are not shuffled.
    """
    non_null_df = df.where(F.col(id_col).isNotNull())
    if non_null_df.groupBy(id_col).count().where("count > 1").isEmpty():
        return df
    rank_col = "_" + max(df.columns, key=len)
    window = Window.partitionBy(id_col).orderBy(
        F.desc(content_col), F.to_json(F.struct("*"))
    )
    deduped_df = (
        non_null_df.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(f"`{rank_col}`") == 1)
        .drop(rank_col)
    )
    return deduped_df.union(df.where(F.col(id_col).isNull()))


def materialize_and_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` as a scratch table and clean up intermediate tables and shuffle files."""
    scratch_dir = create_scratch_folder(spark)
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            return save_table(build_df(), f"{scratch_dir}/rows")
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
        if previous_conf is not None:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
