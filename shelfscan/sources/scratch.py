"""Scratch tables in the shared folder that ``spark.checkpoint.dir`` names.

A scratch table outlives any executor, is read by column and gives Spark its true size. Each one gets a new
folder with a random name, and those folders are all that this library ever deletes.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfscan.session import is_local
from shelfscan.sources.folders import resolve_hadoop_path
from shelfscan.sources.tables import save_table

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. The setting is optional only in local mode."""
    configured_folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{_process_temp_folder().name}"


@cache
def _process_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint folder for local mode, which is removed on process exit."""
    return tempfile.TemporaryDirectory(prefix="shelfscan-", ignore_cleanup_errors=True)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the enclosing :func:`scratch_scope` exits, or else on application exit."""
    path = f"{get_checkpoint_folder(spark)}/shelfscan-{uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    if (created_folders := _scoped_folders.get()) is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        created_folders.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block. Save any data still needed before then."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in created_folders:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a scratch table and read it back, truncating its lineage."""
    return save_table(df, f"{create_scratch_folder(df.sparkSession)}/rows")
