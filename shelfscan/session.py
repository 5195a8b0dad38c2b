"""Spark session setup for the CLI. The library works in any session and leaves its configuration unchanged."""

import re

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column costs more than planning a short query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full job compiles several hundred classes, and a stream reuses the same ones in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the given master, defaulting to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("shelfscan").config(
        map=_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in missing_settings(spark, {}).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def missing_settings(spark: SparkSession, defaults: dict[str, str]) -> dict[str, str]:
    """Return the defaults the user has not set. Local mode adds a default of one shuffle partition per core."""
    if is_local(spark):
        defaults = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        } | defaults
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
