"""Helpers to build input tables and to compare results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfscan.schemas import TABLE_SCHEMAS

# Disable automatic broadcast joins and AQE partition coalescing so small inputs are distributed like large ones.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(minutes):
    return datetime(2025, 1, 6, tzinfo=UTC) + timedelta(minutes=minutes)


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def arrow_table(name, rows):
    """Build an Arrow table from tuple or dict rows, using the named input table's schema."""
    column_types = dict(column.split() for column in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[sql_type] for column, sql_type in column_types.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir, **tables):
    """Write every input table to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def table(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows))


def read_dicts(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def arrow_to_tuples(pa_table):
    return list(zip(*(column.to_pylist() for column in pa_table.columns), strict=True))


def rows_of(df):
    return arrow_to_tuples(df.toArrow())


def run_sql(sql, data_dir=None, **tables):
    """Run a DuckDB query over the given rows, falling back to Parquet files in ``data_dir``, and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            if name in tables:
                connection.register(name, arrow_table(name, tables[name]))
            elif data_dir:
                connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(sql))


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = Counter(rows_of(df))
    expected = Counter(expected)
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"


def assert_same_table(df, expected):
    """Assert that column names, types and rows match. Only means get a tolerance, as summation order is nondeterministic."""
    actual = df.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    mean_columns = [
        name
        for name in actual.column_names
        if name.startswith(("mean_", "price_ratio", "price_index"))
    ]
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in mean_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        actual.to_pylist(), expected.to_pylist(), strict=True
    ):
        for name in mean_columns:
            if None not in (actual_row[name], expected_row[name]) and math.isclose(
                actual_row[name], expected_row[name], rel_tol=1e-12
            ):
                actual_row[name] = expected_row[name]
        assert actual_row == expected_row


def final_plan(df, capsys):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def bytes_shuffled(spark, action):
    """Run the action and return the number of shuffle bytes it writes."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before
