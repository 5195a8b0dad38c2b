"""Row numbering, medians, lookups and comparison give exact results, even when one hot key holds half of the rows."""

import statistics
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfscan.operators.comparison import compare_results
from shelfscan.operators.lookup import Lookup, split_by_group_size
from shelfscan.operators.medians import exact_medians, exact_medians_for_small_groups
from shelfscan.operators.numbering import (
    add_row_numbers_by_id,
    add_row_numbers,
    add_group_row_numbers,
    top_n,
)
from tests.support import assert_rows, final_plan, rows_of, session_settings


@pytest.fixture
def skewed(spark):
    return spark.range(0, 20_000, 1, 5).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 97) AS key", "hash(id) % 3 AS value"
    )


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_row_numbers_are_contiguous_across_range_partitions(skewed, as_if_large):
    sorted_rows = sorted(rows_of(skewed), key=lambda row: (-row[1], row[0]))
    numbered_df = add_row_numbers(skewed, [F.desc("key"), "id"], "n", start=2**40)
    assert_rows(numbered_df, [(n, *row) for n, row in enumerate(sorted_rows, 2**40)])
    assert len(numbered_df.inputFiles()) == 8


def test_row_numbers_handle_dense_sparse_and_negative_ids(skewed, as_if_large):
    df = skewed.selectExpr(
        "key", "if(value = 0, id * id * id + 10000, id - 10000) AS id"
    )
    assert_rows(
        add_row_numbers_by_id(df, ["key", "id"], "n"),
        [(n, *row) for n, row in enumerate(sorted(rows_of(df)), 1)],
    )


def test_row_numbers_are_stable_across_task_retries(skewed, as_if_large):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("a failure made up for the test")

    numbered_df = add_row_numbers(
        skewed.mapInArrow(fail_first_attempt, skewed.schema), ["id"], "n", start=0
    )
    assert_rows(numbered_df.select("n", "id"), [(n, n) for n in range(20_000)])


@pytest.mark.parametrize("max_window_rows", [0, 1000, 100_000])
def test_group_row_numbers_match_window_row_number(
    skewed, as_if_large, max_window_rows
):
    expected_df = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert_rows(
        add_group_row_numbers(skewed, ["key"], ["value", "id"], "n", max_window_rows),
        rows_of(expected_df),
    )


@pytest.mark.parametrize("n", [0, 3, 5000])
def test_top_n_handles_small_and_large_n(skewed, n):
    ranked_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert_rows(
        top_n(skewed, ["key"], ["value", "id"], n),
        [row for row in rows_of(ranked_df) if row[-1] <= n],
    )


VALUES = (
    st.none()
    | st.floats(-1e300, 1e300)
    | st.floats(19.99, 20.01)
    | st.sampled_from([0.0, 1.0, 2.0, 20.0])
)


@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, 0, 0, 0, 1, 2]),
            VALUES,
            st.none() | st.integers(1, 5),
        ),
        min_size=30,
    )
)
def test_medians_are_exact(spark, rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)

    def get_medians(group):
        columns = (
            [value for value in column if value is not None]
            for column in zip(*group, strict=True)
        )
        return tuple(
            statistics.median(column) if column else None for column in columns
        )

    groups.pop(None, None)
    expected = [
        (key, *get_medians(group))
        for key, group in groups.items()
        if get_medians(group) != (None, None)
    ]
    df = spark.createDataFrame(rows, "key int, a double, b int")
    assert_rows(exact_medians(df, ["a", "b"]), [get_medians([row[1:] for row in rows])])
    assert_rows(
        exact_medians_for_small_groups(df, ["a", "b"], ["key"], max_sorted_rows=8),
        expected,
    )


def test_oversized_median_bucket_is_subdivided(spark):
    groups = {
        "dense": [20 + 1e-9 * i**2 for i in range(300)],
        "repeated": [-7 - 1e-8 * (i % 40) for i in range(301)],
        "two bands": [start + 1e-7 * i for start in (3, 900) for i in range(50)],
        "tiny": [5e-324 * i for i in range(-20, 61)],
        "sparse": [0.0, 1.0, 1.0, 5.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "key string, value double")
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_rows(exact_medians(df, ["value"], ["key"], max_sorted_values=4), expected)


@pytest.mark.parametrize("max_sorted_values", [4, 1000])
def test_weighted_median_matches_median_of_expanded_values(spark, max_sorted_values):
    value_counts = [(20 + 1e-9 * i**2, 1 + i // 7) for i in range(300)]
    df = spark.createDataFrame(value_counts, "value double, n bigint")
    expected = statistics.median(value for value, n in value_counts for _ in range(n))
    assert_rows(
        exact_medians(df, ["value"], copies="n", max_sorted_values=max_sorted_values),
        [(expected,)],
    )


def test_median_handles_middle_values_in_different_buckets(spark):
    df = spark.createDataFrame(
        [(-5.0,), (1.0,), (1000.0,), (float("inf"),)], "value double"
    )
    assert_rows(exact_medians(df, ["value"]), [(500.5,)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    df = skewed.withColumn("key", F.expr("if(id % 5 = 1, NULL, key)"))
    names_df = spark.range(50).selectExpr("int(id) AS key", "string(id) AS name")
    assert_rows(
        Lookup(names_df, ["key"]).join_to(df, ["id"], how),
        rows_of(df.join(names_df, "key", how)),
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(
    spark, skewed, as_if_large
):
    lookup = Lookup(spark.range(0, 20_000, 20).selectExpr("int(id) AS id"), ["id"])
    assert 1000 <= lookup._bloom_join(skewed, "left_semi").count() < 1300
    assert_rows(
        lookup.pick_from(skewed, ["id"]).select("id"),
        [(n,) for n in range(0, 20_000, 20)],
    )


def test_bloom_filter_anti_join_drops_only_matching_keys(spark, as_if_large):
    df = spark.range(20_000).selectExpr("id AS place", "nullif(id, 40) AS id")
    lookup = Lookup(spark.range(0, 20_000, 20).selectExpr("int(id) AS id"), ["id"])
    assert_rows(
        lookup.drop_from(df, ["place"]),
        [(40, None), *((n, n) for n in range(20_000) if n % 20)],
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    names_df = spark.range(97).selectExpr("id AS key", "string(id) AS name")
    assert largest_partition_share(skewed.join(names_df, "key")) > 0.5
    assert (
        largest_partition_share(Lookup(names_df, ["key"]).join_to(skewed, ["id"]))
        < 0.25
    )
    weighted_lookup = Lookup(skewed.groupBy("key").count(), ["key"], weight="count")
    assert largest_partition_share(weighted_lookup.join_to(skewed, ["id"])) < 0.25


def test_lookup_broadcast_depends_on_in_memory_size_not_disk_size(
    spark, skewed, capsys
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        for length, is_broadcast in ((10, True), (10_000, False)):
            lookup = Lookup(
                spark.range(97).selectExpr(
                    "id AS key", f"repeat('x', {length}) AS name"
                ),
                ["key"],
            )
            assert (
                "SortMergeJoin"
                not in final_plan(lookup.join_to(skewed.limit(10), ["id"]), capsys)
            ) == is_broadcast


def test_lookup_rejects_nested_columns_and_full_joins(spark, skewed):
    with pytest.raises(TypeError, match="nested"):
        Lookup(spark.range(1).selectExpr("id AS key", "array(id) AS ids"), ["key"])
    with pytest.raises(ValueError, match="full"):
        Lookup(spark.range(1).toDF("key"), ["key"]).join_to(skewed, ["id"], "full")


def test_groups_are_split_by_size(skewed):
    small_df, large_df = split_by_group_size(skewed, ["key"], 1000)
    assert_rows(large_df.select("key").distinct(), [(0,)])
    assert_rows(small_df.unionByName(large_df).select(skewed.columns), rows_of(skewed))
    assert split_by_group_size(skewed, ["key"], 20_000)[1] is None


@pytest.mark.parametrize(
    ("right", "verdict"),
    [
        ("(1, 'a'), (2, NULL), (2, NULL)", (0, 0, True)),
        ("(2, NULL), (1, 'a'), (2, NULL)", (0, 0, True)),
        ("(1, 'a'), (2, NULL), (2, '')", (1, 1, False)),
        ("(1, 'a'), (2, NULL)", (1, 0, False)),
        ("(2, 'a'), (1, NULL), (2, NULL)", (2, 2, False)),
        ("(1L, 'a'), (2L, NULL), (2L, NULL)", (3, 3, False)),
    ],
    ids=[
        "same",
        "stored in another order",
        "changed",
        "fewer copies",
        "other places",
        "other types",
    ],
)
def test_results_are_compared_by_value_rank_and_type(spark, right, verdict):
    left_df = spark.sql("VALUES (1, 'a'), (2, NULL), (2, NULL) AS result(place, title)")
    assert_rows(
        compare_results(left_df, spark.sql(f"VALUES {right} AS result(place, title)")),
        [verdict],
    )
