"""Tests for physical plan properties that keep jobs fast and avoid skew on large tables."""

import re

import pytest

from shelfscan.operators.cleaning import parse_fields
from shelfscan.operators.medians import exact_medians
from shelfscan.queries import (
    catalogue,
    cleaning,
    crawls,
    files,
    history,
    jobs,
    loading,
    quality,
)
from shelfscan.sources import scratch
from shelfscan.sources.tables import read_table
from tests.support import final_plan


def name_of(query):
    return query.__name__


@pytest.mark.parametrize(
    "query",
    [catalogue.top_n_per_category, catalogue.top_n_per_category_sql],
    ids=name_of,
)
def test_top_n_applies_window_group_limit_before_shuffle(
    spark, sample_dir, as_if_large, capsys, query
):
    assert re.search(
        r"WindowGroupLimit .* Partial", final_plan(query(spark, sample_dir), capsys)
    )


def test_top_priced_in_stock_avoids_global_sort_and_pushes_down_filter(
    spark, sample_dir, capsys
):
    plan = final_plan(catalogue.top_priced_in_stock(spark, sample_dir), capsys)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "GreaterThanOrEqual(rating,4)" in plan


@pytest.mark.parametrize(
    "query",
    [
        cleaning.parse_fields,
        cleaning.impute_median,
        files.csv_scan,
        quality.repair_misdecoded_text,
    ],
    ids=name_of,
)
def test_row_level_transforms_avoid_python_udfs_and_shuffles(
    spark, sample_dir, capsys, query
):
    assert not re.search(
        "Python|Arrow|Exchange", final_plan(query(spark, sample_dir), capsys)
    )


def test_scan_prunes_unused_columns(spark, sample_dir, capsys):
    plan = final_plan(cleaning.parse_price(spark, sample_dir), capsys)
    assert "ReadSchema: struct<row_id:bigint,price:string>" in plan


@pytest.mark.parametrize(
    "query",
    [
        crawls.extract_category_links,
        crawls.extract_listing_items,
        crawls.extract_links_by_selector,
        crawls.resolve_next_links,
        crawls.card_field_coverage,
    ],
    ids=name_of,
)
def test_pages_are_parsed_once(spark, sample_dir, capsys, query):
    assert final_plan(query(spark, sample_dir), capsys).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("by", [(), ("category",)])
def test_exact_medians_scans_input_once(spark, sample_dir, as_if_large, capsys, by):
    medians_df = exact_medians(
        parse_fields(read_table(spark, sample_dir, "raw_items")),
        ["price_gbp", "rating"],
        by,
    )
    assert final_plan(medians_df, capsys).count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [
        catalogue.price_range,
        catalogue.rating_in,
        loading.build_fact,
        history.compare_results,
        history.scrape_changes,
    ],
    ids=name_of,
)
def test_plans_avoid_single_partition_shuffles_and_cross_joins(
    spark, sample_dir, as_if_large, capsys, stored, query
):
    for df in [query(spark, sample_dir), *stored]:
        # Allow global aggregates: their single partition receives only one row from each upstream task.
        plan = re.sub(
            r"SinglePartition.*\n.*keys=\[\], functions=\[partial_",
            "",
            final_plan(df, capsys),
        )
        assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)


@pytest.fixture
def stored(monkeypatch):
    """Capture every DataFrame written to a scratch table."""
    saved_dfs = []
    original_save_table = scratch.save_table
    monkeypatch.setattr(
        scratch,
        "save_table",
        lambda df, path: saved_dfs.append(df) or original_save_table(df, path),
    )
    return saved_dfs


@pytest.mark.parametrize(
    "query", [crawls.extract_category_links, jobs.resume_raw_stage], ids=name_of
)
def test_pages_are_filtered_before_html_is_shuffled(
    spark, sample_dir, as_if_large, capsys, stored, query
):
    plans = [final_plan(df, capsys) for df in [query(spark, sample_dir), *stored]]
    (scan,) = [
        scan
        for plan in plans
        for scan in re.finditer(r"FileScan parquet \[[^]]*html", plan)
    ]
    assert re.search(
        "BroadcastHashJoin .*_word.* LeftSemi",
        scan.string[: scan.start()].rpartition("Exchange")[2],
    )
