"""Tests that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import os
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfscan import Quota
from shelfscan.queries import files, streams
from shelfscan.streaming import monitors
from shelfscan.streaming.arrivals import stream_fetches, stream_table
from shelfscan.streaming.files import IngestRawFiles
from shelfscan.streaming.monitors import HourlyCleaningSummary
from shelfscan.streaming.pages import ScrapeCatalogue
from shelfscan.streaming.tables import KeyedTable
from tests.awkward_tables import build_edge_case_tables
from tests.brute_force import HEADER
from tests.shop_pages import (
    BASE_URL,
    card,
    next_link,
    build_single_crawl_tables,
    sidebar,
)
from tests.support import arrow_table, assert_rows, timestamp_at, rows_of, table

SOURCES = {
    streams.stream_extract_items: "fetched_pages",
    streams.stream_scrape_catalogue: "fetched_pages",
    streams.stream_fetch_health: "fetched_pages",
    streams.stream_ingest_raw_files: "raw_files",
    streams.stream_clean_items: "raw_items",
    streams.stream_refresh_shops: "raw_items",
    streams.stream_upsert_listings: "raw_items",
    streams.stream_top_n_per_category: "raw_items",
    streams.stream_cleaning_summary: "raw_items",
    streams.stream_quota_progress: "raw_items",
}


def append_input_file(data_dir, table_name, rows):
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def delete_last_commit(out_dir):
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = Path(out_dir, "checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("query", SOURCES, ids=lambda query: query.__name__)
def test_out_of_order_batches_with_restarts_match_single_batch(
    spark, awkward_dir, tmp_path, query
):
    data_dir = str(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    tables = build_edge_case_tables()
    for name in ("books", "crawls"):
        append_input_file(data_dir, name, tables[name])
    rows = tables[SOURCES[query]]
    random.Random(2).shuffle(rows)

    for batch_index in range(3):
        if batch_index == 2:
            delete_last_commit(out_dir)
        append_input_file(data_dir, SOURCES[query], rows[batch_index::3])
        result_df = query(spark, data_dir, out_dir)

    expected = rows_of(query(spark, awkward_dir))
    assert expected
    assert_rows(result_df, expected)
    assert_rows(query(spark, data_dir, out_dir), expected)
    if query is streams.stream_ingest_raw_files:
        assert_rows(
            IngestRawFiles(spark, out_dir).raw.read(),
            rows_of(files.csv_scan(spark, awkward_dir)),
        )


def test_recovers_from_partially_written_batch_without_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch
):
    data_dir = str(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    rows = build_edge_case_tables()["raw_items"]
    append_input_file(data_dir, "raw_items", rows[::2])
    streams.stream_quota_progress(spark, data_dir, out_dir)

    append_input_file(data_dir, "raw_items", rows[1::2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(monitors, "quota_progress", lambda *_: 1 / 0)
        streams.stream_quota_progress(spark, data_dir, out_dir)
    assert Path(out_dir, "tally/batch-1/_SUCCESS").exists()

    expected = rows_of(streams.stream_quota_progress(spark, awkward_dir))
    assert_rows(streams.stream_quota_progress(spark, data_dir, out_dir), expected)


def test_late_pages_complete_crawl_and_failed_retry_retracts_it(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    job = ScrapeCatalogue(
        spark,
        str(tmp_path / "out"),
        table(spark, "crawls", [(1, 1, BASE_URL, timestamp_at(0))]),
        Quota(1, 2),
    )
    batches = [
        (
            [
                ("catalogue/2", 200, card("B")),
                ("index.html", 200, sidebar(("Maps", "1"))),
            ],
            [],
        ),
        ([("catalogue/1", 200, card("A") + next_link("2"))], [(1, "A"), (2, "B")]),
        ([("catalogue/2", 503, None)], []),
    ]
    for batch_index, (pages, expected) in enumerate(batches):
        numbered_pages = enumerate(pages, start=2 * batch_index)
        fetches = [
            (n, 1, 1, BASE_URL + path, status, timestamp_at(0), html)
            for n, (path, status, html) in numbered_pages
        ]
        append_input_file(data_dir, "fetched_pages", fetches)
        assert_rows(
            job.catch_up(stream_fetches(spark, data_dir)).select("row_no", "title"),
            expected,
        )


def test_late_row_updates_median_and_scrape_without_valid_rows_clears_shop(
    spark, tmp_path
):
    data_dir = str(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    batches = [
        ([(1, 2, "A", "£2"), (2, 2, "B", "Free")], [("A", 2.0), ("B", 2.0)]),
        ([(3, 2, None, "£4"), (4, 1, "Older", "£9")], [("A", 2.0), ("B", 3.0)]),
        ([(5, 3, None, "£1")], []),
        ([(6, 2, "Late", "£1")], []),
    ]
    for rows, expected in batches:
        append_input_file(
            data_dir,
            "raw_items",
            [
                (row_id, 1, scrape_no, timestamp_at(0), *fields, "One", "In stock", "C")
                for row_id, scrape_no, *fields in rows
            ],
        )
        assert_rows(
            streams.stream_refresh_shops(spark, data_dir, out_dir).select(
                "title", "price_gbp"
            ),
            expected,
        )


def rows_written(out_dir, batch_id):
    row_counts = Counter()
    for part_file in Path(out_dir).glob(f"*/batch-{batch_id}/*.parquet"):
        row_counts[part_file.parents[1].name] += pq.read_metadata(part_file).num_rows
    return +row_counts


def test_stale_row_is_skipped_and_late_row_does_not_rewrite_existing_rows(
    spark, tmp_path
):
    data_dir = str(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    for row_ids, scrape_no in ((range(100), 2), ([100], 1), ([101], 2)):
        append_input_file(
            data_dir,
            "raw_items",
            [
                (
                    row_id,
                    1,
                    scrape_no,
                    timestamp_at(0),
                    "T",
                    "£1",
                    "One",
                    "In stock",
                    "C",
                )
                for row_id in row_ids
            ],
        )
        result_df = streams.stream_refresh_shops(spark, data_dir, out_dir)
    assert result_df.count() == 101
    assert rows_written(out_dir, 1) == {}
    assert rows_written(out_dir, 2) == {
        "parsed_rows": 1,
        "value_counts": 2,
        "medians": 1,
    }


def test_redelivered_page_writes_no_rows(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    append_input_file(data_dir, "crawls", build_single_crawl_tables()["crawls"])
    for _ in range(2):
        append_input_file(
            data_dir, "fetched_pages", build_single_crawl_tables()["fetched_pages"]
        )
        assert (
            streams.stream_scrape_catalogue(
                spark, data_dir, out_dir, Quota(2, 1)
            ).count()
            == 3
        )
    assert rows_written(out_dir, 0) and not rows_written(out_dir, 1)


def test_late_rows_move_quota_met_at_earlier(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    batches = [
        ([(50, "A"), (60, None), (70, "A")], None),
        ([(90, "")], timestamp_at(90)),
        ([(10, "")], timestamp_at(60)),
    ]
    for rows, met_at in batches:
        append_input_file(
            data_dir,
            "raw_items",
            [
                (minute, 1, 1, timestamp_at(minute), "T", "", "", "", category)
                for minute, category in rows
            ],
        )
        assert_rows(
            streams.stream_quota_progress(spark, data_dir, out_dir, Quota(2, 3)).select(
                "met_at"
            ),
            [(met_at,)],
        )


def test_csv_files_are_ingested_exactly_once_regardless_of_age(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    out_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    assert_rows(streams.stream_ingest_raw_files(spark, str(landing_dir), out_dir), [])
    (landing_dir / "a.csv").write_text(f"{HEADER}\nA\n1,2,3,4,5,6\n")
    streams.stream_ingest_raw_files(spark, str(landing_dir), out_dir)
    (landing_dir / "b.csv").write_text("B\n")
    os.utime(
        landing_dir / "b.csv",
        (timestamp_at(0).timestamp(), timestamp_at(0).timestamp()),
    )
    ingest_log_df = streams.stream_ingest_raw_files(spark, str(landing_dir), out_dir)
    assert_rows(
        ingest_log_df.select("accepted", "n_loaded", "n_rejected"),
        [(True, 1, 1), (False, 0, 0)],
    )
    assert_rows(
        IngestRawFiles(spark, out_dir).rejected.read().select("text"),
        [("1,2,3,4,5,6",), ("B\n",)],
    )
    for name in ("empty.csv", "also empty.csv"):
        (landing_dir / name).touch()
        ingest_log_df = streams.stream_ingest_raw_files(
            spark, str(landing_dir), out_dir
        )
    assert_rows(
        ingest_log_df.select("accepted"), [(True,), (False,), (False,), (False,)]
    )


def test_missing_source_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.stream_cleaning_summary(spark, str(tmp_path))


def test_running_job_ingests_new_files_and_preserves_session_config(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    original_conf = spark.conf.getAll
    job = HourlyCleaningSummary(spark, str(tmp_path / "out"))
    append_input_file(data_dir, "raw_items", [])
    streaming_query = job.start(
        stream_table(spark, data_dir, "raw_items", files_per_batch=1),
        every="100 milliseconds",
    )
    try:
        for minute in (59, 60, 0):
            append_input_file(
                data_dir,
                "raw_items",
                [
                    (
                        minute,
                        1,
                        1,
                        timestamp_at(minute),
                        "T",
                        "£1",
                        "One",
                        "In stock",
                        "C",
                    )
                ],
            )
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert_rows(
        job.result().select("window_start", "n_rows"),
        [(timestamp_at(0), 2), (timestamp_at(60), 1)],
    )
    assert spark.conf.getAll == original_conf


def test_keyed_table_preserves_rows_across_snapshots_and_replayed_batches(
    spark, tmp_path, as_if_large
):
    totals = KeyedTable(
        spark, str(tmp_path), "key bigint, n bigint", ["key"], snapshot_every=2
    )
    for batch_id in (0, 1, 2, 3, 3, 4):
        batch_df = spark.range(batch_id, batch_id + 3).selectExpr(
            "id AS key", "1L AS n"
        )
        totals.merge(
            batch_df, batch_id, lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
        )
    totals.replace(
        spark.sql("SELECT 0L AS key, 9L AS n"), 5, cleared=spark.sql("SELECT 3L AS key")
    )
    assert (tmp_path / "before-5").exists()
    assert_rows(totals.read(), [(0, 9), (1, 2), (2, 3), (4, 3), (5, 2), (6, 1)])


@pytest.mark.parametrize("n_touched", [0, 20, 6000])
def test_merge_matches_existing_rows_for_small_and_large_key_sets(
    spark, tmp_path, n_touched
):
    keyed_table = KeyedTable(spark, str(tmp_path), "key bigint", ["key"])
    keyed_table.replace(spark.range(20_000).toDF("key"), 0)
    merged_df = keyed_table.merge(
        spark.range(0, 3 * n_touched, 3).toDF("key"), 1, lambda df: df
    )
    assert_rows(merged_df, [(3 * n,) for n in range(n_touched)] * 2)
    assert keyed_table.read().count() == 20_000 + n_touched


def test_keyed_table_expires_only_directories_written_by_same_instance(spark, tmp_path):
    first_writer, second_writer = (
        KeyedTable(spark, str(tmp_path), "id bigint", ["id"], snapshot_every=1)
        for _ in range(2)
    )
    for batch_id, writer in enumerate(
        [first_writer, second_writer, second_writer, second_writer, second_writer]
    ):
        writer.add(spark.range(1), batch_id)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "batch-0",
        "batch-3",
        "batch-4",
        "before-3",
        "before-4",
    ]
    assert second_writer.superseded() == [f"{tmp_path}/batch-0"]
    assert second_writer.read().count() == 5
