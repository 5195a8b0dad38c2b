"""Tests for the command-line interface."""

import pytest

from shelfscan.cli import COMMANDS, main
from tests.shop_pages import build_single_crawl_tables
from tests.support import assert_rows, timestamp_at, write_tables


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(COMMANDS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_prints_reports(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "in",
        raw_items=[(1, 1, 1, timestamp_at(0), "T", "£3", "Deux", "In stock", "C")],
    )
    options = [
        "--rate",
        "2",
        "--rating-words",
        "Un",
        "Deux",
        "--out-dir",
        f"{tmp_path}/out",
    ]
    main(["clean_items", data_dir, *options, "--save", f"{tmp_path}/saved"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/saved"), [(1, "T", "C", 3.0, 2, True, 6.0)]
    )
    assert "cleaning_summary" in capsys.readouterr().out


def test_reprocesses_saved_stage_into_new_output_dirs(spark, tmp_path, caplog):
    data_dir = write_tables(tmp_path / "in", **build_single_crawl_tables())
    stage_dir = f"{tmp_path}/first/raw"
    main(
        [
            "scrape_catalogue",
            data_dir,
            "--min-categories",
            "2",
            "--min-rows",
            "1",
            "--out-dir",
            f"{tmp_path}/first",
        ]
    )
    main(
        [
            "run_etl",
            f"{tmp_path}/no-pages",
            "--raw-stage",
            stage_dir,
            "--out-dir",
            f"{tmp_path}/second",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/second/books.parquet").select("title"), [("A",)]
    )

    main(
        [
            "reprocess_raw_stage",
            stage_dir,
            "--in-stock-phrase",
            "on hand",
            "--out-dir",
            f"{tmp_path}/third",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/third/books.parquet"),
        [(1, "B", 30.0, 3165.0, 5, 0, 1)],
    )
    expected_differences = [
        (2, "lost", "A", "Maps", 10.0, 1, None, 3, None, 1, None),
        (3, "gained", "B", "Maps", 30.0, None, 1, None, 5, None, 0),
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/third/differences.parquet"),
        expected_differences,
    )

    main(["run_etl_from_saved_raw", stage_dir])
    assert "gave a row" in caplog.text


def test_reads_named_queries_from_file(spark, awkward_dir, tmp_path):
    ordered_sql = "SELECT category_id FROM categories WHERE category_id < 3\nORDER BY category_id DESC;"
    (tmp_path / "mine.sql").write_text(
        f"-- name: one\nSELECT 1 AS n;\n\n-- name: ids numbered\n{ordered_sql}\n"
    )
    main(
        [
            "run_query_set",
            awkward_dir,
            "--query-file",
            f"{tmp_path}/mine.sql",
            "--out-dir",
            f"{tmp_path}/out",
        ]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out/results/one.parquet"), [(1,)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/results/ids.parquet"), [(1, 2), (2, 1)]
    )


@pytest.mark.parametrize(
    ("command", "options", "column", "values"),
    [
        ("card_field_coverage", ["--price", "p.cost"], "no_price", [3]),
        ("stream_extract_items", ["--price", "h3"], "price", ["More"] * 3),
        ("follow_pagination", ["--card", "p"], "n_items", [3, 6]),
        ("cleaning_summary", ["--more-rating-words", "Un"], "rating_failures", [0]),
    ],
)
def test_passes_selectors_and_rating_words_to_individual_steps(
    spark, tmp_path, command, options, column, values
):
    raw_items = [(1, 1, 1, timestamp_at(0), "T", "£3", "Un", "In stock", "C")]
    data_dir = write_tables(
        tmp_path / "in", raw_items=raw_items, **build_single_crawl_tables()
    )
    main([command, data_dir, *options, "--save", f"{tmp_path}/saved"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/saved").select(column),
        [(value,) for value in values],
    )
