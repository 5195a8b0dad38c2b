"""End-to-end tests of the ETL job's saved outputs and rerun behaviour."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfscan import CleaningRules, Quota
from shelfscan.plans import etl
from shelfscan.plans.outputs import Outputs
from shelfscan.plans.query_set import NamedQuery, run_query_set
from shelfscan.plans.readback import cross_check
from shelfscan.queries import catalogue, catalogue_sql, jobs, loading_sql, quality_sql
from shelfscan.sources import catalogue as stored_catalogue
from shelfscan.sources.catalogue import Catalogue
from tests import brute_force
from tests.shop_pages import build_single_crawl_tables
from tests.support import (
    assert_rows,
    assert_same_table,
    timestamp_at,
    read_dicts,
    run_sql,
    arrow_to_tuples,
    write_tables,
)

SAVED_RESULTS = {
    "top_priced_in_stock": catalogue_sql.TOP_PRICED_IN_STOCK,
    "distinct_categories": catalogue_sql.DISTINCT_CATEGORIES,
    "price_range": catalogue_sql.PRICE_RANGE,
    "rating_in": catalogue_sql.RATING_IN,
    "top_n_per_category": catalogue_sql.TOP_N_PER_CATEGORY,
}


def load_by_sql(data_dir, raw_fields):
    """Write the raw rows and the tables built from them by the reference SQL, and return the data directory."""
    raw_rows = [
        (n, 1, 1, timestamp_at(0), *fields) for n, fields in enumerate(raw_fields)
    ]
    books = arrow_to_tuples(run_sql(loading_sql.BUILD_FACT, raw_items=raw_rows))
    categories = arrow_to_tuples(
        run_sql(loading_sql.BUILD_DIMENSION, raw_items=raw_rows)
    )
    return write_tables(
        data_dir, raw_items=raw_rows, books=books, categories=categories
    )


def assert_saved_results(spark, out_dir, tables_dir):
    expected_manifest = []
    for name, sql in SAVED_RESULTS.items():
        expected = run_sql(sql, tables_dir)
        assert_same_table(
            spark.read.parquet(f"{out_dir}/results/{name}.parquet"), expected
        )
        expected_manifest.append(
            (name, True, ",".join(expected.column_names), expected.num_rows)
        )
    manifest_df = Outputs(out_dir).reports(spark)["query_manifest"]
    assert_rows(
        manifest_df.withColumn("sql_text", manifest_df["sql_text"].contains("SELECT")),
        expected_manifest,
    )


def assert_outputs(spark, out_dir, expected_dir):
    for name in ("books.parquet", "categories.parquet"):
        assert_same_table(
            spark.read.parquet(f"{out_dir}/{name}"),
            pq.read_table(f"{expected_dir}/{name}"),
        )
    assert_saved_results(spark, out_dir, expected_dir)
    reports = Outputs(out_dir).reports(spark)
    assert_same_table(
        reports["stage_counts"], run_sql(quality_sql.STAGE_COUNTS, expected_dir)
    )
    assert_same_table(
        reports["cleaning_summary"], run_sql(quality_sql.CLEANING_SUMMARY, expected_dir)
    )
    assert_rows(reports["cross_check"], [(0, 0, True)])


def scraped_fields(data_dir, *minimums):
    return [
        row for crawl in brute_force.crawls(data_dir, *minimums) for row in crawl.rows
    ]


def test_etl_from_pages_produces_cross_checked_ranking(spark, data_dir, tmp_path):
    expected_dir = load_by_sql(tmp_path / "expected", scraped_fields(data_dir))
    out_dir = str(tmp_path / "out")
    expected_ranking = run_sql(
        f"SELECT *, true AS identical FROM ({catalogue_sql.TOP_N_PER_CATEGORY})",
        expected_dir,
    )
    assert_same_table(jobs.run_etl(spark, data_dir, out_dir), expected_ranking)
    assert_outputs(spark, out_dir, expected_dir)


def test_etl_from_saved_raw_files_loads_books(spark, data_dir, tmp_path):
    files = sorted(read_dicts(data_dir, "raw_files"), key=lambda file: file["file_id"])
    fields = [
        row[1:] for file in files for row in brute_force.csv_rows(file["csv_text"])
    ]
    expected_dir = load_by_sql(tmp_path / "expected", fields)
    out_dir = str(tmp_path / "out")
    books_df = jobs.run_etl_from_saved_raw(spark, data_dir, out_dir)
    assert_same_table(books_df, run_sql(catalogue_sql.JOIN_CATEGORIES, expected_dir))
    assert_outputs(spark, out_dir, expected_dir)


def test_loads_single_csv_file_without_modifying_it(spark, tmp_path):
    text = f"{brute_force.HEADER}\nB,£2.00,Two,In stock,Maps\nA,Free,One,Out of stock,Atlases\n"
    (tmp_path / "raw.csv").write_text(text, encoding="utf-8")
    books_df = jobs.run_etl_from_saved_raw(
        spark, f"{tmp_path}/raw.csv", f"{tmp_path}/out", CleaningRules(rate=10)
    )
    assert_rows(
        books_df,
        [(1, "B", 2.0, 20.0, 2, 1, 2, "Maps"), (2, "A", 2.0, 20.0, 1, 0, 1, "Atlases")],
    )
    assert (tmp_path / "raw.csv").read_text(encoding="utf-8") == text


def test_empty_input_dir_raises_without_writing_output(spark, tmp_path):
    (tmp_path / "in").mkdir()
    with pytest.raises(FileNotFoundError):
        jobs.run_etl_from_saved_raw(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_rerun_after_failure_reuses_only_complete_raw_stage(
    spark, awkward_dir, tmp_path, monkeypatch
):
    out_dir = str(tmp_path / "out")
    quota = Quota(1, 20)
    Path(out_dir, "raw").mkdir(parents=True)
    Path(out_dir, "raw/part-0.csv").write_text(
        "row_id,crawl_id,title\n1,1,half a stage made up for the test"
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(etl, "save_results", lambda *_: 1 / 0)
        etl.run_etl(spark, awkward_dir, out_dir, quota, reuse=True)

    assert etl.run_etl(
        spark, f"{tmp_path}/no-pages-here", out_dir, quota, reuse=True
    ).check.identical
    assert_outputs(
        spark,
        out_dir,
        load_by_sql(tmp_path / "expected", scraped_fields(awkward_dir, 1, 20)),
    )


@pytest.mark.parametrize("out_dir", ["in", "in/", "in/../in", "in/out", ""])
def test_rejects_overlapping_input_and_output_dirs(spark, tmp_path, out_dir):
    with pytest.raises(ValueError, match="must lie apart"):
        jobs.run_etl(spark, f"file:{tmp_path}/in", f"{tmp_path}/{out_dir}")


def test_standard_query_set_saves_expected_results(spark, data_dir, tmp_path):
    jobs.run_query_set(spark, data_dir, str(tmp_path))
    assert_saved_results(spark, str(tmp_path), data_dir)


def test_custom_query_set_overwrites_previous_results(spark, awkward_dir, tmp_path):
    tables = Catalogue.read(spark, awkward_dir)
    outputs = Outputs(str(tmp_path))
    run_query_set(tables, outputs, {"mine": NamedQuery("SELECT * FROM books")})
    sql = "SELECT category_id FROM categories WHERE category_id < 4 ORDER BY category_id DESC"
    manifest_df = run_query_set(
        tables, outputs, {"mine": NamedQuery(sql, numbered=True)}
    )
    assert_rows(manifest_df, [("mine", sql, "place,category_id", 3)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/results/mine.parquet"), [(1, 3), (2, 2), (3, 1)]
    )
    with pytest.raises(ValueError, match="name each"):
        run_query_set(tables, outputs, {"../books": NamedQuery(sql)})


def test_cross_check_detects_ranking_mismatch(spark, awkward_dir, tmp_path):
    incomplete_df = catalogue.top_n_per_category_sql(spark, awkward_dir).filter(
        "category_id != 3 OR place != 10"
    )
    check = cross_check(
        Catalogue.read(spark, awkward_dir), incomplete_df, Outputs(str(tmp_path))
    )
    mismatches_df = check.side_by_side().filter(
        "sql_rating IS DISTINCT FROM frame_rating"
    )
    assert_rows(
        mismatches_df.select("category_id", "place", "category_name", "identical"),
        [(3, 10, "Maps", False)],
    )


def test_both_reports_count_unnamed_category_with_and_without_stage_reuse(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "in", **build_single_crawl_tables())
    out_dir = str(tmp_path / "out")
    for reuse in (False, True):
        etl.run_etl(spark, data_dir, out_dir, Quota(2, 1), reuse=reuse)
        reports = Outputs(out_dir).reports(spark)
        assert_rows(reports["scrape_counts"], [(3, 2)])
        assert_rows(reports["stage_counts"], [(3, 2, 1)])


def test_read_fails_when_load_is_interrupted_between_writes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    tables = Catalogue.read(spark, awkward_dir)
    save = stored_catalogue.save_table
    tables.save(str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            stored_catalogue,
            "save_table",
            lambda df, path: save(df, path) if "/books" in path else 1 / 0,
        )
        tables.save(str(tmp_path))
    with pytest.raises(RuntimeError, match="has not ended"):
        catalogue.price_range(spark, str(tmp_path))
    tables.save(str(tmp_path))
    assert catalogue.read_back(spark, str(tmp_path)).count() == tables.books.count()


def test_query_does_not_modify_caller_temp_views(spark, awkward_dir):
    session = spark.newSession()
    session.range(1).createOrReplaceTempView("books")
    result_df = catalogue.read_back(
        session,
        awkward_dir,
        "SELECT DISTINCT '{x}' FROM books WHERE title != '' -- any;",
    )
    assert_rows(result_df, [("{x}",)])
    assert session.table("books").columns == [
        "id"
    ] and not session.catalog.dropTempView("categories")
