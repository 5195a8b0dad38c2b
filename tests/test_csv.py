"""CSV stages and saved raw files. The malformed files are made up for the tests."""

import csv
import itertools
import random
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfscan.queries import files, streams
from shelfscan.sources.csv_stage import read_stage, save_stage
from shelfscan.sources.large_files import CsvSizes
from shelfscan.sources.raw_files import RawFiles
from shelfscan.streaming.arrivals import stream_csv_paths
from shelfscan.streaming.files import IngestCsvFolder
from tests.brute_force import HEADER, csv_records, csv_rows
from tests.support import (
    assert_rows,
    timestamp_at,
    read_dicts,
    rows_of,
    session_settings,
    table,
)

SCHEMA = "n bigint, first string, last string"
SPECIAL_CHARS = ['"', ",", "\\", "\n", "\r", " ", "#", "a", "\0", "\N{BYTE ORDER MARK}"]


def assert_round_trips(spark, stage_dir, texts):
    rows = [(n, text, text) for n, text in enumerate(texts)]
    staged_df = save_stage(spark.createDataFrame(rows, SCHEMA), str(stage_dir))
    assert_rows(staged_df, [(n, text or None, text or None) for n, text, _ in rows])
    records = []
    for part_path in stage_dir.glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file, strict=True)
        assert header == ["n", "first", "last"]
        records += data_rows
    assert sorted(records) == sorted(
        [str(n), text or "", text or ""] for n, text, _ in rows
    )


def test_stage_round_trips_all_short_special_character_sequences(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product(SPECIAL_CHARS, repeat=length)
    ]
    assert_round_trips(spark, tmp_path, [*texts, None, "NA", "null", "x" * 100_000])


@given(st.lists(st.none() | st.text(), max_size=200))
def test_stage_round_trips_any_text_and_overwrites_previous_data(
    spark, tmp_path, texts
):
    assert_round_trips(spark, tmp_path, texts)


def test_read_stage_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "part.csv").write_text("n,last,first\n1,b,a\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_stage(spark, str(tmp_path), SCHEMA).collect()


def test_scan_matches_csv_module_and_quarantines_invalid_input(
    spark, data_dir, tmp_path
):
    texts = {
        file["file_id"]: file["csv_text"] for file in read_dicts(data_dir, "raw_files")
    }
    expected = [
        (file_id, *row) for file_id, text in texts.items() for row in csv_rows(text)
    ]
    assert_rows(files.csv_scan(spark, data_dir, str(tmp_path)), expected)

    rejected = [
        (file_id, None, "bad_header")
        for file_id, text in texts.items()
        if csv_records(text) is None
    ]
    for file_id, text in texts.items():
        records = enumerate(csv_records(text) or [], 1)
        rejected += [
            (file_id, n, "too_many_fields") for n, record in records if len(record) > 5
        ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejected_input.parquet").drop(
            "piece_no", "text"
        ),
        rejected,
    )


def test_ingest_log_reports_record_counts_per_file(spark, data_dir):
    expected = []
    for file in read_dicts(data_dir, "raw_files"):
        records = csv_records(file["csv_text"])
        n_loaded = len(csv_rows(file["csv_text"]))
        n_rejected = len(records or []) - n_loaded
        expected.append(
            (
                file["file_id"],
                file["shop_id"],
                records is not None,
                n_loaded,
                n_rejected,
            )
        )
    assert_rows(streams.stream_ingest_raw_files(spark, data_dir), expected)


def test_parsing_of_unescaped_and_unclosed_quotes_matches_csv_module(spark):
    bodies = [
        "".join(tokens)
        for tokens in itertools.product(['"', ",", "\n", "\r\n", "a"], repeat=6)
    ]
    texts = [f"{HEADER}\n{body}" for body in bodies]
    scan = RawFiles.of_texts(
        table(
            spark,
            "raw_files",
            [(n, 1, timestamp_at(0), text) for n, text in enumerate(texts)],
        )
    )
    expected = [(n, *row) for n, text in enumerate(texts) for row in csv_rows(text)]
    assert_rows(scan.rows(), expected)


def test_large_field_is_not_truncated(spark):
    text = f'{HEADER}\n"' + 'a""\n' * 500_000 + '",' + "b\r" * 500_000 + ",c"
    records_df = RawFiles.of_texts(
        table(spark, "raw_files", [(1, 1, timestamp_at(0), text)])
    ).rows()
    assert_rows(
        records_df.selectExpr("length(title)", "length(price)", "star_rating"),
        [(1_500_000, 1_000_000, "c")],
    )


def test_csv_directory_is_scanned_like_raw_files_table(spark, tmp_path):
    input_dir = tmp_path / "in box"
    out_dir = str(tmp_path / "out")
    (input_dir / "shop_id=7").mkdir(parents=True)
    (input_dir / "shop_id=7/a.csv").write_bytes(
        f'\N{BYTE ORDER MARK}{HEADER}\r\n"A,\r\nB",£1\r\n\r\nC'.encode()
    )
    (input_dir / "b [1%] é.csv").write_text(f"{HEADER}\nD,,One")
    (input_dir / "c.csv").write_text("no header\n")
    (input_dir / "empty.csv").touch()
    (input_dir / "notes.txt").write_text(f"{HEADER}\nnot a raw file")

    records_df = files.csv_scan(spark, str(input_dir), out_dir)
    names_df = spark.read.parquet(f"{out_dir}/input_files.parquet").selectExpr(
        "file_id", "left(path, 1) AS name"
    )
    joined_df = records_df.join(names_df, "file_id").select(
        "name", "record_no", "title", "price", "star_rating"
    )
    assert_rows(
        joined_df,
        [
            ("s", 1, "A,\r\nB", "£1", None),
            ("s", 2, "C", None, None),
            ("b", 1, "D", None, "One"),
        ],
    )
    rejected_df = spark.read.parquet(f"{out_dir}/rejected_input.parquet").join(
        names_df, "file_id"
    )
    assert_rows(rejected_df.select("name", "text"), [("c", "no header\n"), ("e", "")])

    log_df = streams.stream_ingest_raw_files(spark, str(input_dir))
    status_df = log_df.join(names_df, "file_id").select("name", "shop_id", "accepted")
    assert_rows(
        status_df,
        [("s", 7, True), ("b", None, True), ("c", None, False), ("e", None, False)],
    )
    assert records_df.dtypes[0] == log_df.dtypes[0] == ("file_id", "bigint")

    original_rows = rows_of(records_df)
    (input_dir / "0.csv").write_text(HEADER)
    assert_rows(files.csv_scan(spark, str(input_dir)), original_rows)


SMALL_CSV_SIZES = CsvSizes(record_bytes=200, piece_chars=70)


@pytest.fixture(scope="module")
def messy_folder(tmp_path_factory, awkward_dir):
    """Create a directory of CSVs: well-formed files, header and EOF edge cases, and random quotes and line breaks."""
    csv_dir = tmp_path_factory.mktemp("messy")
    rng = random.Random(4)
    bom = "\N{BYTE ORDER MARK}"
    texts = [
        file["csv_text"][:3000]
        for file in read_dicts(awkward_dir, "raw_files")
        if file["csv_text"]
    ]
    for quote_weight in range(1, 30):
        body = rng.choices(
            ['"', ",", "\n", "\r\n", "\r", "é"], [quote_weight, 10, 15, 5, 1, 20], k=600
        )
        texts.append(f"{HEADER}\n{''.join(body)}")
    suffixes = [
        "",
        "\n",
        "\r",
        "\r\n",
        "\n\r",
        ',"open',
        ',"open\n',
        ',"never closed' + "\né,b" * 300,
    ]
    texts += [
        f"{bom * n}{HEADER}\nA,£1,One,In stock,Maps\nB{suffix}"
        for n in range(3)
        for suffix in suffixes
    ]
    texts += [f"{bom}{HEADER}\r", "no header\n" * 50, ""]
    for n, text in enumerate(texts):
        (csv_dir / f"{n}.csv").write_bytes(text.encode())
    return str(csv_dir)


@pytest.mark.parametrize("chunk_lines", [1, 3, 10_000])
def test_split_file_scan_matches_whole_file_scan(spark, messy_folder, chunk_lines):
    whole_file_scan = RawFiles.read(spark, messy_folder, SMALL_CSV_SIZES)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(spark, small_split_conf):
        split_scan = RawFiles.read(
            spark,
            messy_folder,
            replace(SMALL_CSV_SIZES, whole_file_bytes=9, chunk_lines=chunk_lines),
        )
    assert_rows(split_scan.records, rows_of(whole_file_scan.records))
    assert_rows(split_scan.rejected(), rows_of(whole_file_scan.rejected()))


def test_rejected_files_and_unterminated_records_are_stored_in_bounded_chunks(
    spark, messy_folder
):
    split_scan = RawFiles.read(
        spark, messy_folder, replace(SMALL_CSV_SIZES, whole_file_bytes=9, chunk_lines=5)
    )
    chunks = (
        split_scan.unreadable.join(split_scan.listing, "file_id")
        .orderBy("piece_no")
        .collect()
    )
    texts = defaultdict(str)
    for chunk in chunks:
        texts[chunk.path, chunk.record_no] += chunk.text
    assert max(len(chunk.text) for chunk in chunks) == 70
    assert 'B,"never closed' + "\né,b" * 300 in texts.values()
    rejected = {
        path: text.encode()
        for (path, record_no), text in texts.items()
        if record_no is None
    }
    assert len(rejected) > 10 and rejected == {
        path: Path(messy_folder, path).read_bytes() for path in rejected
    }


def test_streaming_ingest_splits_large_files_and_matches_batch_scan(
    spark, messy_folder, tmp_path
):
    sizes = replace(SMALL_CSV_SIZES, whole_file_bytes=500, chunk_lines=9)
    job = IngestCsvFolder(spark, str(tmp_path), messy_folder, sizes)
    log_df = job.catch_up(stream_csv_paths(spark, messy_folder))
    whole_file_scan = RawFiles.read(spark, messy_folder, SMALL_CSV_SIZES)
    assert_rows(job.raw.read(), rows_of(whole_file_scan.rows()))
    assert_rows(job.rejected.read(), rows_of(whole_file_scan.rejected()))
    assert_rows(
        log_df.select("file_id"), rows_of(whole_file_scan.listing.select("file_id"))
    )
